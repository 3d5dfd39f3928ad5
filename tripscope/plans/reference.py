"""Reference SQL of the segmentation queries, for checking the Spark jobs.

Each ``<name>.sql`` beside this module is the final SELECT of one query, written over the
shared stages in ``segmentation_stages.sql`` (or standalone when it starts with WITH or
does not use them). The SQL reads the five input tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "tripscope.plans"


def _read(filename: str) -> str:
    return resources.files(_PACKAGE).joinpath(filename).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(_PACKAGE).iterdir():
        if entry.name.endswith(".sql") and entry.name != "segmentation_stages.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    tail = _read(f"{name}.sql")
    if tail.lstrip().upper().startswith("-- STANDALONE"):
        return tail
    return _read("segmentation_stages.sql") + "\n" + tail
