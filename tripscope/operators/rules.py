"""Clusters as a few readable rules: intervals of at most four features each."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.explore import long_values, running_counts

Bounds = dict[str, tuple[float | None, float | None]]  # per feature: low < value <= high
DEPTH = 4  # conditions per rule
SCHEMA = "rule int, conditions array<struct<feature:string,low:double,high:double>>, cluster int, users bigint, matching bigint"


def narrowed(bounds: Bounds, feature: str, low: float | None = None, high: float | None = None) -> Bounds:
    """The bounds with a further one, which lies within those that the feature has already."""
    before = bounds.get(feature, (None, None))
    return {**bounds, feature: (before[0] if low is None else low, before[1] if high is None else high)}


def fits(bounds: Bounds) -> Column:
    """Whether a customer meets all bounds."""
    tests = [F.col(f) > F.lit(low) for f, (low, _) in bounds.items() if low is not None]
    tests += [F.col(f) <= F.lit(high) for f, (_, high) in bounds.items() if high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def best_cut(customers: DataFrame, features: list[str], k: int) -> tuple[str, float] | None:
    """The feature and value at which two rules match the most customers; None if no feature varies."""
    names = [f"n{c}" for c in range(k)]
    ranged, totals = running_counts(
        long_values(customers, features, "cluster").withColumn("value", F.col("value") + F.lit(0.0)),
        {n: F.count_if(F.col("cluster") == c) for c, n in enumerate(names)}, ["feature"])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = [F.col(f"{n}_to") - F.col(f"{n}_own") + F.sum(n).over(so_far) for n in names]
    above = [F.col(f"{n}_all") - b for n, b in zip(names, below)]
    cuts = ranged.join(F.broadcast(totals), ["feature", "part"]).select(
        "feature", "value", (F.array_max(F.array(*below)) + F.array_max(F.array(*above))).alias("matching"), reduce(Column.__add__, above).alias("above"))
    best = cuts.where("above > 0").orderBy(F.desc("matching"), "feature", "value").first()
    return (best["feature"], best["value"]) if best else None


_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def leaves(lines: Iterator[str], features: list[str], bounds: Bounds) -> Iterator[Bounds]:
    """The bounds of each leaf of a tree in MLlib's text form, within ``bounds``."""
    split = _SPLIT.search(next(lines))
    if not split:
        yield bounds
        return
    feature, value = features[int(split[1])], float(split[2])
    yield from leaves(lines, features, narrowed(bounds, feature, high=value))
    next(lines)  # the line of the other branch
    yield from leaves(lines, features, narrowed(bounds, feature, low=value))


def cluster_rules(customers: DataFrame, features: list[str], k: int, seed: int = 42) -> DataFrame:
    """At most 16 rules, of which every customer fits exactly one, with the most common cluster of each.

    ``customers`` has the features without NULLs and cluster, from 0 to ``k`` - 1. The first cut is
    the best of all single ones, so the rules never match fewer customers than that; a decision
    tree then divides each side. ``matching`` counts the customers who are in the rule's cluster.
    """
    cut = best_cut(customers, features, k)
    found: list[Bounds] = [] if cut else [{}]
    for side in ({"high": cut[1]}, {"low": cut[1]}) if cut else ():
        bounds = narrowed({}, cut[0], **side)
        members = customers.where(fits(bounds))
        if members.agg(F.min("cluster") == F.max("cluster")).first()[0]:
            found.append(bounds)
            continue
        vectors = members.select(array_to_vector(F.array(*features)).alias("features"), F.col("cluster").cast("double").alias("label"))
        tree = DecisionTreeClassifier(maxDepth=DEPTH - 1, maxBins=128, seed=seed).fit(vectors)
        found += leaves(iter(tree.toDebugString.strip().splitlines()[1:]), features, bounds)
    number = F.coalesce(*[F.when(fits(b), i) for i, b in enumerate(found)])
    per_rule: dict[int, list[tuple[int, int]]] = {}
    for r in customers.groupBy(number.alias("rule"), "cluster").count().collect():
        per_rule.setdefault(r["rule"], []).append((r["count"], -r["cluster"]))
    rows = []
    for i, counts in sorted(per_rule.items(), key=lambda rule: (-sum(n for n, _ in rule[1]), rule[0])):
        matching, cluster = max(counts)
        rows.append((len(rows), [(f, low, high) for f, (low, high) in found[i].items()], -cluster, sum(n for n, _ in counts), matching))
    return customers.sparkSession.createDataFrame(rows, SCHEMA)
