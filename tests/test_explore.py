"""Feature statistics against plain versions, over values dealt to many ranges, with ties and NULLs."""
import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tripscope.operators.explore import feature_correlations, feature_drift, feature_summary

FEATURES = ["ties", "spread", "gaps", "constant", "missing"]


def _table(seed: int, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame({
        "ties": rng.integers(0, 4, n).astype(float),
        "spread": rng.lognormal(3, 2, n),
        "gaps": np.where(rng.random(n) < 0.3, np.nan, rng.normal(seed, 1, n).round(1)),
        "constant": np.full(n, 7.25),
        "missing": np.full(n, np.nan),
    })


def _spark_table(spark, table: pd.DataFrame, extra: str = ""):
    rows = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r) for r in table.itertuples(index=False)]
    return spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES) + extra)


@pytest.fixture()
def many_ranges(spark):
    """Keep the ranges of values apart, as they would be for a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_summary_equals_plain_version(spark, many_ranges, n):
    table = _table(1, n)
    found = {r.feature: r for r in feature_summary(_spark_table(spark, table), FEATURES).collect()}
    for feature in FEATURES if n else []:
        values, r = np.sort(table[feature].dropna().to_numpy()), found[feature]
        assert (r["count"], r.nulls) == (len(values), n - len(values))
        if len(values):
            quartiles = [values[int(np.ceil(len(values) * q)) - 1] for q in (0.25, 0.5, 0.75)]
            assert [r.min, r.q1, r.median, r.q3, r.max] == [values[0], *quartiles, values[-1]]
            assert r.mean == pytest.approx(values.mean())
        else:
            assert (r.mean, r.min, r.q1, r.median, r.q3, r.max) == (None,) * 6
        assert r.stddev == (pytest.approx(values.std(ddof=1)) if len(values) > 1 else None)


@pytest.mark.parametrize("n", [0, 1, 500])
def test_correlations_equal_plain_version(spark, n):
    table = _table(2, n)
    found = feature_correlations(spark, _spark_table(spark, table).repartition(3), FEATURES).collect()
    assert len(found) == 10
    for r in found:
        both = table[[r.feature_a, r.feature_b]].dropna()
        assert r.n == len(both)
        varied = len(both) > 1 and (both.nunique() > 1).all()
        assert r.correlation == (pytest.approx(both.corr().iloc[0, 1]) if varied else None)


def test_drift_equals_plain_version(spark, many_ranges):
    dates = (dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    tables = [_table(1, 400), _table(3, 900), _table(3, 900), _table(4, 0)]
    tables[2]["spread"] += 1e-9  # equal to 6 decimals
    tables[1]["missing"] = 1.0
    snapshots = _spark_table(spark, pd.concat([t.assign(as_of=d) for t, d in zip(tables, dates)]), ", as_of date")
    found = feature_drift(snapshots, dates, FEATURES).collect()
    assert len(found) == 15
    for r in found:
        k = dates.index(r.from_as_of)
        assert r.to_as_of == dates[k + 1]
        a, b = (np.sort(t[r.feature].dropna().round(6).to_numpy()) for t in tables[k:k + 2])
        assert (r.from_mean, r.to_mean) == tuple(pytest.approx(x.mean()) if len(x) else None for x in (a, b))
        if len(a) and len(b):
            at = np.concatenate([a, b])
            assert r.ks == pytest.approx(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())
        else:
            assert r.ks is None
