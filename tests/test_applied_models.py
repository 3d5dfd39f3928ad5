"""The booking forecast, the rules that state clusters, and segment numbers carried from date to date."""

import datetime as dt
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators import forecast, rules
from tripscope.plans import refresh


def _least_loss(x, y, penalty):
    """Newton's method for the same loss, on all rows at once."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return 1 / (1 + np.exp(-x @ w))


def test_forecast_has_the_least_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6))
    x[:, 4] = x[:, 0] + 0.01 * x[:, 4]
    x[:, 5] = 0
    y = rng.random(400) < 1 / (1 + np.exp(-x[:, 0] * 2 - 1))
    examples = spark.createDataFrame([(i, row.tolist(), bool(b)) for i, (row, b) in enumerate(zip(x, y))], "user_id long, features array<double>, booked boolean")
    odds = forecast.fit_booking_odds(examples, 0.005)
    got = [r[0] for r in examples.orderBy("user_id").select(odds.probability(F.col("features"))).collect()]
    assert got == pytest.approx(_least_loss(x, y, 0.005).tolist(), abs=1e-7)
    assert np.mean(got) == pytest.approx(y.mean(), abs=1e-8)


@pytest.mark.parametrize("booked, probability", [([True, True], 1.0), ([False], 0.0), ([], None)])
def test_forecast_from_one_outcome(spark, booked, probability):
    examples = spark.createDataFrame([([1.0], b) for b in booked], "features array<double>, booked boolean")
    odds = forecast.fit_booking_odds(examples, 0.005)
    assert spark.range(1).select(odds.probability(F.array(F.lit(2.0)))).first()[0] == probability


def _customers(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 3)), 1)
    cluster = (x[:, 0] > 0.3).astype(int) + ((x[:, 1] > 0) & (x[:, 0] > 0.3))
    rows = [(i, *map(float, row), int(c)) for i, (row, c) in enumerate(zip(x, cluster))]
    return spark.createDataFrame(rows, "user_id long, a double, b double, c double, cluster int")


def test_rules_state_the_clusters(spark):
    customers = _customers(spark)
    rows = rules.cluster_rules(customers, ["a", "b", "c"], 3).collect()
    data = customers.toPandas()
    assert sum(r.matching for r in rows) == len(data) and 3 <= len(rows) <= 16
    times = np.zeros(len(data), int)
    for r in rows:
        inside = np.ones(len(data), bool)
        for c in r.conditions:
            inside &= (c.low is None or data[c.feature] > c.low) & (c.high is None or data[c.feature] <= c.high)
        times += inside
        counts = data[inside]["cluster"].value_counts()
        assert (r.users, r.matching) == (inside.sum(), counts.max()) and r.cluster == min(counts[counts == counts.max()].index)
    assert (times == 1).all()


def test_first_cut_is_the_best_single_one(spark):
    customers = _customers(spark)
    data = customers.toPandas()

    def matching(feature, value):
        sides = data[feature] <= value
        return sum(data[s]["cluster"].value_counts().max() for s in (sides, ~sides))

    best = max(matching(f, v) for f in "abc" for v in sorted(set(data[f]))[:-1])
    assert matching(*rules.best_cut(customers, ["a", "b", "c"], 3)) == best


def test_rules_without_anything_to_tell_customers_apart(spark):
    alike = spark.createDataFrame([(1, 2.0, 0), (2, 2.0, 0)], "user_id long, a double, cluster int")
    assert [tuple(r) for r in rules.cluster_rules(alike, ["a"], 1).collect()] == [(0, [], 0, 2, 2)]
    assert rules.cluster_rules(alike.limit(0), ["a"], 1).count() == 0


def test_most_customers_keep_their_number():
    rng = np.random.default_rng(1)
    for clusters, k in [(1, 1), (2, 4), (4, 4), (5, 6)] * 5:
        shared = {(c, n): int(v) for (c, n), v in np.ndenumerate(rng.integers(0, 9, (clusters, k)))}
        numbers = refresh.keep_numbers(shared, clusters, k)
        assert len(set(numbers)) == clusters
        kept = lambda order: sum(shared[c, n] for c, n in enumerate(order))
        assert kept(numbers) == max(map(kept, permutations(range(k), clusters)))


def test_a_rerun_replaces_only_its_own_date(spark, scratch):
    from tripscope.config import SegmentationConfig
    from tripscope.operators.clustering import SegmentationModel
    from tripscope.operators.profiles import NUMERIC_FEATURES

    def snapshot(groups):
        return spark.createDataFrame([(u, *[float(g)] * len(NUMERIC_FEATURES)) for u, g in groups], "user_id long, " + ", ".join(f"{f} double" for f in NUMERIC_FEATURES))

    first, second = dt.date(2023, 4, 1), dt.date(2023, 5, 1)
    cfg = SegmentationConfig()
    refresh.refresh_segments(spark, snapshot([(1, 0), (2, 0), (3, 0), (4, 9), (5, 9)]), first, None, 2, scratch, cfg)
    later = snapshot([(1, 1), (2, 1), (4, 7), (5, 7), (6, 7), (7, 7)])
    for _ in range(2):
        refresh.refresh_segments(spark, later, second, first, 2, scratch, cfg)
    rows = {(r.as_of, r.user_id): (r.segment, r.previous_segment) for r in refresh.read_segments(spark, scratch).collect()}
    assert {u: s for (d, u), s in rows.items() if d == first} == {1: (0, None), 2: (0, None), 3: (0, None), 4: (1, None), 5: (1, None)}
    # The larger cluster is now that of 4 and 5, and still has their number.
    assert {u: s for (d, u), s in rows.items() if d == second} == {1: (0, 0), 2: (0, 0), 4: (1, 1), 5: (1, 1), 6: (1, None), 7: (1, None)}
    scored = SegmentationModel.load(spark, f"{scratch}/models/as_of={second}").score(later)
    assert {r.user_id: r.cluster for r in scored.collect()} == {1: 0, 2: 0, 4: 1, 5: 1, 6: 1, 7: 1}
    refresh.refresh_segments(spark, snapshot([]), dt.date(2023, 6, 1), second, 2, scratch, cfg)
    refresh.refresh_segments(spark, snapshot([(1, 3)]), dt.date(2023, 7, 1), second, 2, scratch, cfg)
    assert refresh.read_segments(spark, scratch).count() == len(rows) + 1
