"""Approximate distinct counts of customers with long and short histories."""

import re

from pyspark.sql import functions as F

from tests.fixtures import golden_tables, write_tables
from tripscope.operators.features import DIVERSITY, _distinct_aggregates
from tripscope.plans.segmentation import Segmentation


def _histories(spark):
    texts = {name: F.when(F.col("id") % 7 > 0, F.concat(F.lit(name), (F.col("id") % 50).cast("string"))).otherwise("") for name in DIVERSITY.values()}
    return spark.range(5000).select((F.col("id") % 3).alias("user_id"), (F.col("id") % 5 > 0).alias("live"), *[t.alias(n) for n, t in texts.items()])


def test_sketched_counts_are_close_and_count_the_empty_text(spark):
    rows = _histories(spark).union(spark.range(1).select(F.lit(9), F.lit(True), *[F.lit("") for _ in DIVERSITY]))
    exact, sketched = ({r.user_id: r for r in rows.groupBy("user_id").agg(*_distinct_aggregates(a)).collect()} for a in (False, True))
    assert set(sketched[9][1:]) == {1}
    for user, counts in exact.items():
        assert all(abs(a - b) <= -(-b // 20) for a, b in zip(sketched[user][1:], counts[1:]))


def test_a_sketch_is_one_small_column(spark, scratch):
    table = Segmentation.from_path(spark, write_tables(spark, scratch, golden_tables())).features(approximate_distinct=True)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert all(int(n) < 1000 for n in re.findall(r"(\d+) more fields", plan))
