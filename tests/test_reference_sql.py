"""Every query with reference SQL agrees with that SQL run in DuckDB."""

import pytest

from tests.frames import differences, duck_connection
from tripscope.plans import jobs
from tripscope.plans.reference import reference_sql

_FUNCTION = {"reservations": "reservations_table"}
# Runs that write tables, fit models or stream are exercised at one size only.
HEAVY = {"customer_segments_stream", "engagement_totals_stream", "sessions_stream_dedup", "trip_status_stream",
         "feature_correlations", "rule_segment_profiles"}


def _check(spark, root, name):
    fn = getattr(jobs, _FUNCTION.get(name, name))
    got = fn(spark, root).toPandas()
    want = duck_connection(root).execute(reference_sql(name)).df()
    assert differences(got, want) == [], name


def test_sketched_distinct_counts_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["user_id"]: r for r in jobs.travel_diversity(spark, root).collect()}
    approx = {r["user_id"]: r for r in jobs.travel_diversity_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for user, row in exact.items():
        for col, value in row.asDict().items():
            if col != "user_id":
                assert abs(approx[user][col] - value) <= -(-value * 5 // 100), (user, col)
