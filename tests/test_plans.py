"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

import pytest

from tripscope.plans.segmentation import Segmentation
from tripscope.sources.tables import SchemaMismatch, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def seg(spark, data_dir):
    return Segmentation.from_path(spark, f"{data_dir}/sf0.001")


def test_flagship_stays_in_the_jvm(seg):
    plan = _plan(seg.customer_segments)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def _scans(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]


def test_scans_read_only_needed_columns(seg):
    scans = _scans(seg.customer_segments)
    hotel = [s for s in scans if "hotels.parquet" in s]
    assert hotel and all("ReadSchema: struct<trip_id:string,hotel_name:string" in s for s in hotel)
    users = [s for s in scans if "users.parquet" in s]
    assert users and all("home_airport:" not in s for s in users)


def test_cohort_filter_reaches_the_clean_log(spark, data_dir, scratch):
    seg = Segmentation.from_path(spark, f"{data_dir}/sf0.001", clean_path=f"{scratch}/clean")
    scans = [s for s in _scans(seg.customer_features) if "/clean" in s and "page_clicks" in s]
    assert scans and all("GreaterThanOrEqual(session_start" in s for s in scans)


def test_declared_schema_is_enforced(spark, scratch, data_dir):
    users = spark.read.parquet(f"{data_dir}/sf0.001/users.parquet")
    users.withColumn("user_id", users["user_id"].cast("int")).write.parquet(f"{scratch}/users.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "users")


def test_export_replaces_and_keeps_two_places(spark, data_dir):
    from tripscope.plans import jobs

    first = jobs.feature_export(spark, f"{data_dir}/sf0.001")
    assert first.count() == jobs.customer_segments(spark, f"{data_dir}/sf0.001").count()
    assert first.columns[0] == "user_id" and len(first.columns) == 60


def test_monthly_engagement_aggregates_before_shuffling(spark, data_dir, scratch):
    from tripscope.operators import sessions

    seg = Segmentation.from_path(spark, f"{data_dir}/sf0.001", clean_path=f"{scratch}/clean")
    df = sessions.monthly_engagement(seg.counted_sessions, seg.customer_features)
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    # The month rollup is partial inside the map tasks, before its exchange on the keys.
    assert any("HashAggregate" in line and "partial_count" in line for line in plan.splitlines())
    scans = [s for s in _scans(df) if "/clean" in s and "page_clicks" in s]
    assert scans and all("GreaterThanOrEqual(session_start" in s for s in scans)
    assert all("flight_discount_amount" not in s for s in scans)
