"""Moves between labels from one snapshot date to the next."""

import datetime as dt

from pyspark.sql import functions as F

from tripscope.config import DEFAULT
from tripscope.operators.movement import segment_migration
from tripscope.operators.segments import LABEL_COLUMNS
from tripscope.plans import jobs


def test_moves_are_counted_between_consecutive_dates(spark):
    dates = (dt.date(2023, 4, 1), dt.date(2023, 5, 1), dt.date(2023, 6, 1))
    rows = [(1, dates[0], "a"), (1, dates[1], "b"), (1, dates[2], "b"), (2, dates[1], "a"), (2, dates[2], "b")]
    labels = spark.createDataFrame([(u, d, x, "same", "same") for u, d, x in rows], ["user_id", "as_of", *LABEL_COLUMNS])
    found = segment_migration(labels, dates).where(F.col("segmentation") == LABEL_COLUMNS[0]).collect()
    assert {(r.from_as_of, r.to_as_of, r.from_label, r.to_label): r.users for r in found} == {
        (dates[0], dates[1], "a", "b"): 1,
        (dates[0], dates[1], None, "a"): 1,
        (dates[1], dates[2], "b", "b"): 1,
        (dates[1], dates[2], "a", "b"): 1,
    }


def test_last_snapshot_is_the_published_segmentation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    moved = jobs.segment_migration(spark, root).where(F.col("to_as_of") == F.lit(DEFAULT.as_of))
    found = {(r.segmentation, r.to_label): r.users for r in moved.groupBy("segmentation", "to_label").agg(F.sum("users").alias("users")).collect()}
    published = jobs.customer_segments(spark, root).unpivot("user_id", LABEL_COLUMNS, "segmentation", "label")
    assert found == {(r.segmentation, r.label): r["count"] for r in published.groupBy("segmentation", "label").count().collect()}


def test_active_users_are_found_without_the_bookings(spark, data_dir):
    plan = jobs.active_users(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "birthdate" in plan
    assert "hotel_name" not in plan and "trip_airline" not in plan and "destination" not in plan
