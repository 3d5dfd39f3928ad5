"""Streaming upkeep: landed in several files, stopped, restarted and replayed, the
streamed tables must equal the batch results over the whole log."""

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripscope.plans.segmentation import Segmentation
from tripscope.sources.schemas import SESSIONS
from tripscope.sources.tables import load_tables
from tripscope.streaming import sessions_stream as st
from tripscope.streaming.buckets import BUCKETS, BucketedTable, buckets_of

PARTS = 4


def _land(root: str, landing: str, parts: range) -> None:
    table = pq.read_table(f"{root}/sessions.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    size = -(-table.num_rows // PARTS)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{landing}/sessions-{i}.parquet")
        time.sleep(1.1)  # file streams pick files up in modification-time order


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(r[i]) for i in key))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


@pytest.fixture(scope="module")
def streamed(spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/sf0.001"
    landing = str(tmp_path_factory.mktemp("landing"))
    state = str(tmp_path_factory.mktemp("state"))
    static = load_tables(spark, root)
    states = {n: f"{state}/{n}" for n in ("dedup", "trips", "engagement", "segments")}

    def handlers():
        return {
            "dedup": st.dedup_handler(spark, states["dedup"]),
            "trips": st.trip_status_handler(spark, states["trips"]),
            "engagement": st.engagement_handler(spark, states["engagement"], static),
            "segments": st.segments_handler(spark, states["segments"], static),
        }

    _land(root, landing, range(0, 2))
    for name, handler in handlers().items():
        st.run(spark, landing, states[name], handler)
    # Forget the last committed batch of each stream, as if it stopped before committing:
    # the restart replays that batch and must not count it twice.
    for name in states:
        commits = f"{states[name]}/_progress/commits"
        last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")
    _land(root, landing, range(2, PARTS))
    for name, handler in handlers().items():
        st.run(spark, landing, states[name], handler)
    return root, states


def test_clean_log_equals_batch(spark, streamed):
    root, states = streamed
    seg = Segmentation.from_path(spark, root)
    _close(_rows(st.read_clean(spark, states["dedup"]), [0]), _rows(seg.clean_sessions, [0]))


def test_trip_status_equals_batch(spark, streamed):
    root, states = streamed
    clean = Segmentation.from_path(spark, root).clean_sessions.where(F.col("trip_id").isNotNull())
    want = clean.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("cancellation"), 1)).alias("cancelling_sessions"),
    ).withColumn("cancelled", F.col("cancelling_sessions") > 0)
    got = BucketedTable(spark, f"{states['trips']}/{st.TRIP_STATUS}", "trip_id", st.TRIP_STATUS_SCHEMA).read()
    _close(_rows(got.select("trip_id", "sessions", "cancelling_sessions", "cancelled"), [0]), _rows(want, [0]))


def test_engagement_totals_equal_batch(spark, streamed):
    root, states = streamed
    parts = Segmentation.from_path(spark, root).trip_parts.all_rows()
    want = parts.groupBy("user_id").agg(
        F.sum("number_of_sessions_per_trip").alias("s"),
        F.sum("number_of_page_click_per_trip").alias("c"),
        (F.coalesce(F.sum("minutes_centi"), F.lit(0)) / F.lit(100.0)).alias("m"),
    )
    got = BucketedTable(spark, f"{states['engagement']}/{st.ENGAGEMENT}", "user_id", st.ENGAGEMENT_SCHEMA).read()
    _close(_rows(got, [0]), _rows(want, [0]))


def test_segments_equal_batch(spark, streamed):
    root, states = streamed
    want = Segmentation.from_path(spark, root).customer_segments
    from tripscope.operators.segments import SEGMENTS_DDL

    got = BucketedTable(spark, f"{states['segments']}/{st.SEGMENTS}", "user_id", SEGMENTS_DDL).read()
    assert got.columns == want.columns
    _close(_rows(got, [0]), _rows(want, [0]))


def test_small_batch_leaves_other_buckets_alone(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k", "k bigint, v string")
    rows = lambda pairs: spark.createDataFrame(pairs, "k bigint, v string")
    table.replace(0, rows([(k, "a") for k in range(1000)]), rows([(k, "a") for k in range(1000)]))
    first = table._folders()
    assert len(first) == BUCKETS
    changed = rows([(5, "b"), (6, "b")])
    table.replace(1, changed, changed.where("k = 5"))
    own = buckets_of(changed, "k")
    second = table._folders()
    assert {b for b in first if second[b] != first[b]} == set(own)
    want = {k: "a" for k in range(1000) if k != 6} | {5: "b"}
    assert {r.k: r.v for r in table.read().collect()} == want
    assert {r.k for r in table.read(own).collect()} < set(want)
    # Repeated after a stop, the batch starts from the state before it.
    again = BucketedTable(spark, f"{scratch}/t", "k", "k bigint, v string")
    again.replace(1, changed, changed.where("k = 5"))
    assert {r.k: r.v for r in again.read().collect()} == want


def test_replaced_buckets_are_deleted_a_batch_later(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k", "k bigint, v bigint")
    folders = []
    for batch in range(4):
        row = spark.createDataFrame([(1, batch)], "k bigint, v bigint")
        table.replace(batch, row, row)
        folders += table._folders().values()
    assert [os.path.exists(f) for f in folders] == [False, False, True, True]


def test_cancellation_by_another_customer_reaches_the_trip(spark, data_dir, scratch):
    """Made-up sessions: customer 2 cancels a trip that customer 1 booked in an earlier batch."""
    static = load_tables(spark, f"{data_dir}/sf0.001")
    start = dt.datetime(2023, 3, 1)
    row = lambda k, user, trip, cancels: (f"s{k}", user, trip, start, start + dt.timedelta(minutes=5), False, False, None, None, 10, cancels, start + dt.timedelta(days=k))
    batches = [[row(0, 1, "t", False), row(1, 3, None, False)], [row(2, 2, "t", True)], [row(3, 2, "t", True), row(2, 2, "t", True)]]
    handle = st.engagement_handler(spark, scratch, static)
    for k, batch in enumerate(batches):
        handle(spark.createDataFrame(batch, SESSIONS), k)
    found = BucketedTable(spark, f"{scratch}/{st.ENGAGEMENT}", "user_id", st.ENGAGEMENT_SCHEMA).read().collect()
    assert {r.user_id: r.total_number_of_sessions for r in found} == {1: 2, 2: 4, 3: 1}
