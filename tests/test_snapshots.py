"""Snapshots of several dates from one pass over the log equal those built date by date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_tables, session_row, write_tables
from tests.frames import differences
from tripscope.functions.numeric import round_ratio
from tripscope.operators.segments import SEGMENT_COLUMNS
from tripscope.plans.segmentation import Segmentation

DATES = (dt.date(2023, 4, 1), dt.date(2023, 5, 1), dt.date(2024, 2, 1))


@pytest.mark.parametrize("later", [False, True])
def test_all_dates_at_once(spark, scratch, later):
    rows = golden_tables()
    april, may = dt.datetime(2023, 4, 1), dt.datetime(2023, 5, 3, 9)
    rows["sessions"] += [
        session_row("a", 1, "t1", start=april, cancel=True), session_row("b", 1, "t1", start=may, cancel=True, h_rate=0.3),
        session_row("c", 1, "t2", start=april, f_rate=0.4, h_rate=0.1), session_row("d", 4, start=april, seconds=-7), session_row("e", 4, "t9", start=may)]
    if later:
        rows["sessions"] += [session_row("f", 2, "t4", start=dt.datetime(2024, 2, 1)), session_row("g", 1, "t4", start=dt.datetime(2024, 3, 1), cancel=True)]
    seg = Segmentation.from_path(spark, write_tables(spark, scratch, rows))
    seg.write_snapshots(f"{scratch}/out", DATES, SEGMENT_COLUMNS[1:], whole=True)
    found = spark.read.parquet(f"{scratch}/out").toPandas()
    assert found["as_of"].isna().any() == later
    for date in (*DATES, *[None] * later):
        own = found[found["as_of"].isna() if date is None else found["as_of"] == date].drop(columns="as_of")
        want = (seg if date is None else seg.snapshot(date)).customer_segments.toPandas()
        assert len(want) and differences(own, want) == []


def test_rounding_is_exact_for_small_and_large_numbers(spark):
    values = [(5, 2), (-5, 2), (4, 3), (0, 7), (10**16 - 1, 2), (10**16 + 1, 2), (-(2**63), 3), (7, 0), (None, 3), (7, None)]
    got = [r[0] for r in spark.createDataFrame(values, "n long, d long").coalesce(1).select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [3, -3, 1, 0, 5 * 10**15, 5 * 10**15 + 1, -3074457345618258603, None, None, None]
