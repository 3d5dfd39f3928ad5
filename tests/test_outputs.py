"""Places and formats of written results, and jobs over a log that is stored as a folder."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope.operators.clustering import kmeans_partition
from tripscope.operators.sessions import cohort_sessions
from tripscope.plans import jobs
from tripscope.sources import export


@pytest.fixture()
def outputs(spark, scratch):
    spark.conf.set("spark.tripscope.outputDir", f"{scratch}/out")
    yield f"{scratch}/out"
    spark.conf.unset("spark.tripscope.outputDir")


def test_stream_reads_a_log_stored_as_a_folder_and_resumes(spark, data_dir, scratch, outputs):
    log = spark.read.parquet(f"{data_dir}/sf0.001/sessions.parquet")
    log.repartition(3).write.parquet(f"{scratch}/in/sessions.parquet")
    for name in ("users", "flights", "hotels", "session_exclusions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    expected = log.select("session_id").distinct().count()
    assert jobs.sessions_stream_dedup(spark, f"{scratch}/in").count() == expected
    # A later delivery of one known session, dated earlier, and one new session.
    known = log.orderBy("session_id").limit(1)
    early = known.withColumn("ingested_at", F.lit("2001-01-01 00:00:00").cast("timestamp_ntz"))
    early.union(known.withColumn("session_id", F.lit("new"))).write.mode("append").parquet(f"{scratch}/in/sessions.parquet")
    after = jobs.sessions_stream_dedup(spark, f"{scratch}/in")
    assert after.count() == expected + 1
    assert after.where("year(ingested_at) = 2001").count() == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_cohort_start_does_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        starts = spark.sql(
            "SELECT timestamp_ntz'2023-01-04 23:59:59' AS session_start UNION ALL SELECT timestamp_ntz'2023-01-05 00:00:00'")
        assert cohort_sessions(starts, dt.datetime(2023, 1, 5)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_export_keeps_blanks_quotes_line_breaks_and_null(spark, scratch):
    rows = [(1, " a "), (2, 'say "x"\\'), (3, "two\nlines, one comma"), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    back = export.export_and_verify(spark, df, f"{scratch}/csv", df.schema, "csv")
    assert sorted(map(tuple, back.collect())) == rows


def test_a_second_export_replaces_the_first(spark, outputs):
    first = spark.range(5)
    export.write_table(first, f"{outputs}/t")
    export.write_table(spark.range(2), f"{outputs}/t")
    assert spark.read.parquet(f"{outputs}/t").count() == 2
    assert export.has_table(spark, f"{outputs}/t") and not export.has_table(spark, f"{outputs}/none")


def test_clusters_are_never_empty_and_centres_are_means(spark):
    points = [(k, [float(x), float(x * x % 7)]) for k, x in enumerate([0, 0, 0, 0, 1, 9, 9, 30])]
    scores = spark.createDataFrame(points, "user_id long, components array<double>")
    part = kmeans_partition(scores, 4)
    means = part.assigned.groupBy("cluster").agg(F.avg(F.col("components")[0]).alias("x"), F.count("*").alias("n")).orderBy("cluster").collect()
    assert [m.n for m in means] == part.sizes and len(means) == 4
    assert [m.x for m in means] == pytest.approx([c[0] for c in part.centroids])
    with pytest.raises(ValueError):
        kmeans_partition(scores, 5)
