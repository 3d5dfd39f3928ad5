"""Refit the data-driven segments on a new date, and keep the meaning of their numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import DEFAULT, SegmentationConfig
from tripscope.operators import clustering as cl
from tripscope.plans.workflow import SegmentClustering
from tripscope.sources import export

SCHEMA = "as_of date, user_id bigint, segment int, previous_segment int"


def keep_numbers(shared: dict[tuple[int, int], int], clusters: int, k: int) -> list[int]:
    """A different number below ``k`` for each cluster, so that most customers keep theirs.

    ``shared`` counts customers by (cluster, number before). The best choice is found for every set
    of numbers in use, one cluster after another.
    """
    best: dict[int, tuple[int, list[int]]] = {0: (0, [])}
    for cluster in range(clusters):
        longer: dict[int, tuple[int, list[int]]] = {}
        for used, (kept, numbers) in best.items():
            for number in range(k):
                if not used >> number & 1:
                    choice = (kept + shared.get((cluster, number), 0), [*numbers, number])
                    key = used | 1 << number
                    longer[key] = max(longer.get(key, choice), choice, key=lambda c: c[0])
        best = longer
    return max(best.values(), key=lambda c: c[0])[1]


def refresh_segments(
    spark: SparkSession, customers: DataFrame, as_of: dt.date, before: dt.date | None, k: int, folder: str, cfg: SegmentationConfig = DEFAULT,
    run: SegmentClustering | None = None,
) -> None:
    """Cluster the customers of one date and write their segments and the fitted model below ``folder``.

    Only this date's files are replaced. ``before`` is an earlier date that has been written there,
    whose segment numbers are carried over. ``run`` is a clustering of these customers that was made
    to choose k, whose partition is taken over.
    """
    part = run.sweep.get(k) if run else None
    run = run or SegmentClustering(spark, customers, cfg)
    part = part or cl.partition_or_vectors(run.scores, k, cfg.seed)
    now = run.scores.select("user_id", part.label.alias("cluster"))
    if before is None:
        numbers = list(range(part.k))
        joined = now.withColumn("previous_segment", F.lit(None).cast("int"))
    else:
        earlier = spark.read.parquet(f"{folder}/segments/as_of={before.isoformat()}").select("user_id", F.col("segment").alias("previous_segment"))
        joined = now.join(earlier, "user_id", "left")
        counts = joined.where("previous_segment is not null").groupBy("cluster", "previous_segment").count().collect()
        numbers = keep_numbers({(r[0], r[1]): r[2] for r in counts}, part.k, k)
    segment = F.element_at(F.array(*map(F.lit, numbers)), F.col("cluster") + 1).alias("segment")
    export.write_table(joined.select("user_id", segment, "previous_segment"), f"{folder}/segments/as_of={as_of.isoformat()}")
    model = cl.SegmentationModel(run.scaler, run.kept_loadings(), part.centroids, part.k, cfg.seed, numbers)
    model.save(spark, f"{folder}/models/as_of={as_of.isoformat()}")


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of all dates that have been written."""
    return spark.read.schema(SCHEMA).parquet(f"{folder}/segments").select("as_of", "user_id", "segment", "previous_segment")
