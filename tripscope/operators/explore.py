"""Exploration of the customer features: summaries, histograms and correlations.

The wide customer table is turned into long (feature, value) rows so one grouped
aggregation covers every feature; Spark combines partial results in each map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators.profiles import NUMERIC_FEATURES


def long_values(segments: DataFrame, features: list[str] = NUMERIC_FEATURES, *keep: str) -> DataFrame:
    """(feature, value) rows beside the columns in ``keep``, value as double and NULL kept."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    )
    return segments.select(*keep, pairs.alias("p")).select(*keep, "p.feature", "p.value")


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def running_counts(values: DataFrame, counts: dict[str, Column], keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Count values in order without sorting all values of a feature in one task.

    ``values`` has ``keys`` (the feature first) and value; ``counts`` names the counts to keep
    per distinct value. These are range-partitioned by feature and value, and each range only
    needs the totals of the ranges before it. Returns the distinct values with their range as
    ``part``, and per feature and range each count's total up to its end (``<name>_to``) and over
    all (``<name>_all``). The values are checkpointed, since ranges drawn again could differ.
    """
    distinct = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(*[c.alias(n) for n, c in counts.items()])
    ranged = distinct.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    ranges = ranged.groupBy(*keys, "part").agg(*[F.sum(n).alias(n) for n in counts])
    so_far = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranges.select(
        *keys, "part", *[F.sum(n).over(so_far).alias(f"{n}_to") for n in counts],
        *[F.sum(n).over(Window.partitionBy(*keys)).alias(f"{n}_all") for n in counts], *[F.col(n).alias(f"{n}_own") for n in counts])
    return ranged, totals


def exact_quartiles(long: DataFrame) -> DataFrame:
    """q1, median and q3 per feature: the smallest value with at least 25%, 50% and 75%
    of the feature's non-NULL values at or below it.

    Only the ranges of values that hold a quartile are searched.
    """
    ranged, totals = running_counts(long, {"n": F.count(F.lit(1))}, ["feature"])
    quarters = {"q1": 1, "median": 2, "q3": 3}
    holds = [(F.col("n_to") * 4 >= F.col("n_all") * q) & ((F.col("n_to") - F.col("n_own")) * 4 < F.col("n_all") * q) for q in quarters.values()]
    searched = ranged.join(F.broadcast(totals.where(holds[0] | holds[1] | holds[2])), ["feature", "part"])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = searched.withColumn("at", F.col("n_to") - F.col("n_own") + F.sum("n").over(so_far))
    return at.groupBy("feature").agg(*[F.min(F.when(F.col("at") * 4 >= F.col("n_all") * q, F.col("value"))).alias(name) for name, q in quarters.items()])


def feature_drift(snapshots: DataFrame, dates: tuple[dt.date, ...], features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """How far each feature's distribution moves from one snapshot date to the next.

    ``snapshots`` has as_of and the features. One row per pair of consecutive dates and feature:
    from_mean and to_mean, and ks, the largest difference between the shares of customers at or
    below any value (the two-sample Kolmogorov-Smirnov distance). Values are compared to 6
    decimals and NULLs left out; ks is NULL where a date has no value.
    """
    long = long_values(snapshots, features, "as_of")
    steps = list(zip(dates, dates[1:]))
    is_date = lambda date: F.col("as_of") == F.lit(date)
    names = [f"n{k}" for k in range(len(dates))]
    counts = {n: F.count_if(is_date(date)) for n, date in zip(names, dates)}
    rounded = long.withColumn("value", F.round("value", 6) + F.lit(0.0))  # -0.0 counts as 0
    ranged, totals = running_counts(rounded, counts, ["feature"])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {n: F.try_divide(F.col(f"{n}_to") - F.col(f"{n}_own") + F.sum(n).over(so_far), F.col(f"{n}_all")) for n in names}
    shares = ranged.join(F.broadcast(totals), ["feature", "part"]).select("feature", *[c.alias(n) for n, c in share.items()])
    apart = shares.groupBy("feature").agg(*[F.max(F.abs(F.col(names[k]) - F.col(names[k + 1]))).alias(f"ks{k}") for k in range(len(steps))])
    means = long.groupBy("feature").agg(*[F.avg(F.when(is_date(date), F.col("value"))).alias(f"mean{k}") for k, date in enumerate(dates)])
    each = F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("from_as_of"), F.lit(b).alias("to_as_of"), F.col(f"mean{k}").alias("from_mean"), F.col(f"mean{k + 1}").alias("to_mean"),
            F.col(f"ks{k}").alias("ks"))
        for k, (a, b) in enumerate(steps)]))
    listed = snapshots.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (
        listed.join(F.broadcast(means), "feature", "left").join(F.broadcast(apart), "feature", "left").select("feature", each.alias("s"))
        .select("s.from_as_of", "s.to_as_of", "feature", "s.from_mean", "s.to_mean", "s.ks"))


def approx_quartiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch; rank error about count / accuracy."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("feature")
        .agg(q.alias("q"))
        .select("feature", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


SUMMARY_COLUMNS = ["feature", "count", "nulls", "mean", "stddev", "min", "q1", "median", "q3", "max"]


def feature_summary(segments: DataFrame, features: list[str] = NUMERIC_FEATURES, approximate: bool = False) -> DataFrame:
    """Count, NULLs, mean, sample deviation, range and quartiles of every feature."""
    long = long_values(segments, features)
    quart = approx_quartiles(long) if approximate else exact_quartiles(long)
    return _moments(long).join(quart, "feature", "left").select(*SUMMARY_COLUMNS)


def feature_histograms(segments: DataFrame, features: list[str] = NUMERIC_FEATURES, bins: int = 10) -> DataFrame:
    """Equal-width histograms of every feature over [min, max], the maximum in the last bin.

    Bin edges are min + i * w for i = 0..bins, so each bin's upper edge is the next bin's
    lower edge and every value is counted exactly once: x falls in the bin with
    lower <= x < upper. The first guess from (x - min) / w is corrected against the
    computed edges. A constant feature puts every value in bin 1. Empty bins are listed
    with count 0.
    """
    long = long_values(segments, features).where(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )

    def lower(b):
        return F.col("lo") + (b - 1) * F.col("w")

    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    located = long.join(ranges, "feature").withColumn("b", F.when(F.col("w") > 0, guess).otherwise(F.lit(1)))
    located = located.withColumn(
        "b",
        F.when(F.col("w") <= 0, F.lit(1))
        .when(F.col("value") >= F.col("hi"), F.lit(bins))
        .when(F.col("value") < lower(F.col("b")), F.col("b") - 1)
        .when(F.col("value") >= lower(F.col("b") + 1), F.col("b") + 1)
        .otherwise(F.col("b")),
    ).withColumn("b", F.least(F.greatest(F.col("b"), F.lit(1)), F.lit(bins)))
    counts = located.groupBy("feature", "b").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("b"))
    return (
        grid.join(counts, ["feature", "b"], "left")
        .select(
            "feature",
            F.col("b").alias("bin"),
            lower(F.col("b")).alias("lower"),
            lower(F.col("b") + 1).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
        )
    )


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of features and task: sums and ranges over the rows that have both values."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        flat = batch.column(0).flatten()
        x = flat.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        has = flat.is_valid().to_numpy(zero_copy_only=False).reshape(x.shape)
        value, there = np.where(has, x, 0.0), has.astype(float)
        # Row a, column b: over the rows that have b, as a is 0 where it is missing.
        found = {"n": there.T @ there, "sx": value.T @ there, "sxx": (value * value).T @ there, "sxy": value.T @ value}
        low, high = np.where(has, x, np.inf), np.where(has, x, -np.inf)
        found["lo"] = np.stack([low[own].min(axis=0, initial=np.inf) for own in has.T], axis=1)
        found["hi"] = np.stack([high[own].max(axis=0, initial=-np.inf) for own in has.T], axis=1)
        for name, part in found.items():
            join = {"lo": np.minimum, "hi": np.maximum}.get(name, np.add)
            total[name] = join(total[name], part) if name in total else part
    if total:
        a, b = np.triu_indices(len(total["n"]), 1)
        t = total
        columns = [
            a, b, t["n"][a, b].astype(np.int64), t["sx"][a, b], t["sx"][b, a], t["sxx"][a, b], t["sxx"][b, a], t["sxy"][a, b],
            t["lo"][a, b], t["hi"][a, b], t["lo"][b, a], t["hi"][b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n", *_SUMS, *_RANGES])


_SUMS = ("sx", "sy", "sxx", "syy", "sxy")
_RANGES = ("x_lo", "x_hi", "y_lo", "y_hi")


def feature_correlations(spark: SparkSession, segments: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of every unordered feature pair over customers with both values.

    Values are first centred on each feature's overall mean (the only numbers brought to
    the driver), which keeps the one-pass sums well conditioned. Products of each task's
    matrix of values and of which are there give the sums of all pairs. NULL when fewer than
    two customers have both values or either feature is constant over them.
    """
    means = segments.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    centred = segments.select(
        F.array(
            *[F.col(c).cast("double") - F.lit(means[c] if means[c] is not None else 0.0) for c in features]
        ).alias("v")
    )
    pairs = list(combinations(range(len(features)), 2))
    sums = (
        centred.mapInArrow(_pair_sums, "a long, b long, n long, " + ", ".join(f"{c} double" for c in (*_SUMS, *_RANGES)))
        .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", *_SUMS)], *[(F.min if c.endswith("lo") else F.max)(c).alias(c) for c in _RANGES])
    )
    names = spark.createDataFrame(
        [(i, j, features[i], features[j]) for i, j in pairs], "a int, b int, feature_a string, feature_b string"
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = cov / F.sqrt(vx * vy)
    defined = (F.col("n") >= 2) & (F.col("x_lo") < F.col("x_hi")) & (F.col("y_lo") < F.col("y_hi"))
    return names.join(sums, ["a", "b"], "left").select(
        "feature_a",
        "feature_b",
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("correlation"),
    )
