"""Segment tables for the dashboard: crosstabs, category counts and profiles.

Every output here has one row per segment (and feature), a number bounded by the label
and feature lists, so shares are computed with a window over that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.segments import LABEL_COLUMNS, SEGMENT_COLUMNS

CATEGORICAL_FEATURES = [
    "gender",
    "home_country",
    "home_city",
    "has_children",
    "is_married",
    "is_family",
    "age_group",
    *LABEL_COLUMNS,
]
_NOT_NUMERIC = {"user_id", "home_city", "age_group", "tot_flight_distance_km", *LABEL_COLUMNS}
# The numeric features used for exploration and clustering, in table order.
NUMERIC_FEATURES = [c for c in SEGMENT_COLUMNS if c not in _NOT_NUMERIC]


def _share(count: Column, over: list[str] | None = None) -> Column:
    w = Window.partitionBy(*over) if over else Window.partitionBy()
    return count / F.sum(count).over(w)


def segment_crosstab(segments: DataFrame) -> DataFrame:
    """Customers per occurring combination of the three rule labels, with their share."""
    counts = segments.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share", _share(F.col("users")))


def _label_rows(segments: DataFrame, extra: list[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("segmentation"), F.col(c).alias("label")) for c in LABEL_COLUMNS])
    )
    return segments.select(*extra, pairs.alias("p")).select(*extra, "p.segmentation", "p.label")


def category_counts(segments: DataFrame) -> DataFrame:
    """Customers per value of each categorical feature and label; NULL is its own value."""
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL_FEATURES]
        )
    )
    counts = (
        segments.select(pairs.alias("p"))
        .select("p.feature", "p.value")
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return counts.withColumn("share", _share(F.col("users"), ["feature"]))


def rule_segment_profiles(segments: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Size, share and feature means of each rule-based segment."""
    rows = _label_rows(segments, features)
    wide = rows.groupBy("segmentation", "label").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in features]
    )
    total = F.sum("users").over(Window.partitionBy("segmentation"))
    long = wide.withColumn("_total", total).unpivot(
        ["segmentation", "label", "users", "_total"], features, "feature", "mean_value"
    )
    return long.select(
        "segmentation", "label", "feature", "users", (F.col("users") / F.col("_total")).alias("share"), "mean_value"
    )


def segment_profiles(clustered: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Size, share and feature means of each k-means segment, from the features and the cluster of every customer."""
    wide = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in features])
    long = wide.withColumn("_total", F.sum("users").over(Window.partitionBy())).unpivot(
        ["cluster", "users", "_total"], features, "feature", "mean_value"
    )
    return long.select(
        "cluster", "feature", "users", (F.col("users") / F.col("_total")).alias("share"), "mean_value"
    )


def cluster_rule_crosstab(segments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Customers per cluster and rule label, with the share of the cluster."""
    joined = segments.select("user_id", *LABEL_COLUMNS).join(clusters, "user_id", "inner")
    rows = _label_rows(joined, ["cluster"])
    counts = rows.groupBy("cluster", "segmentation", "label").agg(F.count(F.lit(1)).alias("users"))
    return counts.withColumn("share_of_cluster", _share(F.col("users"), ["cluster", "segmentation"]))


def segment_spend_share(segments: DataFrame) -> DataFrame:
    """Per rule label: customers, kept trips and net flight and hotel spend, each beside
    its share of the whole, so a segment can be sized by value as well as headcount.
    A share is NULL when the whole is zero."""
    measures = {
        "trips": "total_trips",
        "flight_spend": "total_paid_for_flights_after_disc",
        "hotel_spend": "total_paid_for_hotels_after_disc",
    }
    sums = (
        _label_rows(segments, list(measures.values()))
        .groupBy("segmentation", "label")
        .agg(F.count(F.lit(1)).alias("users"), *[F.sum(src).alias(name) for name, src in measures.items()])
    )
    whole = Window.partitionBy("segmentation")

    def share(name: str) -> Column:
        return F.try_divide(F.col(name), F.sum(name).over(whole)).cast("double")

    return sums.select(
        "segmentation",
        "label",
        "users",
        share("users").alias("user_share"),
        "trips",
        share("trips").alias("trip_share"),
        "flight_spend",
        share("flight_spend").alias("flight_spend_share"),
        "hotel_spend",
        share("hotel_spend").alias("hotel_spend_share"),
    )
