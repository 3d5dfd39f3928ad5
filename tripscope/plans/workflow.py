"""The data-driven segmentation workflow over a written segmentation table.

prepare features -> principal components -> k sweep (elbow and silhouette) -> choose k ->
k-means -> 2-D projection and profiles. The standardised vectors and the component
scores are checkpointed to the session's checkpoint folder: every k-means iteration
and evaluation rereads them instead of recomputing the feature pipeline, and a lost
executor only costs the rereads.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import DEFAULT, SegmentationConfig
from tripscope.operators import clustering as cl
from tripscope.operators import kmeans
from tripscope.operators.explore import SUMMARY_COLUMNS, feature_summary
from tripscope.operators.profiles import NUMERIC_FEATURES, segment_profiles
from tripscope.session import checkpoint_root
from tripscope.sources import export


class SegmentClustering:
    def __init__(self, spark: SparkSession, segments: DataFrame, cfg: SegmentationConfig = DEFAULT,
                 features: list[str] = NUMERIC_FEATURES):
        self.spark = spark
        self.segments = segments
        self.cfg = cfg
        self.features = list(features)
        checkpoint_root(spark)

    @cached_property
    def scaler(self) -> cl.Scaler:
        return cl.fit_scaler(self.segments, self.features)

    @cached_property
    def standardised(self) -> DataFrame:
        return cl.standardise(self.segments, self.scaler).checkpoint(eager=True)

    @cached_property
    def components(self) -> cl.Components:
        return cl.fit_components(self.standardised, self.features, self.cfg.pca_variance)

    def kept_loadings(self) -> list[list[float]]:
        c = self.components
        return c.loadings[:, : c.k].T.tolist()

    @cached_property
    def projected(self) -> DataFrame:
        """user_id, components (the kept scores) and plot (the first two scores) of every customer."""
        c = self.components
        loadings = c.loadings[:, : max(c.k, 2)].T.tolist()
        scores = cl.project(self.standardised, loadings, "plot")
        return scores.select("user_id", F.slice("plot", 1, c.k).alias("components"), F.slice("plot", 1, 2).alias("plot")).checkpoint(eager=True)

    @property
    def scores(self) -> DataFrame:
        return self.projected.select("user_id", "components")

    @cached_property
    def sweep(self) -> dict[int, cl.Partition]:
        """One partition per k, all fitted in the same scans; a k that exceeds the number of distinct customers is left out."""
        ks = list(self.cfg.k_values)
        found = cl.fit_partitions(self.scores, [(k, self.cfg.seed) for k in ks])
        return {k: part for k, part in zip(ks, found) if part is not None}

    @cached_property
    def best_k(self) -> int:
        """The chosen k; 1 if there are too few customers to tell groups apart."""
        return cl.choose_k({k: (p.silhouette, p.wssse) for k, p in self.sweep.items()}) if self.sweep else 1

    @cached_property
    def final(self) -> cl.Partition:
        return self.sweep[self.best_k] if self.sweep else cl.one_cluster(self.scores)

    def model(self) -> cl.SegmentationModel:
        return cl.SegmentationModel(self.scaler, self.kept_loadings(), self.final.centroids, self.best_k, self.cfg.seed)

    # --- published tables -------------------------------------------------------------

    def clusters(self) -> DataFrame:
        return self.final.assigned.select("user_id", "cluster")

    def loadings_table(self) -> DataFrame:
        c = self.components
        rows = [(j + 1, f, float(c.loadings[i, j])) for j in range(c.k) for i, f in enumerate(self.features)]
        return self.spark.createDataFrame(rows, "component int, feature string, loading double")

    def explained_variance_table(self) -> DataFrame:
        c = self.components
        share = c.share
        cum = share.cumsum()
        rows = [
            (j + 1, float(c.eigenvalues[j]), float(share[j]), float(cum[j]), j + 1 <= c.k)
            for j in range(len(c.eigenvalues))
        ]
        return self.spark.createDataFrame(
            rows, "component int, eigenvalue double, share double, cumulative_share double, kept boolean"
        )

    def elbow_table(self) -> DataFrame:
        return self.spark.createDataFrame([(k, p.wssse) for k, p in self.sweep.items()], "k int, wssse double")

    def silhouette_table(self) -> DataFrame:
        return self.spark.createDataFrame([(k, p.silhouette) for k, p in self.sweep.items()], "k int, silhouette double")

    def choice_table(self) -> DataFrame:
        rows = [(self.best_k, self.final.silhouette, self.final.wssse)] if self.sweep else []
        return self.spark.createDataFrame(rows, "k int, silhouette double, wssse double")

    def centroids_table(self) -> DataFrame:
        p = self.final
        rows = [(i, p.sizes[i], p.centroids[i], p.cluster_wssse[i]) for i in range(len(p.sizes))]
        return self.spark.createDataFrame(rows, "cluster int, users bigint, centroid array<double>, wssse double")

    def stability_table(self) -> DataFrame:
        """k-means at the chosen k refitted from each of the further seeds: its cost and
        the adjusted Rand index of its assignment against the published one. Values near
        1 mean the segments do not hinge on the starting centres."""
        seeds = list(self.cfg.stability_seeds) if self.sweep else []
        parts = cl.fit_partitions(self.scores, [(self.best_k, seed) for seed in seeds])
        index, _ = cl.agreements(self.scores, self.final, [kmeans.Fit(np.array(p.centroids)) for p in parts])
        rows = [(seed, self.best_k, part.wssse, value) for seed, part, value in zip(seeds, parts, index)]
        return self.spark.createDataFrame(rows, "seed int, k int, wssse double, adjusted_rand_index double")

    def bootstrap_table(self) -> DataFrame:
        """k-means at the chosen k refitted on resamples of the customers, one row per draw.

        Values of the adjusted Rand index near 1 mean the segments do not hinge on who happens
        to be in the data. A draw with fewer distinct customers than clusters is left out."""
        fits = cl.bootstrap_fits(self.scores, self.final, self.cfg.bootstrap_draws, self.cfg.seed) if self.sweep else []
        rows = [(fit.draw + 1, distinct, fit.centres.tolist(), index) for fit, index, distinct in fits]
        return self.spark.createDataFrame(rows, "draw int, distinct_users bigint, centroids array<array<double>>, adjusted_rand_index double")

    def projection_2d(self) -> DataFrame:
        """First two scores and cluster of every customer, from one row of the scores. pc2 is NULL with a single feature."""
        return self.projected.select(
            "user_id", F.get("plot", F.lit(0)).alias("pc1"), F.get("plot", F.lit(1)).alias("pc2"), self.final.label.alias("cluster"))

    def clustered(self, path: str) -> DataFrame:
        """The features of every customer with cluster, pc1 and pc2, written to ``path`` and read back."""
        table = self.segments.select("user_id", *self.features).join(self.projection_2d(), "user_id")
        export.write_table(table, path)
        return export.read_table(self.spark, path, table.schema)

    def report(self, path: str) -> DataFrame:
        """The whole run as one table, one row per cluster and feature.

        users, share, pc1_mean and pc2_mean describe the cluster; cluster_mean is the feature's mean
        in it, beside the feature's statistics over all customers. lift is how many standard
        deviations the cluster lies above them. The run's k, silhouette, cost and number of
        components are repeated in every row. All parts are read from one written table.
        """
        clustered = self.clustered(path)
        profiles = segment_profiles(clustered, features=self.features)
        places = clustered.groupBy("cluster").agg(F.avg("pc1").alias("pc1_mean"), F.avg("pc2").alias("pc2_mean"))
        summary = feature_summary(clustered, self.features)
        lift = F.try_divide(F.col("cluster_mean") - F.col("mean"), F.col("stddev"))
        return (
            profiles.withColumnRenamed("mean_value", "cluster_mean").join(F.broadcast(places), "cluster").join(F.broadcast(summary), "feature")
            .select(
                "cluster", "users", "share", "pc1_mean", "pc2_mean", "feature", "cluster_mean", lift.alias("lift"), *SUMMARY_COLUMNS[1:],
                F.lit(self.best_k).alias("k"), F.lit(self.final.silhouette).cast("double").alias("silhouette"), F.lit(self.final.wssse).alias("wssse"),
                F.lit(self.components.k).alias("k_pca")))
