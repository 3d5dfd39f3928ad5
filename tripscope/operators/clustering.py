"""Data-driven segments: impute, standardise, principal components, k-means.

Only fitted parameters ever reach the driver: per-feature fill values, means and
deviations, the feature covariance (computed by MLlib across the cluster), components
and k centroids, all bounded by the number of features and k. Rows stay distributed;
nearest-centroid assignment is a native array expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import kmeans
from tripscope.operators.profiles import NUMERIC_FEATURES


# --- preparation ----------------------------------------------------------------------


@dataclass(frozen=True)
class Scaler:
    """Fill value (most frequent value, ties to the smallest), mean and sample deviation
    of each feature after filling; a feature with deviation 0 standardises to 0."""

    features: list[str]
    fill: list[float | None]
    mean: list[float]
    std: list[float]

    def to_json(self) -> dict:
        return {"features": self.features, "fill": self.fill, "mean": self.mean, "std": self.std}


def _filled(i: int, name: str, fill: list[float | None]) -> Column:
    value = F.col(name).cast("double")
    return value if fill[i] is None else F.coalesce(value, F.lit(float(fill[i])))


def fit_scaler(segments: DataFrame, features: list[str] = NUMERIC_FEATURES) -> Scaler:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(features)])
    )
    counts = (
        segments.select(pairs.alias("p"))
        .select("p.f", "p.v")
        .where(F.col("v").isNotNull())
        .groupBy("f", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n").alias("n"), (-F.col("v")).alias("neg_v")))
    modes = counts.groupBy("f").agg(best.alias("best")).collect()
    fill: list[float | None] = [None] * len(features)
    for row in modes:
        fill[row["f"]] = -row["best"]["neg_v"]
    stats = segments.agg(
        *[F.avg(_filled(i, c, fill)).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_samp(_filled(i, c, fill)).alias(f"s{i}") for i, c in enumerate(features)],
    ).first()
    mean = [float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i in range(len(features))]
    std = [float(stats[f"s{i}"]) if stats[f"s{i}"] is not None else 0.0 for i in range(len(features))]
    return Scaler(list(features), fill, mean, std)


def impute(segments: DataFrame, scaler: Scaler) -> DataFrame:
    """user_id and the features as doubles, NULLs filled as for standardising. A feature without any value is 0."""
    return segments.select("user_id", *[F.coalesce(_filled(i, c, scaler.fill), F.lit(0.0)).alias(c) for i, c in enumerate(scaler.features)])


def standardise(segments: DataFrame, scaler: Scaler) -> DataFrame:
    """user_id and ``features``: the array of standardised feature values."""
    zs = []
    for i, c in enumerate(scaler.features):
        if scaler.std[i] > 0:
            zs.append((_filled(i, c, scaler.fill) - F.lit(scaler.mean[i])) / F.lit(scaler.std[i]))
        else:
            zs.append(F.lit(0.0))
    return segments.select("user_id", F.array(*zs).alias("features"))


# --- principal components -------------------------------------------------------------


@dataclass(frozen=True)
class Components:
    """Eigenvectors of the sample covariance (columns of ``loadings``), decreasing
    eigenvalue order, unit length, signed so the largest-magnitude loading is positive."""

    features: list[str]
    loadings: np.ndarray
    eigenvalues: np.ndarray
    k: int

    @property
    def share(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def to_json(self) -> dict:
        return {"loadings": self.loadings[:, : self.k].T.tolist(), "k": self.k}


def _sign_fix(vectors: np.ndarray) -> np.ndarray:
    out = vectors.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        top = int(np.argmax(np.abs(col)))  # first index on ties
        if col[top] < 0:
            out[:, j] = -col
    return out


def fit_components(standardised: DataFrame, features: list[str], variance: float = 0.9) -> Components:
    """MLlib PCA over the standardised vectors; k is the fewest leading components whose
    eigenvalues reach ``variance`` of the total. Fewer than two customers have no components."""
    d = len(features)
    if len(standardised.take(2)) < 2:
        return Components(list(features), np.zeros((d, 0)), np.zeros(0), 0)
    vec = standardised.select(array_to_vector("features").alias("vec"))
    model = PCA(k=d, inputCol="vec", outputCol="pcs").fit(vec)
    loadings = _sign_fix(model.pc.toArray())
    shares = np.array(model.explainedVariance.toArray())
    # The covariance trace: each standardised feature has sample variance 1, or 0 when constant.
    trace = float(vec.select(Summarizer.variance(F.col("vec"))).first()[0].toArray().sum())
    eigenvalues = shares * trace
    cumulative = np.cumsum(shares)
    k = int(np.searchsorted(cumulative, variance - 1e-12) + 1)
    return Components(list(features), loadings, eigenvalues, min(max(k, 1), d))


def _project(batches: Iterator[pa.RecordBatch], loadings: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        z = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        scores = np.zeros((len(z), len(loadings)))
        for i in range(z.shape[1]):  # feature by feature, so that a score doesn't depend on the batch
            scores += z[:, i, None] * loadings[None, :, i]
        ends = pa.array(np.arange(len(z) + 1) * len(loadings), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], ["user_id", "scores"])


def project(standardised: DataFrame, loadings: list[list[float]], name: str = "components") -> DataFrame:
    """Scores on the given components (each a list of loadings), worked out for many customers at a time."""
    if not loadings:
        return standardised.select("user_id", F.array().cast("array<double>").alias(name))
    weights = np.array(loadings)
    rows = standardised.select("user_id", "features").mapInArrow(lambda it: _project(it, weights), "user_id long, scores array<double>")
    return rows.withColumnRenamed("scores", name)


# --- k-means ------------------------------------------------------------------------------


def squared_distance(points: Column, centre: Column) -> Column:
    return F.aggregate(F.zip_with(points, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def nearest(points: Column, centroids: list[list[float]]) -> tuple[Column, Column]:
    """(index of the nearest centroid, smaller index on ties; squared distance to it)."""
    d = F.array(*[squared_distance(points, F.array(*[F.lit(float(x)) for x in c])) for c in centroids])
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


@dataclass
class Partition:
    k: int
    assigned: DataFrame  # user_id, components, cluster
    centroids: list[list[float]]
    sizes: list[int]
    wssse: float
    cluster_wssse: list[float] = field(default_factory=list)
    silhouette: float | None = None
    label: Column | None = None  # the cluster number as an expression over the scores


def fit_partitions(scores: DataFrame, wanted: list[tuple[int, int]]) -> list[Partition | None]:
    """k-means of the score vectors for every (k, seed), all fitted in the same scans.

    Clusters are numbered by decreasing size (ties: smaller first coordinate of the mean). In
    the end every customer is nearest its own cluster's mean. None where there are fewer than k
    distinct customers. ``scores`` is read once per round, so it should be checkpointed.
    """
    if not wanted:
        return []
    sample, _ = kmeans.take_sample(scores, wanted[0][1])
    if not len(sample) or not sample.shape[1]:
        return [None] * len(wanted)
    fits = [kmeans.Fit(kmeans.starting_centres(sample, np.ones(len(sample)), k, [seed, k])) for k, seed in wanted]
    kmeans.fit_all(scores, fits)
    good = [f for f in fits if not f.failed]
    silhouette = dict(zip(map(id, good), kmeans.silhouettes(scores, good)))
    return [None if f.failed else _partition(scores, f, silhouette[id(f)]) for f in fits]


def _partition(scores: DataFrame, fit: kmeans.Fit, silhouette: float) -> Partition:
    order = fit.order()
    idx, _ = nearest(F.col("components"), fit.centres.tolist())
    label = F.element_at(F.array(*[F.lit(order.index(c)) for c in range(len(order))]), idx + 1).cast("int")
    return Partition(
        len(order), scores.withColumn("cluster", label), fit.centres[order].tolist(), fit.sizes[order].tolist(), fit.cost,
        fit.costs[order].tolist(), silhouette, label)


def kmeans_partition(scores: DataFrame, k: int, seed: int = 42) -> Partition:
    """One partition of ``fit_partitions``; a ValueError if there are fewer than k distinct customers."""
    (found,) = fit_partitions(scores, [(k, seed)])
    if found is None:
        raise ValueError("there are fewer distinct customers than clusters")
    return found


def partition_or_vectors(scores: DataFrame, k: int, seed: int = 42) -> Partition:
    """k clusters; with k or fewer distinct score vectors, each of them is a cluster of its own."""
    vectors = [r[0] for r in scores.select("components").distinct().orderBy("components").limit(k + 1).collect()]
    if len(vectors) > k:
        return kmeans_partition(scores, k, seed)
    if len(vectors) < 2:
        return replace(one_cluster(scores), centroids=vectors)
    fit = kmeans.Fit(np.array(vectors))
    kmeans.fit_all(scores, [fit])
    return _partition(scores, fit, 0.0)


def one_cluster(scores: DataFrame) -> Partition:
    """All customers in cluster 0, where there are too few to tell groups apart."""
    label = F.lit(0)
    return Partition(1, scores.withColumn("cluster", label), [], [], 0.0, label=label)


def adjusted_rand_index(first: DataFrame, second: DataFrame) -> float:
    """Adjusted Rand index of two assignments (user_id, cluster) of the same customers:
    1 for the same grouping under any numbering, about 0 for chance agreement.

    The customers are joined on user_id and counted per pair of clusters; only that
    contingency table (at most k x k cells) reaches the driver."""
    rows = (
        first.select("user_id", F.col("cluster").alias("a"))
        .join(second.select("user_id", F.col("cluster").alias("b")), "user_id")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return _ari_from_cells([(r["a"], r["b"], int(r["n"])) for r in rows])


def agreements(scores: DataFrame, published: Partition, others: list[kmeans.Fit]) -> tuple[list[float], list[int]]:
    """Adjusted Rand index of each fit against the published partition, and how many customers count in its draw.

    Every customer goes to its nearest centre on either side, so one scan without joins serves all fits.
    """
    cells, picked = kmeans.overlaps(scores, np.array(published.centroids), others)
    return [_ari_from_cells(c) for c in cells], picked


def bootstrap_fits(scores: DataFrame, published: Partition, draws: int, seed: int) -> list[tuple[kmeans.Fit, float, int]]:
    """Refit the published partition's k on resamples of the customers.

    Each draw is fitted from two starts, the published centres and fresh ones, and the cheaper
    fit counts; centres are in order of decreasing cluster size. Returns per draw the fit, its
    adjusted Rand index over all customers and the number of distinct customers picked.
    """
    picked = kmeans.resample(scores, draws, seed).checkpoint(eager=True)
    sample, times = kmeans.take_sample(picked, seed)
    starts = [
        [kmeans.Fit(np.array(published.centroids), d), kmeans.Fit(kmeans.starting_centres(sample, times[:, d], published.k, [seed, d], tries=2), d)]
        for d in range(draws)]
    kmeans.fit_all(picked, [f for pair in starts for f in pair])
    best = [min((f for f in pair if len(f.centres) and not f.failed), key=lambda f: f.cost, default=None) for pair in starts]
    found = [f for f in best if f is not None]
    for f in found:
        f.centres = f.centres[f.order()]
    index, distinct = agreements(picked, published, found)
    return list(zip(found, index, distinct))


def _pairs(n: int) -> float:
    return n * (n - 1) / 2.0


def _ari_from_cells(cells: list[tuple[int, int, int]]) -> float:
    rows: dict[int, int] = {}
    cols: dict[int, int] = {}
    for a, b, n in cells:
        rows[a] = rows.get(a, 0) + n
        cols[b] = cols.get(b, 0) + n
    total = sum(n for _, _, n in cells)
    index = sum(_pairs(n) for _, _, n in cells)
    row_pairs = sum(_pairs(n) for n in rows.values())
    col_pairs = sum(_pairs(n) for n in cols.values())
    expected = row_pairs * col_pairs / _pairs(total) if total > 1 else 0.0
    top = (row_pairs + col_pairs) / 2.0
    if top == expected:
        return 1.0
    return (index - expected) / (top - expected)


def choose_k(results: dict[int, tuple[float, float]]) -> int:
    """k with the highest silhouette, the smaller k on ties. ``results``: k -> (silhouette, wssse)."""
    return sorted(results, key=lambda k: (-results[k][0], k))[0]


# --- saved model ----------------------------------------------------------------------


@dataclass(frozen=True)
class SegmentationModel:
    """Everything needed to score fresh customers without refitting."""

    scaler: Scaler
    loadings: list[list[float]]
    centroids: list[list[float]]
    k: int
    seed: int
    numbers: list[int] | None = None  # segment number of each centroid, where that isn't its place

    def to_text(self) -> str:
        return json.dumps(
            {"scaler": self.scaler.to_json(), "loadings": self.loadings, "centroids": self.centroids,
             "k": self.k, "seed": self.seed, "numbers": self.numbers}
        )

    @staticmethod
    def from_text(text: str) -> "SegmentationModel":
        d = json.loads(text)
        s = d["scaler"]
        return SegmentationModel(Scaler(s["features"], s["fill"], s["mean"], s["std"]), d["loadings"], d["centroids"], d["k"], d["seed"], d.get("numbers"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_text(),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SegmentationModel":
        return SegmentationModel.from_text(spark.read.text(path).first()[0])

    def score(self, segments: DataFrame) -> DataFrame:
        """user_id, nearest saved cluster (smaller number on ties) and Euclidean distance."""
        scores = project(standardise(segments, self.scaler), self.loadings)
        idx, best = nearest(F.col("components"), self.centroids)
        if self.numbers is not None:
            idx = F.element_at(F.array(*map(F.lit, self.numbers)), idx + 1)
        return scores.select("user_id", idx.alias("cluster"), F.sqrt(best).alias("distance"))
