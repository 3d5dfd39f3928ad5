"""Clustering on a fixture with a known answer, and PCA against NumPy."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tripscope.operators import clustering as cl
from tripscope.operators import kmeans

ORIGINS = [(0, 0), (20, 0), (0, 20)]
OFFSETS = [(0, 0), (0, 2), (2, 0), (2, 2)]


@pytest.fixture(scope="module")
def blobs(spark):
    pts = [(i, float(ox + dx), float(oy + dy)) for i, ((ox, oy), (dx, dy)) in
           enumerate((o, d) for o in ORIGINS for d in OFFSETS)]
    df = spark.createDataFrame(pts, "user_id long, x double, y double")
    return df.select("user_id", F.array("x", "y").alias("components"))


def test_three_blobs_choose_three(blobs):
    results = {}
    for k in (2, 3, 4):
        results[k] = cl.kmeans_partition(blobs, k, seed=42)
    best = cl.choose_k({k: (p.silhouette, p.wssse) for k, p in results.items()})
    assert best == 3
    assert results[3].wssse == pytest.approx(24.0)
    assert results[3].silhouette == pytest.approx(0.9864, abs=1e-4)
    assert results[3].sizes == [4, 4, 4]
    # Numbered by size, ties by the smaller first coordinate of the mean.
    assert [c[0] for c in results[3].centroids] == sorted(c[0] for c in results[3].centroids)


def test_every_point_nearest_its_own_mean(blobs):
    part = cl.kmeans_partition(blobs, 3, seed=42)
    rows = part.assigned.collect()
    cents = np.array(part.centroids)
    for r in rows:
        d = ((cents - np.array(r["components"])) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() + 1e-9


def test_pca_explained_variance(blobs):
    comps = cl.fit_components(blobs.withColumnRenamed("components", "features"), ["x", "y"], 0.9)
    assert comps.share.tolist() == pytest.approx([0.747219, 0.252781], abs=1e-6)
    assert comps.k == 2


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 4)) @ np.array([[2, 0, 0, 0], [1, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0.2, 0.1]])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "user_id long, features array<double>")
    comps = cl.fit_components(df, ["a", "b", "c", "d"], 0.9)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert comps.eigenvalues == pytest.approx(vals[order], rel=1e-6)
    for j in range(4):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert comps.loadings[:, j] == pytest.approx(v, abs=1e-6)


def test_scaler_imputes_mode_and_standardises(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 1.0, 5.0), (3, 2.0, 5.0), (4, None, 5.0), (5, 3.0, 5.0)],
                               "user_id long, a double, b double")
    scaler = cl.fit_scaler(df, ["a", "b"])
    assert scaler.fill == [1.0, 5.0]
    z = np.array([r["features"] for r in cl.standardise(df, scaler).orderBy("user_id").collect()])
    filled = np.array([1.0, 1.0, 2.0, 1.0, 3.0])
    assert z[:, 0] == pytest.approx((filled - filled.mean()) / filled.std(ddof=1))
    assert z[:, 1] == pytest.approx([0.0] * 5)


def test_saved_model_reproduces_assignment(spark, blobs, tmp_path):
    part = cl.kmeans_partition(blobs, 3, seed=42)
    ident = cl.Scaler(["x", "y"], [None, None], [0.0, 0.0], [1.0, 1.0])
    model = cl.SegmentationModel(ident, [[1.0, 0.0], [0.0, 1.0]], part.centroids, 3, 42)
    model.save(spark, str(tmp_path / "model"))
    loaded = cl.SegmentationModel.load(spark, str(tmp_path / "model"))
    table = blobs.select("user_id", F.col("components")[0].alias("x"), F.col("components")[1].alias("y"))
    scored = {r["user_id"]: r["cluster"] for r in loaded.score(table).collect()}
    assert scored == {r["user_id"]: r["cluster"] for r in part.assigned.collect()}


def _brute_force_ari(a: list[int], b: list[int]) -> float:
    """Adjusted Rand index from its definition: agreement over every pair of points."""
    from itertools import combinations
    from math import comb

    n = len(a)
    index = sum(1 for i, j in combinations(range(n), 2) if a[i] == a[j] and b[i] == b[j])
    same_a = sum(comb(a.count(x), 2) for x in set(a))
    same_b = sum(comb(b.count(x), 2) for x in set(b))
    expected = same_a * same_b / comb(n, 2)
    top = (same_a + same_b) / 2
    return 1.0 if top == expected else (index - expected) / (top - expected)


@pytest.mark.parametrize(
    "a, b",
    [
        ([0, 0, 1, 1, 2, 2], [5, 5, 3, 3, 4, 4]),
        ([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2]),
        ([0, 0, 1, 1], [0, 0, 1, 2]),
        ([0, 1, 0, 1, 0, 1, 2], [1, 1, 0, 0, 2, 2, 2]),
        ([0, 0, 0], [0, 0, 0]),
    ],
)
def test_adjusted_rand_index_matches_pair_count(spark, a, b):
    first = spark.createDataFrame(list(enumerate(a)), "user_id long, cluster int")
    second = spark.createDataFrame(list(enumerate(b)), "user_id long, cluster int")
    assert cl.adjusted_rand_index(first, second) == pytest.approx(_brute_force_ari(a, b))


def test_agreement_of_partitions_matches_join(blobs):
    three = cl.kmeans_partition(blobs, 3, seed=42)
    two = cl.kmeans_partition(blobs, 2, seed=7)
    by_join = cl.adjusted_rand_index(three.assigned, two.assigned)
    index, picked = cl.agreements(blobs, three, [kmeans.Fit(np.array(p.centroids)) for p in (two, three)])
    assert index == pytest.approx([by_join, 1.0])
    assert picked == [12, 12]


@pytest.fixture(scope="module")
def cloud(spark):
    """Points without clear groups, some of them repeated."""
    points = np.random.default_rng(5).normal(size=(300, 3)).round(2)
    points[250:] = points[:50]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    return spark.createDataFrame(rows, "user_id long, components array<double>").repartition(5).checkpoint()


def test_fits_are_partitions_and_silhouettes_match_the_evaluator(cloud):
    evaluator = ClusteringEvaluator(featuresCol="vec", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    for part in cl.fit_partitions(cloud, [(2, 42), (5, 42), (8, 1)]):
        rows = part.assigned.toPandas()
        points, label = np.array(rows["components"].tolist()), rows["cluster"].to_numpy()
        means = np.array([points[label == c].mean(axis=0) for c in range(part.k)])
        assert np.bincount(label).tolist() == part.sizes == sorted(part.sizes, reverse=True)
        assert np.array(part.centroids) == pytest.approx(means)
        distance = ((points[:, None] - means) ** 2).sum(axis=2)
        assert (distance[np.arange(len(points)), label] <= distance.min(axis=1) + 1e-9).all()
        assert part.wssse == pytest.approx(distance.min(axis=1).sum())
        assert part.silhouette == pytest.approx(evaluator.evaluate(part.assigned.withColumn("vec", array_to_vector("components"))))


def test_more_clusters_than_distinct_points(spark):
    same = spark.createDataFrame([(k, [1.0 * (k % 2), 0.0]) for k in range(9)], "user_id long, components array<double>")
    two, three = cl.fit_partitions(same, [(2, 42), (3, 42)])
    assert (two.sizes, two.wssse, three) == ([5, 4], 0.0, None)
    assert cl.fit_partitions(same.limit(0), [(2, 42)]) == [None]


def test_resamples_have_exactly_as_many_picks_and_follow_the_seed(cloud):
    picks = lambda df, seed: {r.user_id: r.picks for r in kmeans.resample(df, 20, seed).collect()}
    first = picks(cloud, 42)
    times = np.array(list(first.values()))
    assert times.shape == (300, 20) and (times.sum(axis=0) == 300).all()
    assert (times > 0).mean() == pytest.approx(1 - np.exp(-1), abs=0.02)
    assert times.var() == pytest.approx(1, abs=0.1)
    assert first == picks(cloud.repartition(2), 42) != picks(cloud, 43)


def test_bootstrap_refits_equal_plain_ones(cloud):
    published = cl.kmeans_partition(cloud, 4)
    picks = {r.user_id: r.picks for r in kmeans.resample(cloud, 6, 42).collect()}
    rows = cloud.toPandas()
    points = np.array(rows["components"].tolist())
    nearest = lambda centres: ((points[:, None] - np.array(centres)) ** 2).sum(axis=2).argmin(axis=1)
    fits = cl.bootstrap_fits(cloud, published, 6, 42)
    assert [f.draw for f, _, _ in fits] == list(range(6))
    for fit, index, distinct in fits:
        times = np.array([picks[u][fit.draw] for u in rows["user_id"]])
        label = nearest(fit.centres)
        assert distinct == (times > 0).sum()
        sizes = [times[label == c].sum() for c in range(4)]
        assert sizes == sorted(sizes, reverse=True) and min(sizes) > 0
        assert fit.centres == pytest.approx(np.array([np.average(points[label == c], axis=0, weights=times[label == c]) for c in range(4)]))
        assert index == pytest.approx(_brute_force_ari(nearest(published.centroids).tolist(), label.tolist()))


def test_separated_groups_survive_resampling(blobs):
    fits = cl.bootstrap_fits(blobs, cl.kmeans_partition(blobs, 3), 50, 42)
    whole = [index for fit, index, _ in fits if {tuple(np.round(c, -1) // 10 * 10) for c in fit.centres} == {(0, 0), (20, 0), (0, 20)}]
    assert len(whole) > 40 and whole == pytest.approx([1.0] * len(whole))
