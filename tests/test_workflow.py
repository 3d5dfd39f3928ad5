"""The clustering workflow end to end on a small table with a known answer."""

from dataclasses import replace

import numpy as np
import pytest

from tripscope.config import DEFAULT
from tripscope.plans.workflow import SegmentClustering

CENTRES = [(0.0, 0.0, 0.0), (30.0, 0.0, 5.0), (0.0, 30.0, -5.0)]
JITTER = [(0, 0, 0), (1, 0, 1), (0, 1, 0), (1, 1, -1), (2, 0, 0)]


@pytest.fixture(scope="module")
def segments(spark):
    rows = []
    for c, (x, y, z) in enumerate(CENTRES):
        for j, (dx, dy, dz) in enumerate(JITTER):
            rows.append((c * 10 + j, x + dx, y + dy, z + dz))
    # A missing value is filled with the feature's most frequent value.
    rows.append((99, None, 0.0, 0.0))
    return spark.createDataFrame(rows, "user_id long, a double, b double, c double")


def _run(spark, segments, **changes):
    cfg = replace(DEFAULT, k_values=(2, 3, 4), **changes)
    return SegmentClustering(spark, segments, cfg, features=["a", "b", "c"])


def test_three_groups_found(spark, segments):
    wf = _run(spark, segments)
    assert wf.best_k == 3
    clusters = {r["user_id"]: r["cluster"] for r in wf.clusters().collect()}
    assert len(clusters) == 16
    for c in range(3):
        members = {clusters[c * 10 + j] for j in range(len(JITTER))}
        assert len(members) == 1
    # The filled row takes the mode of a (0.0) and joins the group at the origin.
    assert clusters[99] == clusters[0]
    assert sorted(wf.final.sizes, reverse=True) == [6, 5, 5]
    table = wf.centroids_table().collect()
    assert sum(r["users"] for r in table) == 16


def test_stability_across_seeds(spark, segments):
    wf = _run(spark, segments, stability_seeds=(1, 2, 3))
    rows = wf.stability_table().orderBy("seed").collect()
    assert [r["seed"] for r in rows] == [1, 2, 3]
    assert all(r["k"] == 3 for r in rows)
    # Three well-separated groups come out the same from any start.
    assert [r["adjusted_rand_index"] for r in rows] == pytest.approx([1.0, 1.0, 1.0])
    assert [r["wssse"] for r in rows] == pytest.approx([wf.final.wssse] * 3)


def test_projection_and_report_have_known_values(spark, segments, tmp_path):
    wf = _run(spark, segments)
    x = np.array([[0.0 if v is None else v for v in r[1:]] for r in segments.orderBy("user_id").collect()])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    first_two = vectors[:, np.argsort(values)[::-1][:2]]
    first_two *= np.sign(first_two[np.abs(first_two).argmax(axis=0), [0, 1]])
    found = wf.projection_2d().orderBy("user_id").collect()
    assert np.array([[r.pc1, r.pc2] for r in found]) == pytest.approx(z @ first_two, abs=1e-6)
    assert [r.cluster for r in found] == [r.cluster for r in wf.clusters().orderBy("user_id").collect()]
    assert "Join" not in wf.projection_2d()._jdf.queryExecution().executedPlan().toString()

    rows = {(r.cluster, r.feature): r for r in wf.report(str(tmp_path / "run")).collect()}
    assert len(rows) == 9
    label = np.array([r.cluster for r in found])
    given = np.array([[np.nan if v is None else v for v in r[1:]] for r in segments.orderBy("user_id").collect()])
    for (cluster, feature), r in rows.items():
        own = given[:, "abc".index(feature)]
        assert (r.users, r.share, r.k) == (sum(label == cluster), sum(label == cluster) / 16, 3)
        assert r.cluster_mean == pytest.approx(np.nanmean(own[label == cluster]))
        assert (r.mean, r.lift) == pytest.approx((np.nanmean(own), (np.nanmean(own[label == cluster]) - np.nanmean(own)) / np.nanstd(own, ddof=1)))
        assert r.median == np.sort(own[~np.isnan(own)])[(sum(~np.isnan(own)) - 1) // 2]


def test_bootstrap_of_clear_groups(spark, segments):
    rows = _run(spark, segments, bootstrap_draws=10).bootstrap_table().collect()
    assert [r.draw for r in rows] == list(range(1, 11))
    assert all(1 < r.distinct_users < 16 and len(r.centroids) == 3 for r in rows)
    assert np.median([r.adjusted_rand_index for r in rows]) == pytest.approx(1.0)


@pytest.mark.parametrize("customers", [0, 1])
def test_too_few_customers_form_one_cluster(spark, segments, tmp_path, customers):
    wf = _run(spark, segments.limit(customers))
    for table in (wf.loadings_table(), wf.explained_variance_table(), wf.elbow_table(), wf.silhouette_table(), wf.choice_table(),
                  wf.centroids_table(), wf.stability_table(), wf.bootstrap_table()):
        assert table.count() == 0
    assert [r.cluster for r in wf.clusters().collect()] == [0] * customers
    assert [r.pc1 for r in wf.projection_2d().collect()] == [None] * customers
    assert wf.report(str(tmp_path / "run")).count() == 3 * customers
