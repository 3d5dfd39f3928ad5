"""Many k-means fits over the same points at once.

Every round is one scan: each task assigns its points under the centres of all fits and adds
them up, so what is shuffled and what reaches the driver depends on the number of clusters, not
of points. Fits can differ in k, in their start and in how often each point counts. Starting
centres are worked out on a bounded sample, which leaves few rounds over all points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SAMPLE_ROWS = 5000  # points that starting centres are worked out on
TRIES = 5  # starts on the sample, of which the best is taken
CHUNK_DISTANCES = 2_000_000  # distances that a task holds at once


@dataclass
class Fit:
    """One k-means fit: its centres, and after ``fit_all`` the size and cost of each cluster.

    ``draw`` names the position in the points' array ``picks`` that says how often each counts;
    without one, each counts once. ``failed`` means that there are fewer distinct points than centres.
    """

    centres: np.ndarray
    draw: int | None = None
    sizes: np.ndarray | None = None
    costs: np.ndarray | None = None
    failed: bool = False
    done: bool = False
    _before: np.ndarray | None = field(default=None, repr=False)
    _cost: float = field(default=float("inf"), repr=False)

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    def order(self) -> list[int]:
        """Clusters by decreasing size, ties by the smaller first coordinate."""
        return sorted(range(len(self.centres)), key=lambda c: (-self.sizes[c], self.centres[c][0], c))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From every point to every centre, added up coordinate by coordinate as the column expressions do."""
    out = np.zeros((len(points), len(centres)))
    for k in range(points.shape[1]):
        apart = points[:, k, None] - centres[None, :, k]
        out += apart * apart
    return out


def _arrays(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Points, and how often each counts if that is known, few enough for ``width`` distances each."""
    rows = max(1, CHUNK_DISTANCES // max(width, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield _arrays(part.column("components")), _arrays(part.column("picks")) if "picks" in part.schema.names else None


def _round(batches: Iterator[pa.RecordBatch], fits: list[tuple[np.ndarray, np.ndarray | None, int | None]]) -> Iterator[pa.RecordBatch]:
    """Per fit and cluster: size, points that changed cluster, cost, sum of points, farthest point."""
    cut = np.cumsum([0, *(len(centres) for centres, _, _ in fits)])
    now = np.concatenate([centres for centres, _, _ in fits])
    before = np.concatenate([centres if old is None else old for centres, old, _ in fits])
    size, moved, cost, far = (np.zeros(len(now)) for _ in range(4))
    total, farthest = np.zeros_like(now), np.zeros_like(now)
    for points, picks in _chunks(batches, 2 * len(now)):
        distance, earlier = squared_distances(points, now), squared_distances(points, before)
        for k, (_, old, draw) in enumerate(fits):
            own = slice(cut[k], cut[k + 1])
            label = distance[:, own].argmin(axis=1)
            apart = distance[np.arange(len(points)), cut[k] + label]
            times = np.ones(len(points)) if draw is None else picks[:, draw].astype(float)
            member = (label[:, None] == np.arange(cut[k + 1] - cut[k])) * times[:, None]
            size[own] += member.sum(axis=0)
            cost[own] += apart @ member
            total[own] += member.T @ points
            if old is not None:
                moved[own] += (earlier[:, own].argmin(axis=1) != label) @ member
            reach = np.where(member > 0, apart[:, None], 0)
            at = reach.argmax(axis=0)
            better = np.flatnonzero(reach[at, np.arange(len(at))] > far[own])
            far[cut[k] + better] = reach[at[better], better]
            farthest[cut[k] + better] = points[at[better]]
    columns = [
        np.repeat(np.arange(len(fits)), np.diff(cut)), np.arange(len(now)) - np.repeat(cut[:-1], np.diff(cut)),
        size.astype(np.int64), moved.astype(np.int64), cost, far, *total.T]
    names = ["fit", "cluster", "size", "moved", "cost", "far", *(f"s{k}" for k in range(now.shape[1])), "farthest"]
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(farthest), pa.list_(pa.float64()))], names)


def _run_round(points: DataFrame, fits: list[Fit]) -> None:
    """Assign all points under the fits' centres; set sizes and costs, and the next centres unless a fit is done."""
    dims = fits[0].centres.shape[1]
    state = [(f.centres, f._before, f.draw) for f in fits]
    sums = ", ".join(f"s{k} double" for k in range(dims))
    rows = (
        points.mapInArrow(lambda it: _round(it, state), f"fit long, cluster long, size long, moved long, cost double, far double, {sums}, farthest array<double>")
        .groupBy("fit", "cluster")
        .agg(*[F.sum(c).alias(c) for c in ("size", "moved", "cost", *(f"s{k}" for k in range(dims)))],
             F.max_by("farthest", "far").alias("farthest"), F.max("far").alias("far"))
        .orderBy("fit", "cluster").toPandas())
    for k, fit in enumerate(fits):
        own = rows[rows["fit"] == k]
        fit.sizes, fit.costs = own["size"].to_numpy(), own["cost"].to_numpy()
        empty = np.flatnonzero(fit.sizes == 0)
        total = np.array([own[f"s{j}"] for j in range(dims)]).T
        means = np.where(fit.sizes[:, None] > 0, total / np.maximum(fit.sizes, 1)[:, None], fit.centres)
        if len(empty):  # an empty cluster starts again at a point far from its centre
            spare = own[own["far"] > 0].sort_values("far", ascending=False)["farthest"].tolist()
            fit.failed = not spare
            for c, point in zip(empty, spare):
                means[c] = point
            fit.centres, fit._before, fit._cost = means, None, float("inf")
        elif fit._before is not None and (own["moved"].sum() == 0 or fit.cost >= fit._cost):
            fit.done = True  # the centres are the means of these clusters
        else:
            fit._cost, fit._before, fit.centres = fit.cost, fit.centres, means


def fit_all(points: DataFrame, fits: list[Fit]) -> None:
    """Run every fit until none of its points changes cluster.

    points: components, and picks if a fit has a draw. Then every point is nearest to the mean
    of its own cluster, and no cluster is empty unless the fit failed. A round that doesn't lower
    the cost has only moved ties and ends the fit too.
    """
    active = [f for f in fits if len(f.centres)]
    while active:
        _run_round(points, active)
        active = [f for f in active if not (f.done or f.failed)]


# --- starting centres -------------------------------------------------------------------


def starting_centres(sample: np.ndarray, times: np.ndarray, k: int, seed: list[int], tries: int = TRIES) -> np.ndarray:
    """Centres of the best of several k-means runs on the sample; with fewer than k distinct points some are equal."""
    rng = np.random.default_rng(seed)
    sample, times = sample[times > 0], times[times > 0].astype(float)
    best, least = np.zeros((0, sample.shape[1])), float("inf")
    for _ in range(tries if len(sample) else 0):
        centres = sample[rng.choice(len(sample), 1, p=times / times.sum())]
        while len(centres) < k:  # far points are likelier to become centres
            chance = squared_distances(sample, centres).min(axis=1) * times
            chance = chance if chance.sum() > 0 else times
            centres = np.concatenate([centres, sample[rng.choice(len(sample), 1, p=chance / chance.sum())]])
        cost = float("inf")
        while True:
            distance = squared_distances(sample, centres)
            label = distance.argmin(axis=1)
            now = float(distance.min(axis=1) @ times)
            if now >= cost:
                break
            cost = now
            member = (label[:, None] == np.arange(k)) * times[:, None]
            size = member.sum(axis=0)
            centres = np.where(size[:, None] > 0, member.T @ sample / np.maximum(size, 1)[:, None], centres)
        if cost < least:
            best, least = centres, cost
    return best


def take_sample(points: DataFrame, seed: int, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray | None]:
    """Up to ``rows`` points, first by a hash of their user_id, and their picks if they have any."""
    columns = [c for c in ("components", "picks") if c in points.columns]
    found = points.orderBy(F.xxhash64("user_id", F.lit(seed)), "user_id").limit(rows).select(*columns).toPandas()
    return tuple(np.array(found[c].tolist()) if c in found else None for c in ("components", "picks"))


# --- judging fits -------------------------------------------------------------------------


def _silhouettes(batches: Iterator[pa.RecordBatch], fits: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(fits))
    for points, _ in _chunks(batches, sum(len(centres) for centres, _, _ in fits)):
        for k, (centres, sizes, costs) in enumerate(fits):
            distance = squared_distances(points, centres)
            label, row = distance.argmin(axis=1), np.arange(len(points))
            # The mean squared distance to a cluster's members follows from that to its mean and from its cost.
            to_members = distance + costs / sizes
            within = (to_members * (sizes / np.maximum(sizes - 1, 1)))[row, label]
            to_members[row, label] = np.inf
            other = to_members.min(axis=1)
            most = np.maximum(within, other)
            own = np.where((sizes[label] > 1) & (most > 0), (other - within) / np.where(most > 0, most, 1), 0)
            total[k] += own.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(fits))), pa.array(total)], ["fit", "total"])


def silhouettes(points: DataFrame, fits: list[Fit]) -> list[float]:
    """Mean silhouette of every fit by squared distances, all from one scan; 0 for a single cluster."""
    state = [(f.centres, f.sizes, f.costs) for f in fits]
    several = [k for k, f in enumerate(fits) if len(f.centres) > 1]
    if not several:
        return [0.0] * len(fits)
    judged = [state[k] for k in several]
    rows = points.mapInArrow(lambda it: _silhouettes(it, judged), "fit long, total double").groupBy("fit").agg(F.sum("total").alias("total")).collect()
    out = [0.0] * len(fits)
    for r in rows:
        k = several[r["fit"]]
        out[k] = r["total"] / float(fits[k].sizes.sum())
    return out


def _overlaps(batches: Iterator[pa.RecordBatch], first: np.ndarray, others: list[tuple[np.ndarray, int | None]]) -> Iterator[pa.RecordBatch]:
    shared = [np.zeros((len(first), len(centres)), np.int64) for centres, _ in others]
    picked = np.zeros(len(others), np.int64)
    for points, picks in _chunks(batches, len(first) + max(len(centres) for centres, _ in others)):
        label = squared_distances(points, first).argmin(axis=1)
        for k, (centres, draw) in enumerate(others):
            pair = label * len(centres) + squared_distances(points, centres).argmin(axis=1)
            shared[k] += np.bincount(pair, minlength=shared[k].size).reshape(shared[k].shape)
            picked[k] += len(points) if draw is None else np.count_nonzero(picks[:, draw])
    cells = [(k, a, b, int(table[a, b])) for k, table in enumerate(shared) for a, b in zip(*np.nonzero(table))]
    cells += [(k, -1, -1, int(n)) for k, n in enumerate(picked)]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*cells)], ["fit", "a", "b", "n"])


def overlaps(points: DataFrame, first: np.ndarray, others: list[Fit]) -> tuple[list[list[tuple[int, int, int]]], list[int]]:
    """Assign all points to their nearest of ``first`` and of each other fit's centres, the earlier on ties.

    Returns, per fit, the points shared by each pair of clusters as (cluster, its cluster, points),
    and the number of points that count in its draw.
    """
    if not others:
        return [], []
    state = [(f.centres, f.draw) for f in others]
    cells: list[list[tuple[int, int, int]]] = [[] for _ in others]
    picked = [0] * len(others)
    for r in points.mapInArrow(lambda it: _overlaps(it, first, state), "fit long, a long, b long, n long").groupBy("fit", "a", "b").agg(F.sum("n").alias("n")).collect():
        if r["a"] < 0:
            picked[r["fit"]] = r["n"]
        else:
            cells[r["fit"]].append((r["a"], r["b"], r["n"]))
    return cells, picked


# --- resampling ---------------------------------------------------------------------------

BLOCKS = 4096  # groups of customers that picks are dealt to first


def _pick(batches: Iterator[pa.RecordBatch], sizes: dict[int, int], dealt: dict[int, np.ndarray], seed: int) -> Iterator[pa.RecordBatch]:
    """Deal each block's picks to its customers. Rows come sorted, so a block's customers follow each other."""
    block, place, times = None, 0, np.zeros((0, 0), np.int16)
    for batch in batches:
        picks = []
        own = batch.column("block").to_numpy()
        cut = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)] if len(own) else []
        for a, b in zip(cut, cut[1:]):
            if own[a] != block:
                block, place = int(own[a]), 0
                n = sizes[block]
                times = np.stack([
                    np.bincount(np.random.default_rng([seed, draw, block]).integers(0, n, m), minlength=n).astype(np.int16)
                    for draw, m in enumerate(dealt[block].tolist())], axis=1)
            picks.append(times[place:place + b - a])
            place += b - a
        flat = np.concatenate(picks).ravel() if picks else np.zeros(0, np.int16)
        width = len(flat) // max(len(own), 1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * width, pa.int32()), pa.array(flat))
        yield pa.RecordBatch.from_arrays([batch.column("user_id"), batch.column("components"), lists], ["user_id", "components", "picks"])


def resample(points: DataFrame, draws: int, seed: int) -> DataFrame:
    """Add picks: how often each point is picked in each draw of as many points as there are, with replacement.

    The driver deals every draw's picks to blocks of customers in proportion to their sizes, and
    each block deals its own to its customers. So every draw has exactly the right number of
    picks without a shuffle of them, and depends on user_ids and seed alone.
    """
    blocks = points.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(BLOCKS)))
    sizes = {r["block"]: r["count"] for r in blocks.groupBy("block").count().orderBy("block").collect()}
    n = sum(sizes.values())
    share = np.array(list(sizes.values())) / max(n, 1)
    dealt = np.stack([np.random.default_rng([seed, draw]).multinomial(n, share) for draw in range(draws)], axis=1) if n else np.zeros((0, draws))
    by_block = dict(zip(sizes, dealt))
    return (
        blocks.repartition("block").sortWithinPartitions("block", "user_id").select("user_id", "components", "block")
        .mapInArrow(lambda it: _pick(it, sizes, by_block, seed), "user_id long, components array<double>, picks array<smallint>"))
