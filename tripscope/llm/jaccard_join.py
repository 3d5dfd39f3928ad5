"""Exact Jaccard similarity join of texts over word n-grams, returned as linked groups.

Candidates come from a pigeonhole over the hashed n-gram universe. Sets are put into size
bands. For each band the universe is cut into segments, so many that two sets over the
threshold must agree in some of them; the part of a set that falls into a segment is
indexed by its hash. Where it is cheaper, a segment is indexed together with all versions
of its part that lack one element, and then tolerates one difference. Equal texts are
folded into one set first, and sets with too many n-grams that no other candidate has are
dropped, as their similarity to any other set stays below the threshold. What is left is
verified exactly, group by group and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.byte_text import map_texts, mix, shingle_sets, small_batches
from tripscope.llm.components import connected_components
from tripscope.llm.staging import Staging

BLOCK_SETS = 600  # sets compared with each other in one task
BLOCK_TOKENS = 1_500_000
CANDIDATE_COST = 40.0  # what a chance match costs, in index entries
COMMON_SHARE = 0.35  # assumed share of a text's n-grams that other texts have, too


@dataclass(frozen=True)
class Band:
    """Index layout for pairs whose smaller set has ``low`` to ``high`` elements.

    ``exact`` segments must agree fully, ``loose`` ones up to one difference. A pair over
    the threshold agrees in segments of total weight above ``slack``, loose ones weighing 2.
    """

    number: int
    low: int
    high: int
    exact: int
    loose: int
    slack: int

    @property
    def segments(self) -> int:
        return self.exact + self.loose


def _most_differences(low: int, high: int, percent: int) -> int:
    """Largest symmetric difference of a pair over the threshold whose smaller set is in the band."""
    most = 0
    for small in range(max(low, high - 20), high + 1):
        top = small * 100 // percent
        for total in range(max(2 * small, small + top - 6), small + top + 1):
            most = max(most, total - 2 * ceil(percent * total / (100 + percent)))
    return most


def _layout_cost(size: float, exact: int, loose: int, slack: int) -> float:
    part = size / (exact + loose)
    empty = (1 - 1 / (exact + loose)) ** size
    blank = sum(comb(exact + loose, k) * empty**k * (1 - empty) ** (exact + loose - k) for k in range(slack + 1))
    return (
        exact * (1 + CANDIDATE_COST * COMMON_SHARE**part)
        + loose * (1 + part) * (1 + CANDIDATE_COST * COMMON_SHARE ** max(part - 1, 0))
        + (1 - min(blank, 1)) * CANDIDATE_COST * 1000
    )


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> Band:
    """The cheapest layout for a band; bands grow by half of their lower end."""
    low = 1
    for _ in range(number):
        low = max(low + 1, low * 3 // 2)
    high = max(low + 1, low * 3 // 2) - 1
    errors = _most_differences(low, high, percent)
    if errors == 0:
        return Band(number, low, high, 0, 0, 0)  # only equal sets, which are folded already
    size = (low + high) / 2
    options = []
    for slack in range(0, 13):
        weight = errors + 1 + slack
        for loose in range(0, min(weight // 2, 12) + 1):
            options.append((_layout_cost(size, weight - 2 * loose, loose, slack), loose, slack))
    _, loose, slack = min(options)
    return Band(number, low, high, errors + 1 + slack - 2 * loose, loose, slack)


def bands_of(size: int, percent: int) -> Iterator[Band]:
    """Bands that can hold the smaller set of a pair with a set of this size."""
    least, k = ceil(size * percent / 100), 0
    while (b := band(k, percent)).low <= size:
        if b.high >= least:
            yield b
        k += 1


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set, given as sorted distinct hashes."""
    out = []
    spread = None
    for b in bands_of(len(found), percent):
        if b.segments == 0:
            continue
        if spread is None:
            spread = mix(found ^ np.uint64(0xA5A5A5A5))
            sums = np.zeros(len(found) + 1, np.uint64)
            np.cumsum(spread, out=sums[1:])
        m = b.segments
        cuts = np.array([(k << 64) // m for k in range(1, m)], dtype=np.uint64)
        edge = np.concatenate([[0], np.searchsorted(found, cuts), [len(found)]])
        part, count = sums[edge[1:]] - sums[edge[:-1]], np.diff(edge)
        salt = mix(np.arange(m, dtype=np.uint64) + np.uint64((b.number + 1) << 32))
        loose = np.arange(m) < b.loose
        blank = count <= loose
        full = count > 0
        if 2 * np.sum(blank & loose) + np.sum(blank & ~loose) > b.slack:
            out.append(mix(salt[blank]))  # so many parts are empty that agreement may lie in them alone
        out.append(mix(part[full] ^ salt[full]))
        if b.loose:
            last = edge[b.loose]
            owner = np.repeat(np.arange(b.loose), count[:b.loose])
            keep = count[owner] > 1
            out.append(mix((part[owner] - spread[:last])[keep] ^ salt[owner][keep]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _set_hash(found: np.ndarray) -> int:
    """Identity of a set of n-grams; 0 for the empty set."""
    if not len(found):
        return 0
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(found), _set_hash(found)) for _, found in shingle_sets(batch.column("text"), size)]
        n, key = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.int64())], ["doc_id", "n_shingles", "node"])


def _index(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Index entries (entry, node); sets that this task has already met add nothing."""
    met: set[int] = set()
    entries: list[np.ndarray] = []
    nodes: list[np.ndarray] = []
    held = 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(nodes))], ["entry", "node"])

    for batch in batches:
        for _, found in shingle_sets(batch.column("text"), size):
            node = _set_hash(found)
            if node == 0 or node in met:
                continue
            met.add(node)
            own = np.unique(signatures(found, percent))
            entries.append(own)
            nodes.append(np.full(len(own), node, np.int64))
            held += len(own)
            if held > 200_000:
                yield block()
                entries, nodes, held = [], [], 0
    if held:
        yield block()


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (entry, node): the entries that several nodes have, with those nodes."""
    last_entry = first_node = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entry, node = (batch.column(k).to_numpy() for k in (0, 1))
        new = np.ones(len(entry), bool)
        new[1:] = entry[1:] != entry[:-1]
        new[0] = entry[0] != last_entry
        start = np.flatnonzero(new)
        run = np.cumsum(new)
        lead = np.concatenate([[0 if first_node is None else first_node], node[start]])[run]
        last_entry, first_node = entry[-1], lead[-1]
        other = lead != node
        if other.any():
            _, once = np.unique(run[other], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([entry[other], entry[other][once]])),
                pa.array(np.concatenate([node[other], lead[other][once]]))], ["entry", "node"])


def _candidate_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts whose set is the wanted node. They take less room than their n-grams, which later steps derive again."""
    for batch in small_batches(batches):
        wanted = batch.column("node").to_pylist()
        found = [(row, len(found)) for row, found in shingle_sets(batch.column("text"), size) if _set_hash(found) == wanted[row]]
        rows, n = (pa.array([x[k] for x in found], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("node").take(rows), n, batch.column("text").take(rows)], ["node", "n", "text"])


def _tokens(batches: Iterator[pa.RecordBatch], size: int, every: int) -> Iterator[pa.RecordBatch]:
    """The n-grams whose hash is a multiple of ``every``."""
    for batch in small_batches(batches):
        if not batch.num_rows:
            continue
        sets = [found.view(np.int64) for _, found in shingle_sets(batch.column("text"), size)]
        token = np.concatenate(sets)
        node = np.repeat(batch.column("node").to_numpy(), [len(s) for s in sets])
        use = token % every == 0
        yield pa.RecordBatch.from_arrays([pa.array(token[use]), pa.array(node[use])], ["token", "node"])


def _with_company(sets: DataFrame, size: int, percent: int, every: int) -> DataFrame:
    """Nodes of the sets that share enough n-grams with others to be similar to one of them.

    A set is ruled out by the n-grams that it has to itself. With ``every`` above 1 only some
    are counted, which is cheaper and rules out fewer sets, but never a similar one.
    """
    lone = (
        sets.select("node", "text").transform(map_texts, lambda it: _tokens(it, size, every), "token long, node long")
        .groupBy("token").agg(F.count("*").alias("times"), F.min("node").alias("node"))
        .where("times = 1").groupBy("node").agg(F.count("*").alias("lone")))
    return (
        sets.select("node", "n").join(lone, "node", "left")
        .where(100 * (F.col("n") - F.coalesce("lone", F.lit(0))) >= percent * F.col("n")).select("node"))


def links_within(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Spanning links of the similarity graph among these sets, from exact intersection sizes."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), size)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[code]
    owner, code = owner[keep], column[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((n, n), np.int64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(code, (start, start + 4096))
        rows, local = np.unique(owner[a:b], return_inverse=True)
        has = np.zeros((len(rows), 4096), np.float32)
        has[local, code[a:b] - start] = 1
        common[np.ix_(rows, rows)] += (has @ has.T).astype(np.int64)
    linked = (100 + percent) * common >= percent * (size[:, None] + size[None, :])
    open_ = np.ones(n, bool)
    for seed in range(n):
        if not open_[seed]:
            continue
        open_[seed] = False
        reach = [seed]
        while reach:
            near = np.flatnonzero(linked[reach.pop()] & open_)
            open_[near] = False
            reach.extend(near.tolist())
            for k in near:
                yield int(nodes[seed]), int(nodes[k])


def _verify(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (block, part): compare the sets of each part of a block with each other."""
    def links(nodes, sets):
        unique = dict(zip(nodes, sets))
        found = list(links_within(np.array(list(unique)), list(unique.values()), percent)) if len(unique) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    key, nodes, sets = None, [], []
    for batch in small_batches(batches):
        keys = zip(*(batch.column(k).to_pylist() for k in ("root", "i", "j", "node")))
        for (group, i, j, node), (_, found) in zip(keys, shingle_sets(batch.column("text"), size)):
            if (group, i, j) != key:
                if len(nodes) > 1:
                    yield links(nodes, sets)
                key, nodes, sets = (group, i, j), [], []
            nodes.append(node)
            sets.append(found)
    if len(nodes) > 1:
        yield links(nodes, sets)


def similar_groups(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that a chain of similar pairs joins.

    docs needs doc_id and text; other columns are ignored. Two documents are similar when
    the Jaccard similarity of their sets of ``size``-word n-grams is at least ``percent``
    hundredths. Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group, one row per input row. Texts without words (NULL, empty, white space) have no
    n-grams and form groups of their own. Repeated doc_ids are repeated in the result; rows
    with a NULL doc_id are grouped by their text and never name a group.
    """
    staging = Staging(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = staging.write(
        docs.transform(map_texts, lambda it: _describe(it, size), "doc_id long, n_shingles long, node long"), "sets")
    index = docs.select("text").transform(map_texts, lambda it: _index(it, size, percent), "entry long, node long")
    members = staging.write(
        index.repartition("entry").sortWithinPartitions("entry", "node")
        .mapInArrow(_shared_entries, "entry long, node long"), "index")

    candidates = members.select("node").distinct()
    chosen = described.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(candidates, "node")
    sets = staging.write(
        docs.join(chosen, "doc_id").select("node", "text")
        .transform(map_texts, lambda it: _candidate_texts(it, size), "node long, n long, text string"), "candidates")
    for every in (2, 1):  # the few sets that pass the cheaper test take the full one among themselves
        likely = staging.write(_with_company(sets, size, percent, every), "likely")
        narrowed = staging.write(sets.join(likely, "node"), "candidates")
        staging.drop(sets)
        sets = narrowed

    near = members.join(likely, "node")
    first = near.groupBy("entry").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    rough = connected_components(
        staging, near.join(first, "entry").select(F.col("first").alias("a"), F.col("node").alias("b")))
    sized = staging.write(sets.join(rough, "node"), "grouped")
    staging.drop(sets)
    blocks = sized.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n").alias("tokens")).select(
        "root", F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("tokens") / BLOCK_TOKENS)).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = (
        sized.join(blocks, "root").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "text"))
    links = dealt.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").transform(
        map_texts, lambda it: _verify(it, size, percent), "a long, b long")
    groups = connected_components(staging, links)

    rooted = described.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.where("node != 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
