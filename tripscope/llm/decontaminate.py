"""Find benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. A document can only contain
a window if it has all of the window's short shingles, so one of them, the rarest in the
documents, is enough as join key (a prefix of length one). A match of that shingle fixes
where the window would have to lie; length and position bounds discard it, or the words are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.byte_text import ALNUM, LOWER, map_texts, prefix_sums, span_hashes, text_slices, window_hashes, word_spans

SHINGLE = 3
BLOCK_BYTES = 16 << 20  # benchmark text held by every task at once; more takes further passes


@dataclass
class Windows:
    """Windows of one block of items: word hashes in a row, with start, length and item of each window."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]
    key: np.ndarray | None = None  # hash of the rarest shingle, ascending
    offset: np.ndarray | None = None  # where in the window it lies
    width: np.ndarray | None = None  # its number of words


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a run of texts: first row, end row, hashes, index of each text's first word."""
    for row, end, data, offsets in text_slices(column):
        data = LOWER[data]
        start, stop, first = word_spans(data, offsets, ALNUM)
        yield row, end, span_hashes(prefix_sums(data), start, stop), first


def cut_windows(items: list[tuple[str, str]], size: int) -> Windows:
    words, start, length, item, base = [], [], [], [], 0
    for row, end, hashes, first in _words(pa.array([text for _, text in items], pa.large_string())):
        for k in range(end - row):
            a, n = int(first[k]), int(first[k + 1] - first[k])
            at = np.arange(max(n - size, 0) + 1 if n else 0) + a + base
            start.append(at)
            length.append(np.full(len(at), min(n, size)))
            item.append(np.full(len(at), row + k))
        words.append(hashes)
        base += len(hashes)
    join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return Windows(np.concatenate(words) if words else np.zeros(0, np.uint64), join(start), join(length), join(item), [name for name, _ in items])


def _shingles(w: Windows) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All shingles of the windows: width, offset, the windows that have one there, their hashes."""
    for width in range(1, SHINGLE + 1):
        rows = np.flatnonzero(np.minimum(w.length, SHINGLE) == width)
        hashes = window_hashes(w.words, width)
        for offset in range(int(w.length[rows].max()) - width + 1 if len(rows) else 0):
            own = rows[w.length[rows] - width >= offset]
            yield width, offset, own, hashes[w.start[own] + offset]


def choose_keys(w: Windows, times: dict[int, int]) -> Windows:
    """Give each window its rarest shingle, by how often the documents have it."""
    n = len(w.start)
    least = np.full(n, np.iinfo(np.int64).max)
    key, at, widths = np.zeros(n, np.uint64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for width, offset, own, hashes in _shingles(w):
        count = np.array([times.get(h, 0) for h in hashes.view(np.int64).tolist()], np.int64)
        better = count < least[own]
        rows = own[better]
        least[rows], key[rows], at[rows], widths[rows] = count[better], hashes[better], offset, width
    order = np.argsort(key, kind="stable")
    return Windows(w.words, w.start[order], w.length[order], w.item[order], w.names, key[order], at[order], widths[order])


def _count(batches: Iterator[pa.RecordBatch], wanted: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
    for batch in batches:
        for _, _, words, _ in _words(batch.column("text")):
            for width, keys in wanted.items():
                found = window_hashes(words, width)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                total[width] += np.bincount(at[keys[at] == found], minlength=len(keys))
    for width, keys in wanted.items():
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total[width])], ["shingle", "times"])


def _matches(words: np.ndarray, first: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur: start word and window."""
    where, which = [], []
    for width in np.unique(w.width).tolist():
        found = window_hashes(words, width)
        low = np.searchsorted(w.key, found)
        hit = np.flatnonzero(w.key[np.minimum(low, len(w.key) - 1)] == found)
        times = np.searchsorted(w.key, found[hit], "right") - low[hit]
        window = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        start = np.repeat(hit, times) - w.offset[window]
        text = np.searchsorted(first, np.repeat(hit, times), "right") - 1
        fits = (w.width[window] == width) & (start >= first[text]) & (start + w.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), bool)
        for k in range(int(w.length.max())):
            check = np.flatnonzero(same & (w.length[window] > k))
            same[check] = words[start[check] + k] == w.words[w.start[window[check]] + k]
        where.append(start[same])
        which.append(window[same])
    return np.concatenate(where), np.concatenate(which)


def _search(batches: Iterator[pa.RecordBatch], w: Windows) -> Iterator[pa.RecordBatch]:
    """Add to the hit words (start and end of every run) and items that earlier passes found."""
    for batch in batches:
        counts = np.zeros(batch.num_rows, np.int64)
        runs, items = batch.column("runs").to_pylist(), batch.column("items").to_pylist()
        for row, end, words, first in _words(batch.column("text")):
            counts[row:end] = np.diff(first)
            start, window = _matches(words, first, w)
            if not len(start):
                continue
            text = np.searchsorted(first, start, "right") - 1
            for k in np.unique(text).tolist():
                own = text == k
                change = np.zeros(int(first[k + 1] - first[k]) + 2, np.int64)
                np.add.at(change, start[own] - first[k] + 1, 1)
                np.add.at(change, start[own] - first[k] + 1 + w.length[window[own]], -1)
                for a, b in zip(runs[row + k][::2], runs[row + k][1::2]):
                    change[a + 1] += 1
                    change[b + 1] -= 1
                runs[row + k] = np.flatnonzero(np.diff(np.cumsum(change) > 0)).tolist()
                items[row + k] = sorted({*items[row + k], *(w.names[i] for i in np.unique(w.item[window[own]]))})
        new = [pa.array(counts), pa.array(runs, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], batch.schema.names)


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, size: int = 13, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Words are runs of ASCII letters and digits and characters beyond ASCII, with A-Z
    lower-cased. A window is ``size`` consecutive words of an item, or the whole of a shorter
    item. Returns, one row per input row, doc_id, text, the columns in keep, n_words, n_hit (words in windows),
    runs (start and end word of every stretch of hit words) and items (names of the items
    found, sorted as strings). Items without words or without an item_id are never found;
    a text that is NULL or has no words has no hits. Other columns are ignored.

    The benchmark is taken in blocks of at most BLOCK_BYTES, each sent to all tasks; one
    pass over a document serves one block.
    """
    docs = docs.select("doc_id", "text", *keep)
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = benchmark.agg(F.sum(F.octet_length("text") + 40)).first()[0] or 0
    parts = n_bytes // BLOCK_BYTES + 1
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "runs": F.array().cast("array<long>"), "items": F.array().cast("array<string>")})
    schema = found.schema
    for part in range(parts):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        windows = cut_windows([(r.item_id, r.text) for r in block.toLocalIterator()], size)
        wanted: dict[int, list[np.ndarray]] = {}
        for width, _, _, hashes in _shingles(windows):
            wanted.setdefault(width, []).append(hashes)
        keys = {width: np.unique(np.concatenate(hashes)) for width, hashes in wanted.items()}
        times = {}
        if keys:
            counted = docs.select("text").transform(map_texts, lambda it, keys=keys: _count(it, keys), "shingle long, times long")
            times = {r.shingle: r.times for r in counted.groupBy("shingle").agg(F.sum("times").alias("times")).toLocalIterator()}
            index = spark.sparkContext.broadcast(choose_keys(windows, times))
        else:
            index = spark.sparkContext.broadcast(None)
        found = map_texts(found, lambda it, index=index: _search(it, index.value) if index.value else _count_words(it), schema)
    n_hit = F.aggregate(
        F.sequence(F.lit(1), F.size("runs"), F.lit(2)), F.lit(0).cast("long"),
        lambda total, k: total + F.element_at("runs", k + 1) - F.element_at("runs", k))
    return found.withColumn("n_hit", F.when(F.size("runs") > 0, n_hit).otherwise(F.lit(0).cast("long")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a block of items without any word."""
    for batch in batches:
        counts = np.zeros(batch.num_rows, np.int64)
        for row, end, _, first in _words(batch.column("text")):
            counts[row:end] = np.diff(first)
        yield batch.set_column(batch.num_columns - 3, "n_words", pa.array(counts))


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """At least a twentieth of the words, and one, lies in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination_report(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words and a digest of the items found, per document."""
    return find_contamination(spark, docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
