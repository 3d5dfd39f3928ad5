"""Remove every byte covered by a string of a given length that also occurs earlier.

Only text around repeated anchors is sorted. In every window of ``length`` bytes the least
hash of its short grams is the anchor, so equal windows have equal anchors at the same
place and meet when runs of windows are shuffled by anchor. Runs that repeat as a whole
need nothing more. Of different surroundings of one anchor, two can only share a window if they
agree on the bytes next to the anchor, on one side over half of the window's rest. Those that do
are cut from the texts and get a suffix array by the difference-cover method: suffixes at two of three
positions are sorted by triples, recursing on the triples' names, the others are merged in,
and neighbours in the array are compared over the window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripscope.llm.byte_text import map_texts, prefix_sums, small_batches, span_hashes, text_slices
from tripscope.llm.staging import Staging

GRAM = 32
SORTED_BYTES = 1 << 20  # text sorted at once
CROWDED = 5000  # surroundings of one anchor from which on its windows are dealt out one by one
SIDE_BITS = 12  # of the hash of the bytes on either side of an anchor


def pack_run(at: np.ndarray, count: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """First window, number of windows and both sides in one number, in the order of the first windows."""
    return at << 32 | count << 2 * SIDE_BITS | left << SIDE_BITS | right


def _first_and_count(run: np.ndarray | int) -> tuple:
    return run >> 32, run >> 2 * SIDE_BITS & 255


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while 2 * done <= size:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = size - done
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, run (see ``pack_run``), anchor hash, content hash."""
    grams = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(2)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    sums = prefix_sums(data)
    start = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(max(20, int(len(data)).bit_length()))
    packed = (span_hashes(sums, start, start + GRAM) >> bits << bits) | start.astype(np.uint64)
    anchor = (_sliding_min(packed, grams) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    window = np.arange(len(anchor))
    text = np.searchsorted(offsets, window, "right") - 1
    window = window[window + length <= offsets[text + 1]]
    text, anchor = text[window], anchor[window]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    at, anchor, text = window[first], anchor[first], text[first]
    content = span_hashes(sums, at, at + count - 1 + length) ^ (anchor - at).astype(np.uint64)
    side = -(-(length - GRAM) // 2)  # a window that holds the anchor goes on for so many bytes before or after it
    short = lambda start, end: (span_hashes(sums, start, end) >> np.uint64(64 - SIDE_BITS)).astype(np.int64)
    left = short(np.maximum(anchor - side, offsets[text]), anchor)
    right = short(anchor + GRAM, np.minimum(anchor + GRAM + side, offsets[text + 1]))
    return text, pack_run(at - offsets[text], count, left, right), span_hashes(sums, anchor, anchor + GRAM), content


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, twin = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "twin"))
        for row, _, data, offsets in text_slices(batch.column("text"), 1 << 20):
            text, run, anchor, content = anchored_runs(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), doc[row + text], twin[row + text], run)],
                ["anchor", "content", "doc", "twin", "run"])


def _may_share(anchor: np.ndarray, run: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which runs, of those first with their content, agree with another one of the same anchor on either side.

    Runs of the first and the last anchor count as such, since more of them may lie in other batches.
    """
    near = first & ((anchor == anchor[0]) | (anchor == anchor[-1]))
    rows = np.flatnonzero(first)
    group = np.cumsum(np.concatenate([[0], anchor[rows][1:] != anchor[rows][:-1]]))
    for side in (run[rows] >> SIDE_BITS, run[rows]):
        _, key, count = np.unique(group << SIDE_BITS | side & (1 << SIDE_BITS) - 1, return_inverse=True, return_counts=True)
        near[rows] |= count[key] > 1
    return near


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by all columns: those whose anchor occurs again.

    ``first`` marks the earliest of each content, and ``near`` those of them that may share a window with another content.
    """
    names = ["anchor", "doc", "twin", "run", "first", "near"]
    held = last = None  # the last row, whose successor is still to come
    for batch in batches:
        if not batch.num_rows:
            continue
        own = [batch.column(k).to_numpy() for k in range(5)]
        rows = own if held is None else [np.concatenate([[h], x]) for h, x in zip(held, own)]
        prior = last
        anchor, content = rows[0], rows[1]
        same = anchor[1:] == anchor[:-1]
        before = np.concatenate([[prior is not None and prior[0] == anchor[0]], same])
        first = np.concatenate([[prior is None or prior[:2] != (anchor[0], content[0])], ~same | (content[1:] != content[:-1])])
        twice = np.ones(len(anchor), bool)  # the same run of a repeated row
        twice[1:] = np.logical_and.reduce([x[1:] == x[:-1] for x in rows])
        twice[0] = prior is not None and prior == tuple(x[0] for x in rows)
        keep = (before | np.append(same, False)) & ~twice
        keep[-1] = False
        keep &= ~first | (near := _may_share(anchor, rows[4], first))
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, *rows[2:], first, near)], names)
        if len(anchor) > 1:
            last = tuple(x[-2] for x in rows)
        held = [x[-1] for x in rows]
    if held is not None and last is not None and last[0] == held[0] and last != tuple(held):
        first = last[1] != held[1]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (held[0], *held[2:], first, first)], names)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by the difference cover {1, 2} modulo 3. text: positive integers."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda k: text[k:].tolist()), np.int64)
    _, text = np.unique(text, return_inverse=True)
    t = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    top = int(t.max()) + 1
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    _, pair = np.unique(t[sample] * top + t[sample + 1], return_inverse=True)
    _, name = np.unique(pair.astype(np.int64) * top + t[sample + 2], return_inverse=True)
    if name.max() + 1 < len(sample):
        order = suffix_array(name + 1)
    else:
        order = np.argsort(name)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    cover = sample[order]
    cover = cover[cover < n]
    rest = np.arange(0, n, 3)
    most = len(sample) + 2
    key = t[rest] * most + rank[rest + 1]
    by_key = np.argsort(key, kind="stable")
    rest, key = rest[by_key], key[by_key]
    one = cover[cover % 3 == 1]
    two = cover[cover % 3 == 2]
    _, pairs = np.unique(np.concatenate([t[rest] * top + t[rest + 1], t[two] * top + t[two + 1]]), return_inverse=True)
    before = np.searchsorted(t[one] * most + rank[one + 1], key)
    before += np.searchsorted(pairs[len(rest):] * most + rank[two + 2], pairs[:len(rest)] * most + rank[rest + 2])
    out = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    out[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    out[free] = cover
    return out


def repeated_windows(texts: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (text, start) that occur in an earlier text of the same group, or earlier in their own.

    Texts are given in order. Groups are consecutive numbers.
    """
    size = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0" * (length + 8), np.uint8).astype(np.int64) + 1
    start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    joined[start + size] = 0
    joined[start[-1] + size[-1]:] = 0
    n = int(start[-1] + size[-1]) + 1
    order = suffix_array(joined[:n] + 1)
    owner = np.searchsorted(start, order, "right") - 1
    valid = order - start[owner] + length <= size[owner]
    order, owner = order[valid], owner[valid]
    if len(order) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    equal = groups[owner[1:]] == groups[owner[:-1]]
    for k in range(length):  # compare neighbours over the window
        check = np.flatnonzero(equal)
        equal[check] = joined[order[1:][check] + k] == joined[order[:-1][check] + k]
    return _later(order, owner, start, equal)


def _later(order: np.ndarray, owner: np.ndarray, start: np.ndarray, equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All but the first window in text order of each set of equal neighbours."""
    group = np.concatenate([[0], np.cumsum(~equal)])
    by = np.lexsort((order, group))
    later = by[1:][group[by[1:]] == group[by[:-1]]]
    return owner[later], order[later] - start[owner[later]]


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of each wanted run out of its text; crowded anchors' runs window by window."""
    for batch in small_batches(batches):
        out: list[tuple] = []
        for text, doc, twin, wanted in zip(*(batch.column(k).to_pylist() for k in ("text", "doc", "twin", "wanted"))):
            data = (text or "").encode()
            for want in wanted:
                at, count = _first_and_count(want["run"])
                if want["crowded"]:
                    out.extend((want["anchor"], crc32(data[k:k + length]) + 1, doc, twin, k, data[k:k + length]) for k in range(at, at + count))
                else:
                    out.append((want["anchor"], 0, doc, twin, at, data[at:at + count - 1 + length]))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())], ["anchor", "part", "doc", "twin", "at", "bytes"])


def _sort_surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (anchor, part, doc, twin, at) to the spans that occur earlier."""
    held: list[tuple] = []
    size = 0

    def spans() -> pa.RecordBatch:
        keys = np.array([(r[0], r[1]) for r in held], np.int64)
        groups = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
        row, start = repeated_windows([r[5] for r in held], groups, length)
        place = np.array([r[4] for r in held], np.int64)[row] + start
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[k] for r in held], np.int64)[row]) for k in (2, 3)] + [pa.array(place), pa.array(place + length)], ["doc", "twin", "start", "end"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > SORTED_BYTES and row[:2] != held[-1][:2]:
                yield spans()
                held, size = [], 0
            if held and row[1] and row[:2] == held[-1][:2] and row[5] == held[-1][5]:
                # One of a crowd of equal windows: the first of them is still held.
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (row[2], row[3], row[4], row[4] + length)], ["doc", "twin", "start", "end"])
                continue
            held.append(row)
            size += len(row[5])
    if len(held) > 1:
        yield spans()


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        kept, removed, merged = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = (text or "").encode()
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(data)]
            parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            removed.append(len(data) - sum(map(len, parts)))
            if whole_characters and runs:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            kept.append(b"".join(parts))
            merged.append([x for run in runs for x in run])
        rest = [k for k, name in enumerate(batch.schema.names) if name not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(merged, pa.list_(pa.int64()))],
            [*(batch.schema.names[k] for k in rest), "kept", "n_removed", "runs"])


def remove_repeats(
        spark: SparkSession, docs: DataFrame, length: int = 100, keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Cut out repeated strings; the first occurrence of each stays.

    Texts are taken as UTF-8 bytes (NULL: empty) in the order of doc_id; rows with a NULL
    doc_id come last. Returns, one row per input row, doc_id, the columns in keep, kept (the
    remaining bytes), n_removed and runs (start and end of each removed stretch). A cut can fall
    inside a character; with whole_characters, kept leaves out what remains of it. Strings are judged
    on the input, and overlapping ones count. Equal rows are one document, and so never
    remove each other; rows that share a doc_id but not the text are ordered by a hash of
    it. Other columns are ignored. length is 64 to 280.
    """
    if not 2 * GRAM <= length <= 280:
        raise ValueError("length must be 64 to 280")
    staging = Staging(spark)
    docs = docs.select("doc_id", "text", *keep)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    repeated_ids = docs.groupBy(doc.alias("doc")).agg(F.count("*").alias("n")).where("n > 1").limit(1).count()
    twin = F.xxhash64(F.coalesce("text", F.lit(""))) if repeated_ids else F.lit(0).cast("long")
    keyed = docs.withColumns({"doc": doc, "twin": twin})

    runs = keyed.select("doc", "twin", "text").transform(
        map_texts, lambda it: _runs(it, length), "anchor long, content long, doc long, twin long, run long")
    repeats = staging.write(
        runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "twin", "run")
        .mapInArrow(_repeats, "anchor long, doc long, twin long, run long, first boolean, near boolean"), "repeats")
    at, count = F.shiftright("run", 32), F.shiftright("run", 2 * SIDE_BITS).bitwiseAND(255)
    whole = repeats.where("not first").select("doc", "twin", at.alias("start"), (at + count - 1 + length).alias("end"))

    heads = repeats.where("near")
    several = heads.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", (F.col("n") > CROWDED).alias("crowded"))
    wanted = heads.join(several, "anchor").groupBy("doc", "twin").agg(F.collect_list(F.struct("anchor", "run", "crowded")).alias("wanted"))
    once = keyed.dropDuplicates(["doc", "twin"]) if repeated_ids else keyed  # a repeated row would pass for a repeat of itself
    parts = (
        once.join(wanted, ["doc", "twin"]).select("text", "doc", "twin", "wanted")
        .transform(map_texts, lambda it: _surroundings(it, length), "anchor long, part long, doc long, twin long, at long, bytes binary")
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc", "twin", "at")
        .transform(map_texts, lambda it: _sort_surroundings(it, length), "doc long, twin long, start long, end long"))
    # Staged, so that the texts shuffled for the surroundings are gone before those to cut are shuffled.
    spans = staging.write(whole.union(parts).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    return keyed.join(spans, ["doc", "twin"], "left").select("doc_id", *keep, "text", "spans").transform(
        map_texts, lambda it: _cut(it, whole_characters), StructType([*docs.select("doc_id", *keep).schema, *StructType.fromDDL("kept binary, n_removed long, runs array<bigint>")]))


def repeats_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Removed bytes and a digest of what stays, per document."""
    return remove_repeats(spark, docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.expr("bigint(size(runs) div 2)").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
