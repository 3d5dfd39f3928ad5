"""Numpy views of Arrow text columns: whole batches are hashed at once, as UTF-8 bytes.

Words are hashed with a polynomial over random byte values modulo 2**64, taken from one
running sum over the batch, so the cost per byte does not depend on the word length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20  # texts hashed at once; a longer single text forms its own slice
_BASE = 0x9E3779B97F4A7C15 | 1

BATCH_BYTES = "4m"  # texts that Spark sends to Python at once; a longer single text forms its own batch
BATCH_ROWS = 1000  # rows of texts that a task turns into Python objects at once

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII digits, lower-case letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_BYTE_VALUE = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser, so sums of hashes stay uniform)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    n = 1 << log_size

    def table(base: int) -> np.ndarray:
        out = np.ones(n, np.uint64)
        done = 1
        while done < n:
            factor = np.uint64(pow(base, done, 1 << 64))
            out[done:2 * done] = out[:done] * factor
            done *= 2
        return out

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` reads the hash of any byte span from them."""
    power, _ = _powers(max(20, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, inverse = _powers(max(20, int(len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that hold several copies of a batch's texts."""
    for batch in batches:
        for row in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(row, BATCH_ROWS)


def release_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; then freed memory goes back to the system, as Spark keeps the worker for later tasks."""
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_texts(docs: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for rows that hold texts.

    Batches are limited by size as well as by rows, since texts are long and both Spark and
    Python hold whole batches. The limit is a setting of the session and stays in force.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInArrow(lambda batches: release_after(step(batches)), schema)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, offsets from 0).

    NULL texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(n, max(end, row + 1))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (plus the total)."""
    inside = word_byte[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


_WORD_FACTOR = np.random.default_rng(20240602).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the caller leaves out windows that cross texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total += words[k:k + n] * _WORD_FACTOR[k % 64]
        if k % 64 == 63:
            total = mix(total)
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its row and the sorted distinct hashes of its ``size``-word shingles.

    Words are lower-cased (A-Z) and split at white space. A shorter text has its whole
    word sequence as one shingle; a text without words has none.
    """
    for row, end, data, offsets in text_slices(column):
        data = LOWER[data]
        start, stop, first = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(prefix_sums(data), start, stop)
        windows = window_hashes(words, size)
        for k in range(end - row):
            a, b = int(first[k]), int(first[k + 1])
            if b - a >= size:
                found = np.sort(windows[a:b - size + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield row + k, found[keep]
            elif b > a:
                yield row + k, window_hashes(words[a:b], b - a)
            else:
                yield row + k, windows[:0]
