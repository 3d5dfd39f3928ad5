"""Byte-level BPE encoding and decoding with a given rank table.

The words of many texts are merged together: an index from merge rank to the positions
where that merge applies is worked off in rank order, and every merge only looks again at
the two neighbours of the places it touched. Equal words are merged once per block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.byte_text import map_texts, small_batches

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 100_000  # new words encoded together
KEPT_WORDS = 250_000  # encoded words that a task remembers
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTable:
    """Which neighbouring tokens merge, and into what; the rank of a merge is its token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        if not len(self.keys):  # a table of single bytes
            return np.full(len(key), NONE, np.int32)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], NONE)

    def merge_one(self, word: bytes) -> list[int]:
        """One word on its own, always taking the leftmost merge of least rank."""
        parts = [word[k:k + 1] for k in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[k] + parts[k + 1], NONE), k) for k in range(len(parts) - 1))
            if rank == NONE:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of non-empty words, each as little-endian unsigned 32-bit integers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        n = len(data)
        token = self.bytes[data]
        following = np.arange(1, n + 1)
        leading = np.arange(-1, n - 1)
        following[ends - 1] = n  # no neighbour across words
        leading[np.concatenate([[0], ends[:-1]])] = -1
        pair = np.full(n + 1, NONE, np.int32)  # rank of the merge of a token with the next one
        inner = np.flatnonzero(following < n)
        pair[inner] = self.rank(token[inner], token[inner + 1])
        alive = np.ones(n, bool)
        irregular: list[np.ndarray] = []

        places: dict[int, list[np.ndarray]] = {}

        def add(at: np.ndarray) -> list[int]:
            rank = pair[at]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cut = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            new = []
            for k, part in zip(rank[np.concatenate([[0], cut])].tolist(), np.split(at, cut)):
                if k in places:
                    places[k].append(part)
                else:
                    places[k] = [part]
                    new.append(k)
            return new

        merging = inner[pair[inner] != NONE]
        todo = add(merging) if len(merging) else []
        heapify(todo)
        while todo:
            rank = heappop(todo)
            found = places.pop(rank)
            at = np.concatenate(found)
            at = np.sort(at[(pair[at] == rank) & alive[at]])
            first = np.ones(len(at), bool)
            np.not_equal(at[1:], at[:-1], out=first[1:])
            at = at[first]
            if len(at) > 1:  # of overlapping places take every other one, from the left
                chained = np.zeros(len(at), bool)
                chained[1:] = following[at[:-1]] == at[1:]
                if chained.any():
                    index = np.arange(len(at))
                    at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            beyond = following[gone]
            token[at] = rank
            alive[gone] = False
            following[at] = beyond
            pair[at] = pair[gone] = NONE
            has = beyond < n
            leading[beyond[has]] = at[has]
            right = at[has]
            before = leading[at]
            left = before[before >= 0]
            touched = np.concatenate([left, right])
            if not len(touched):
                continue
            pair[touched] = self.rank(token[touched], token[following[touched]])
            early = pair[touched] < rank
            if early.any():
                irregular.append(touched[early])
            touched = touched[pair[touched] != NONE]
            if len(touched):
                for k in add(touched):
                    heappush(todo, k)
        ids = token[alive].astype("<u4").tobytes()
        count = np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends])] * 4
        out = [ids[a:b] for a, b in zip(count[:-1].tolist(), count[1:].tolist())]
        if irregular:  # a merge opened one of lower rank: order within the word matters
            for k in np.unique(np.searchsorted(ends, np.concatenate(irregular), "right")).tolist():
                out[k] = np.array(self.merge_one(words[k]), "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def _merge_table(ranks: tuple[tuple[bytes, int], ...]) -> MergeTable:
    return MergeTable(dict(ranks))


class _Numbers(dict):
    """Numbers words from 0 on, in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class _Encoder:
    """Remembers the token ids of words."""

    def __init__(self, table: MergeTable, pattern: str):
        self.table, self.split = table, regex.compile(pattern)
        self.numbers = _Numbers()
        self.ids: list[bytes] = []  # by word number; the last words may not be encoded yet

    def encode(self, texts: Iterator[str]) -> Iterator[bytes]:
        """Texts wait as numbers of their words until the new ones are encoded, as lists of short strings take far more memory."""
        held: list[np.ndarray] = []
        for text in texts:
            held.append(np.array(list(map(self.numbers.__getitem__, self.split.findall(text))), np.int32))
            if len(self.numbers) - len(self.ids) > BLOCK_WORDS:
                yield from self._flush(held)
        yield from self._flush(held)

    def _flush(self, held: list[np.ndarray]) -> Iterator[bytes]:
        new = [word.encode() for word in islice(self.numbers, len(self.ids), None)]
        if new:
            self.ids += self.table.merge(new)
        for words in held:
            yield b"".join(map(self.ids.__getitem__, words.tolist()))
        held.clear()
        if len(self.ids) > KEPT_WORDS:
            self.numbers.clear()
            self.ids.clear()


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], pattern: str) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(_merge_table(tuple(ranks.items())), pattern)
    for batch in small_batches(batches):
        ids = list(encoder.encode(text.as_py() or "" for text in batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])


def _shared_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def encode_texts(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and text to doc_id and token_ids, one row per input row.

    token_ids holds little-endian unsigned 32-bit ids. A NULL or empty text has none. Other
    columns are ignored. Special tokens in a text are ordinary text. The rank file defaults
    to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR; the driver reads it.
    """
    ranks = _shared_ranks(spark, ranks_path)
    return map_texts(
        docs.select("doc_id", "text"), lambda it: _encode(it, ranks.value, pattern),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def _decode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    token = {rank: text for text, rank in ranks.items()}
    for batch in small_batches(batches):
        texts = [b"".join(map(token.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column("token_ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def decode_ids(spark: SparkSession, encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add the bytes that token_ids stand for, as column decoded (binary; NULL ids: empty)."""
    ranks = _shared_ranks(spark, ranks_path)
    return map_texts(
        encoded.select("doc_id", "token_ids"), lambda it: _decode(it, ranks.value),
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded binary")


def encode_and_decode(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """What ``decode_ids`` makes of the result of ``encode_texts``, with one Python process per task instead of two."""
    ranks = _shared_ranks(spark, ranks_path)
    return map_texts(
        docs.select("doc_id", "text"), lambda it: _decode(_encode(it, ranks.value, pattern), ranks.value),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded binary")


def encoding_report(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_and_decode(spark, docs, ranks_path).select(
        "doc_id", F.expr("bigint(octet_length(token_ids) div 4)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
