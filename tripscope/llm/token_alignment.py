"""Which tokens of two tokenizers cover the same text, and how often ids meet over a corpus.

Both tokenizers of a text are cut into groups wherever a token of each ends at the same byte.
Most groups are one token on either side with equal bytes. For these the partner of an id is
known beforehand, so a vector as long as the vocabulary counts them, and only the other groups
send pairs of ids through a shuffle. Neither tokenizer joins text across a single space between
words, so every distinct word is aligned once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tripscope.llm.byte_text import map_texts, small_batches
from tripscope.llm.staging import Staging

BLOCK_WORDS = 5000  # new words that are encoded as one text
KEPT_WORDS = 250_000  # aligned words that a task remembers
COUNTED_LINKS = 2_000_000  # links that a task collects before it adds them up
FREQUENT_PAIRS = 200_000  # most pairs of ids that every task gets the counts of
_NEAR_SPACE = regex.compile(r"(?:^|\s) | (?:\s|$)")
_WORD_GAP = regex.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones are themselves, the others follow from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE (a) and a sentencepiece model (b) with the bytes that their tokens stand for."""

    def __init__(self, a_file: str, b_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.a = Tokenizer.from_str(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        letters = byte_letters()
        self.a_bytes = [bytes(letters.get(c, 0) for c in self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        plain = lambda k: not (self.b.is_byte(k) or self.b.is_control(k) or self.b.is_unknown(k))
        same = {self.b_bytes[k]: k for k in range(len(pieces)) if self.b.is_byte(k)} | {self.b_bytes[k]: k for k in range(len(pieces)) if plain(k)}
        #: b's id with the same bytes for every id of a, or -1.
        self.twin = np.array([same.get(t, -1) for t in self.a_bytes])
        self._a_text = {end: np.array([f"{k}{end}" for k in range(len(self.a_bytes))], object) for end in ",|"}
        self._b_text = {end: np.array([f"{k}{end}" for k in range(len(pieces))], object) for end in ",;\n"}

    def align(self, words: list[str]) -> list[tuple[str, bytes, bytes, int, int]] | None:
        """Groups as text, links between equal tokens (ids of a), other links (both ids) and token counts of every word.

        Words follow a single space each. None if a tokenizer changes the text, or a word doesn't end with tokens of both.
        """
        text = " ".join(words)
        a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text), np.int64)
        data = f" {text}".encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return None
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        word_end = np.cumsum([len(w.encode()) + 1 for w in words])
        last_group = np.searchsorted(ends, word_end)
        if last_group[-1] >= len(ends) or (ends[last_group] != word_end).any():
            return None

        in_a, in_b = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        a_count, b_count = np.bincount(in_a, minlength=len(ends)), np.bincount(in_b, minlength=len(ends))
        a_last, b_last = a[a_end == ends[in_a]], b[b_end == ends[in_b]]
        equal = (a_count == 1) & (b_count == 1) & (self.twin[a_last] == b_last)

        shown = np.empty(len(a) + len(b), object)
        at = np.arange(len(a)) + (np.cumsum(b_count) - b_count)[in_a]
        shown[at] = np.where(a_end == ends[in_a], self._a_text["|"][a], self._a_text[","][a])
        at = np.arange(len(b)) + np.cumsum(a_count)[in_b]
        shown[at] = np.where(b_end == ends[in_b], self._b_text[";"][b], self._b_text[","][b])
        shown[at[np.searchsorted(b_end, word_end)]] = self._b_text["\n"][b[np.searchsorted(b_end, word_end)]]
        groups = "".join(shown.tolist()).split("\n")

        equal_ids, other_ids = a_last[equal].astype("<u4").tobytes(), (a_last << 32 | b_last)[~equal].astype("<i8").tobytes()
        equal_cut = [0, *(4 * np.cumsum(equal)[last_group]).tolist()]
        other_cut = [0, *(8 * np.cumsum(~equal)[last_group]).tolist()]
        n_a = np.diff(np.searchsorted(a_end, word_end, "right"), prepend=0).tolist()
        n_b = np.diff(np.searchsorted(b_end, word_end, "right"), prepend=0).tolist()
        return [
            (groups[k], equal_ids[equal_cut[k]:equal_cut[k + 1]], other_ids[other_cut[k]:other_cut[k + 1]], n_a[k], n_b[k])
            for k in range(len(words))]


@lru_cache(maxsize=2)
def _tokenizers(a_file: str, b_file: bytes) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


def split_words(text: str) -> list[str]:
    """Cut a text at single spaces between other characters; longer white space stays inside a word."""
    return _WORD_GAP.split(text) if _NEAR_SPACE.search(text) else text.split(" ")


class _Words:
    """Remembers aligned words; None for those that a tokenizer changes."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.known: dict[str, tuple[str, bytes, bytes, int, int] | None] = {}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:  # only words that are in use stay
            self.known = {w: self.known[w] for w in words if w in self.known}
        apart = [w for w in new if w[:1].isspace() or w[-1:].isspace()]  # next to a space they would be encoded differently
        for w in apart:
            self._add([w])
        new = [w for w in new if w not in self.known]
        for k in range(0, len(new), BLOCK_WORDS):
            self._add(new[k:k + BLOCK_WORDS])

    def _add(self, words: list[str]) -> None:
        found = self.pair.align(words)
        if found is None and len(words) > 1:
            self._add(words[:len(words) // 2])
            self._add(words[len(words) // 2:])
        else:
            self.known.update(zip(words, found or [None]))

    def align(self, words: list[str]) -> tuple[str, bytes, bytes, int, int]:
        parts = [self.known[w] for w in words] or [None]
        if None in parts:
            return "", b"", b"", 0, 0
        groups, equal, other, n_a, n_b = zip(*parts)
        return ";".join(groups), b"".join(equal), b"".join(other), sum(n_a), sum(n_b)


ALIGNED = "token_groups string, equal_links binary, other_links binary, n_a long, n_b long"


def _align(batches: Iterator[pa.RecordBatch], files: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    words = _Words(_tokenizers(*files))
    for batch in small_batches(batches):
        texts = [split_words(text) if text else [] for text in batch.column("text").to_pylist()]
        words.learn(set().union(*texts))
        groups, equal, other, n_a, n_b = zip(*map(words.align, texts)) if texts else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(groups, pa.string()), *(pa.array(x, pa.binary()) for x in (equal, other)), *(pa.array(x, pa.int64()) for x in (n_a, n_b))],
            ["doc_id", "token_groups", "equal_links", "other_links", "n_a", "n_b"])


def read_tokenizers(a_path: str | None = None, b_path: str | None = None) -> tuple[str, bytes]:
    """The two tokenizer files; by default byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(b_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def align_tokens(spark: SparkSession, docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """Align both tokenizers' tokens of every text, one row per input row.

    Both encode the text after one space, without special tokens. token_groups lists the groups
    as ids of a and of b, as in ``12,7|90;4|5,6``. Each group links its last tokens: equal_links
    holds a's ids (unsigned 32 bits) where both sides are one token with the same bytes as its
    fixed partner, other_links both ids (a in the upper half of 64 bits); both little-endian.
    n_a and n_b count tokens. Texts that are NULL or empty, or that a tokenizer changes, have no
    tokens. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(files)
    return map_texts(docs.select("doc_id", "text"), lambda it: _align(it, shared.value), StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)]))


def _count_links(batches: Iterator[pa.RecordBatch], files: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    twin = _tokenizers(*files).twin
    equal = np.zeros(len(twin), np.int64)
    held: list[np.ndarray] = []
    size = 0

    def rows(pair: np.ndarray, n: np.ndarray, fixed: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n), pa.array(np.full(len(n), fixed))], ["pair", "n", "equal"])

    for batch in batches:
        for ids in batch.column("equal_links"):
            equal += np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(twin))
        held += [np.frombuffer(ids.as_py(), "<i8") for ids in batch.column("other_links")]
        size += sum(len(x) for x in held[-batch.num_rows:]) if batch.num_rows else 0
        if size > COUNTED_LINKS:
            yield rows(*np.unique(np.concatenate(held), return_counts=True), False)
            held, size = [], 0
    if size:
        yield rows(*np.unique(np.concatenate(held), return_counts=True), False)
    found = np.flatnonzero(equal)
    yield rows(found << 32 | twin[found], equal[found], True)


def count_pairs(spark: SparkSession, aligned: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """How often each pair of ids is linked: pair (a's id in the upper half), n, and whether both have the same bytes."""
    shared = spark.sparkContext.broadcast(files)
    return (
        map_texts(aligned.select("equal_links", "other_links"), lambda it: _count_links(it, shared.value), "pair long, n long, equal boolean")
        .groupBy("pair").agg(F.sum("n").alias("n"), F.max("equal").alias("equal")))


@dataclass(frozen=True)
class PairCounts:
    """Counts of equal tokens by a's id, and of frequent other pairs; best marks the most frequent pairs of their b."""

    equal_n: np.ndarray
    equal_best: np.ndarray
    pair: np.ndarray  # sorted
    n: np.ndarray
    best: np.ndarray


def _known_sums(batches: Iterator[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """Sums over a text's links whose counts every task has."""
    c: PairCounts = counts.value
    for batch in batches:
        best, total = [], []
        for equal, other in zip(batch.column("equal_links"), batch.column("other_links")):
            equal = np.frombuffer(equal.as_py(), "<u4")
            at = _find(np.frombuffer(other.as_py(), "<i8"), c.pair)
            at = at[at >= 0]
            best.append(int(c.equal_best[equal].sum() + c.best[at].sum()))
            total.append(int(c.equal_n[equal].sum() + c.n[at].sum()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in KEPT), pa.array(best, pa.int64()), pa.array(total, pa.int64())], [*KEPT, "n_best", "count_sum"])


def _find(pair: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.full(len(pair), -1)
    at = np.minimum(np.searchsorted(among, pair), len(among) - 1)
    return np.where(among[at] == pair, at, -1)


def _rare_links(batches: Iterator[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """Links whose counts must be looked up: row, pair and how often the text has it."""
    for batch in batches:
        links = [np.frombuffer(x.as_py(), "<i8") for x in batch.column("other_links")]
        row = np.repeat(batch.column("row").to_numpy(), [len(x) for x in links])
        pair = np.concatenate(links) if links else np.zeros(0, np.int64)
        rare = _find(pair, counts.value.pair) < 0
        yield pa.RecordBatch.from_arrays([pa.array(row[rare]), pa.array(pair[rare])], ["row", "pair"])


KEPT = ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")


def alignment_report(spark: SparkSession, docs: DataFrame, files: tuple[str, bytes] | None = None) -> DataFrame:
    """Per document: tokens, groups, links, and how common its links are over all documents.

    A pair of ids that makes up at least one in FREQUENT_PAIRS links is sent to every task, so
    there are never more of them; no other pair is frequent enough to crowd one task of the join
    that looks up the rest.
    """
    files = files or read_tokenizers()
    staging = Staging(spark)
    aligned = align_tokens(spark, docs, files)
    aligned = staging.write(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "equal_links", "other_links",
            F.expr("bigint(octet_length(equal_links) div 4 + octet_length(other_links) div 8)").alias("n_groups"),
            F.when(F.col("n_a") > 0, F.sha2("token_groups", 256)).otherwise("").alias("groups_sha256")),
        "aligned_tokens")

    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counted = staging.write(count_pairs(spark, aligned, files).withColumn("b", b), "token_pairs")
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))  # one row per id of b
    pairs = counted.join(F.broadcast(highest), "b").select("pair", "n", "equal", (F.col("n") == F.col("highest")).alias("best"))
    frequent = F.col("n") * FREQUENT_PAIRS >= (counted.agg(F.sum("n")).first()[0] or 0)
    shared = pairs.where(F.col("equal") | frequent).toPandas().sort_values("pair")
    pair, n, best = (shared[c].to_numpy(np.int64) for c in ("pair", "n", "best"))
    equal = shared["equal"].to_numpy(bool)
    equal_n, equal_best = (np.zeros(int((pair >> 32).max(initial=0)) + 1, np.int64) for _ in range(2))
    equal_n[pair[equal] >> 32], equal_best[pair[equal] >> 32] = n[equal], best[equal]
    counts = spark.sparkContext.broadcast(PairCounts(equal_n, equal_best, pair[~equal], n[~equal], best[~equal]))

    sums = map_texts(
        aligned.select(*KEPT, "equal_links", "other_links"), lambda it: _known_sums(it, counts),
        StructType([*aligned.select(*KEPT).schema, *StructType.fromDDL("n_best long, count_sum long")]))
    rare = (
        map_texts(aligned.select("row", "other_links"), lambda it: _rare_links(it, counts), "row long, pair long")
        .join(pairs.where(~(F.col("equal") | frequent)), "pair")
        .groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_count")))
    return sums.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
