"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of its three
letters, each rotated by its place, by multiplication. A text is the sum (bundle) of its
trigram vectors, a language the sum over its training texts. Texts go to the language
with the greatest cosine. As the dot product distributes over the sums, each trigram's dot
product with every profile is worked out once, and a text just adds them up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripscope.llm.byte_text import map_texts, text_slices

DIMENSIONS = 1024
SLOTS = 64  # letters share a vector when they fall into the same slot; a-z never do; slot 0: between words
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_slots() -> np.ndarray:
    """Slot of every code point; letters beyond the first plane share one slot."""
    slot = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(0x10000):
        letter = chr(code).lower()[:1]
        if letter.isalpha():
            slot[code] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) * 7 % (SLOTS - 28)
    for code in range(0x10000, len(slot)):
        if chr(code).isalpha():
            slot[code] = SLOTS - 1
    return slot


def _trigrams(column: pa.Array, slot: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first row, end row, trigram codes, each one's text in the run, letters per text."""
    for row, end, data, offsets in text_slices(column, 1 << 20):
        lead = (data & 0xC0) != 0x80
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le", "surrogatepass"), np.uint32)
        count = np.concatenate([[0], np.cumsum(lead)])[offsets]
        letter = slot[codes]
        text = np.repeat(np.arange(end - row), np.diff(count))
        letters = np.bincount(text[letter > 0], minlength=end - row)
        # Only one gap between words counts, and texts begin and end with one.
        keep = letter > 0
        keep[1:] |= letter[:-1] > 0
        letter, text = letter[keep].astype(np.int32), text[keep]
        before = np.zeros_like(letter)
        before[1:] = letter[:-1] * (text[1:] == text[:-1])
        earlier = np.zeros_like(letter)
        earlier[2:] = letter[:-2] * (text[2:] == text[:-2])
        code = (earlier * SLOTS + before) * SLOTS + letter
        use = before > 0
        yield row, end, code[use], text[use], letters


def trigram_vectors(rows: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram codes."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
    a, b, c = rows // SLOTS**2, rows // SLOTS % SLOTS, rows % SLOTS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


@dataclass
class LanguageModel:
    languages: list[str]
    closeness: np.ndarray  # trigram code, language: dot product of vectors over the profile's length


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slot = letter_slots()
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for row, end, code, text, _ in _trigrams(batch.column("text"), slot):
            own = np.array([langs[k] for k in range(row, end)], object)
            for lang in set(own):
                mine = (own == lang)[text]
                total.setdefault(lang, np.zeros(SLOTS**3, np.int64))
                total[lang] += np.bincount(code[mine], minlength=SLOTS**3)
    for lang, counts in total.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "trigram", "times"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Profiles from all rows with a text and a lang. The driver gets one count per trigram and language."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = (
        map_texts(labelled, _counts, "lang string, trigram long, times long")
        .groupBy("lang", "trigram").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(counts["lang"].unique())
    profiles = np.zeros((len(languages), DIMENSIONS), np.float32)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        codes, times = own["trigram"].to_numpy(), own["times"].to_numpy()
        for a in range(0, len(own), 8192):
            profiles[k] += (times[a:a + 8192] / times.sum()) @ trigram_vectors(codes[a:a + 8192])
    # What all languages share says nothing about which one it is.
    if len(languages) > 1:
        profiles -= profiles.mean(axis=0)
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    closeness = np.zeros((SLOTS**3, len(languages)), np.float32)
    for a in range(0, SLOTS**3, 8192):
        closeness[a:a + 8192] = trigram_vectors(np.arange(a, a + 8192)).astype(np.float32) @ profiles.T
    return LanguageModel(languages, closeness)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    slot = letter_slots()
    for batch in batches:
        names, scores, n_letters = [], [], []
        for row, end, code, text, letters in _trigrams(batch.column("text"), slot):
            n = end - row
            n_letters.append(letters)
            near = np.stack([np.bincount(text, model.closeness[code, k], minlength=n) for k in range(len(model.languages))], axis=1) if model.languages else np.zeros((n, 0))
            # A bundle of m nearly orthogonal vectors is about as long as the root of m * dimensions.
            cosine = near / np.sqrt(np.maximum(np.bincount(text, minlength=n), 1) * DIMENSIONS)[:, None]
            for k in range(n):
                if not letters[k] or not model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(np.argmax(cosine[k]))
                weight = np.exp(4 * (cosine[k] - cosine[k, best]))
                names.append(model.languages[best])
                scores.append(float(1 / weight.sum()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(np.concatenate(n_letters or [[]]), pa.int64())],
            [*batch.schema.names, "lang_pred", "score", "n_letters"])


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add lang_pred, score (0 to 1, the share of the best language) and n_letters to doc_id, text and the columns in keep.

    Texts that are NULL or have no letter get ``und`` and score 0, as do all texts under a
    model without languages. Ties go to the language that comes first by name.
    """
    docs = docs.select("doc_id", "text", *keep)
    shared = spark.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda it: _identify(it, shared.value), StructType([*docs.schema, *StructType.fromDDL("lang_pred string, score double, n_letters long")]))


def fold(parts: int):
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def language_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Predict every document's language with profiles of the documents outside the held-out fold."""
    model = learn_languages(docs.where(fold(4) != 2))
    return identify_languages(spark, docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
