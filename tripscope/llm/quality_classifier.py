"""Quality classifier learned from trusted good texts and unlabelled web text.

The unlabelled texts are a mixture of good and bad ones. The share of good ones follows from
where good texts are most typical: there the mixture has hardly any bad ones. With that share,
the risk on bad texts can be estimated as that on unlabelled texts minus the good ones'
part. That estimate is held at zero or above while it is minimised, as it would otherwise
be driven below zero by overfitting. The model is logistic, over how characters of different
kinds follow each other and how words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.byte_text import NOT_SPACE, map_texts, prefix_sums, span_hashes, text_slices, window_hashes, word_spans
from tripscope.llm.language_id import fold

TRAINING_ROWS = 8000  # texts of either kind, good and unlabelled, that the model is fitted on

#: Kinds of characters; bytes that are in none of them are kind 0.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t", b".", b",;:", b"!?",
    b"#*$%&", b"|<>", b"'\"()-", b"=+_{}[]\\/@~^`", bytes(range(0xC0, 0x100)), bytes(range(0x80, 0xC0)),
)
_KIND = np.zeros(256, np.int64)
for _k, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _k
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS * N_KINDS + 3


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of texts with their features: shares of character pairs, repetition, word length, length."""
    for row, end, data, offsets in text_slices(column, 1 << 20):
        n = end - row
        kind = _KIND[data]
        text = np.repeat(np.arange(n), np.diff(offsets))
        inside = text[1:] == text[:-1] if len(text) else np.zeros(0, bool)
        pairs = (text[:-1] * N_KINDS**2 + kind[:-1] * N_KINDS + kind[1:])[inside] if len(text) else np.zeros(0, np.int64)
        out = np.zeros((n, N_FEATURES), np.float32)
        out[:, :-3] = np.bincount(pairs, minlength=n * N_KINDS**2).reshape(n, -1)
        out[:, :-3] = np.sqrt(out[:, :-3] / np.maximum(np.diff(offsets), 1)[:, None])
        start, stop, first = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(prefix_sums(data), start, stop)
        windows = window_hashes(words, 3)
        count = np.diff(first)
        for k in np.flatnonzero(count > 3).tolist():
            own = np.sort(windows[first[k]:first[k + 1] - 2])
            out[k, -3] = np.mean(own[1:] == own[:-1])
        out[:, -2] = np.diff(offsets) / np.maximum(count, 1) / 10
        out[:, -1] = np.log1p(count) / 10
        yield row, end, out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.tobytes() for _, _, found in text_features(batch.column("text")) for x in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "features"])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weight + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sigmoid(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _slope(x: np.ndarray, d: np.ndarray) -> np.ndarray:
    return np.append(x.T @ d, d.sum()) / len(x)


def _descend(gradient: Callable[[np.ndarray], np.ndarray], w: np.ndarray, steps: int) -> np.ndarray:
    """Adam on full batches, with a weak pull of the weights to 0."""
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        g = gradient(w)
        g[:-1] += 1e-3 * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def _standardised(good: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, ...]:
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 0.01
    return mean, scale, *(np.clip((x - mean) / scale, -8, 8).astype(np.float32) for x in (good, unlabelled))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, steps: int = 300) -> float:
    """Share of good texts among the unlabelled ones, from these two samples alone.

    A classifier learns to tell good from unlabelled texts on a random half of them. Above any of its
    scores, the share of unlabelled texts over that of good ones is at least the prior, and equal
    to it where no bad text scores as high. The other texts give the ratio where it is least,
    allowing for chance.
    """
    if min(len(good), len(unlabelled)) < 4:
        return 0.5
    _, _, good, unlabelled = _standardised(good, unlabelled)
    good, unlabelled = map(np.random.default_rng(0).permutation, (good, unlabelled))
    a, b = good[::2], unlabelled[::2]
    w = _descend(lambda w: _slope(a, _sigmoid(a, w) - 1) + _slope(b, _sigmoid(b, w)), np.zeros(good.shape[1] + 1), steps)
    on_good, on_rest = (np.sort(_sigmoid(x[1::2], w)) for x in (good, unlabelled))
    above = lambda scores: 1 - np.searchsorted(scores, on_good, "left") / len(scores)
    share, of_rest = above(on_good), above(on_rest)
    chance = sum(0.5 / np.sqrt(len(x)) for x in (on_good, on_rest))  # most that a share's standard error can be
    best = np.argmin((of_rest + chance) / share)
    return float(np.clip(of_rest[best] / share[best], 0.01, 0.99))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500) -> QualityModel:
    """Minimise the non-negative risk; prior is the share of good texts."""
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    mean, scale, good, unlabelled = _standardised(good, unlabelled)

    def gradient(w: np.ndarray) -> np.ndarray:
        on_good, on_rest = _sigmoid(good, w), _sigmoid(unlabelled, w)
        bad_risk = -np.log(1 - on_rest + 1e-9).mean() + prior * np.log(1 - on_good + 1e-9).mean()
        bad_slope = _slope(unlabelled, on_rest) - prior * _slope(good, on_good)
        return prior * _slope(good, on_good - 1) + bad_slope if bad_risk >= 0 else -bad_slope  # else undo the overfit

    start = np.append(np.zeros(N_FEATURES), np.log(prior / max(1 - prior, 1e-3)))
    w = _descend(gradient, start, steps)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` good texts and as many unlabelled ones, first by a hash of their ids.

    labels: doc_id and quality, of which only the good ones (1) are used.
    """
    first = lambda df: df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = first(labels.where("quality = 1 and doc_id is not null")).withColumn("good", F.lit(True)).union(
        first(docs.where("doc_id is not null")).withColumn("good", F.lit(False)))
    marks = chosen.groupBy("doc_id").agg(F.max("good").alias("good"), F.min("good").alias("only_good"))
    found = (
        docs.select("doc_id", "text").join(F.broadcast(marks.select("doc_id")), "doc_id")
        .transform(map_texts, _features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features binary")
        .join(F.broadcast(marks), "doc_id").orderBy("doc_id").limit(4 * rows).toPandas())
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, N_FEATURES)
    good, only = found["good"].to_numpy(bool), found["only_good"].to_numpy(bool)
    return fit_quality(features[good], features[~only], estimate_prior(features[good], features[~only]))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(found) for _, _, found in text_features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["doc_id", "score"])


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better), one row per input row; NULL counts as empty text."""
    shared = spark.sparkContext.broadcast(model)
    return map_texts(
        docs.select("doc_id", "text"), lambda it: _score(it, shared.value), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def classifier_report(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model of the rows outside the held-out fold."""
    learn = fold(3) != 1
    scored = score_quality(spark, docs, learn_quality(docs.where(learn), labels.where(learn)))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
