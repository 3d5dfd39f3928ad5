"""Toxic passages: the runs of words in a text that fit toxic texts better than clean ones.

Every word has log-odds between the two kinds of text, shrunk by a Dirichlet prior; inflected
words share those of their beginnings. A linear scan finds all maximal-scoring runs of words. By
chance, runs appear at a steady rate per word of clean text and their scores fall off
exponentially, so each run gets the number of equally good ones to expect in a clean text of that
length. What exceeds chance, over all runs of a text, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripscope.llm.byte_text import ALNUM, LOWER, map_texts, prefix_sums, span_hashes, text_slices, word_spans
from tripscope.llm.language_id import fold

TRAINING_ROWS = 20_000  # texts of either kind, toxic and clean, that the model is fitted on
LEXICON_ROWS = 50_000  # words and beginnings that a model may hold
BEGINNINGS = (4, 5, 6, 8)  # bytes of a word that count as a token of their own, beside the whole word
PRIOR = 0.1  # weight of the prior: so many texts with a token for each one observed
SURE = 3.0  # standard errors by which the log-odds of a token must exceed 0
CLEAR = 1.5  # least log-odds of a token: words that merely lean to toxic texts would chain whole texts together
NEUTRAL = -0.05  # score of a word that is not in the lexicon


def word_tokens(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of every word's tokens, from the shortest beginning to the whole word."""
    sums = prefix_sums(data)
    for size in BEGINNINGS:
        yield span_hashes(sums, start, np.minimum(start + size, end))
    yield span_hashes(sums, start, end)


def _texts_with_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, token and kind: in how many texts the token occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, _, data, offsets in text_slices(batch.column("text")):
            data = LOWER[data]
            start, end, _ = word_spans(data, offsets, ALNUM)
            text = np.searchsorted(offsets, start, "right") - 1
            pairs = np.concatenate([np.stack([t.view(np.int64), text]) for t in word_tokens(data, start, end)], axis=1)
            order = np.lexsort(pairs)
            pairs = pairs[:, order]
            new = np.ones(pairs.shape[1], bool)
            new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
            token, kind = pairs[0, new], toxic[row + pairs[1, new]]
            for value in (0, 1):
                found, times = np.unique(token[kind == value], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), value, np.int64)), pa.array(times.astype(np.int64))], ["token", "toxic", "n"])


def maximal_runs(at: np.ndarray, weight: np.ndarray, neutral: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (first word, last word, score) of a text, in order and disjoint.

    ``at`` holds the places of the words that score above 0, ``weight`` their scores; all
    other words score ``neutral``, which is below 0. Takes time in proportion to len(at).
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest earlier run of a lower sum before
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), weight.tolist()):
        before = total + neutral * (place - last - 1)
        total, last = before + score, place
        first, low = place, before
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= low:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= total:
                runs.append((first, place, low, total, k))
                break
            first, low = runs[k][0], runs[k][2]
            del runs[k:]
    return [(first, end, after - low) for first, end, low, after, _ in runs]


@dataclass(frozen=True)
class ToxicityModel:
    tokens: np.ndarray  # sorted hashes
    odds: np.ndarray
    rate: float = 1.0  # runs per word of clean text
    decay: float = 1.0  # of their number with the score
    bias: float = 0.0
    slope: float = 1.0

    def word_odds(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-odds of the longest token of each word that the lexicon has, else 0."""
        out = np.zeros(len(start))
        if len(self.tokens) and len(start):
            for token in word_tokens(data, start, end):
                at = np.minimum(np.searchsorted(self.tokens, token), len(self.tokens) - 1)
                known = self.tokens[at] == token
                out[known] = self.odds[at[known]]
        return out

    def expected(self, score: np.ndarray, words: int) -> np.ndarray:
        """Runs of at least this score that a clean text of so many words has by chance."""
        return self.rate * words * np.exp(-self.decay * score)

    def evidence(self, scores: np.ndarray, words: int) -> float:
        """How far the runs of a text exceed chance: the sum of the negative logarithms of what is expected."""
        return float(np.maximum(0, -np.log(self.expected(scores, words))).sum()) if len(scores) else 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * np.log1p(evidence), -30, 30)))


def _text_runs(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int, float]]]]:
    """Of every text: number of words, runs as (first byte, end byte, score)."""
    for row, stop, data, offsets in text_slices(column):
        data = LOWER[data]
        start, end, first = word_spans(data, offsets, ALNUM)
        odds = model.word_odds(data, start, end)
        hits = np.flatnonzero(odds > 0)
        cut = np.searchsorted(hits, first)
        for k in range(stop - row):
            own = hits[cut[k]:cut[k + 1]]
            runs = maximal_runs(own, odds[own], NEUTRAL) if len(own) else []
            yield int(first[k + 1] - first[k]), [(int(start[a] - offsets[k]), int(end[b] - offsets[k]), s) for a, b, s in runs]


def _run_totals(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(words, len(runs), sum(r[2] for r in runs)) for words, runs in _text_runs(batch.column("text"), model)]
        words, runs, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(runs, pa.int64()), pa.array(score, pa.float64())], ["words", "runs", "score"])


def _evidence(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.evidence(np.array([r[2] for r in runs]), words) for words, runs in _text_runs(batch.column("text"), model)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], ["toxic", "evidence"])


def fit_probability(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Bias and slope of a logistic curve over log(1 + evidence), by Newton steps with a weak pull to slope 1."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    w = np.array([-1.0, 1.0])
    pull = np.array([1e-3, 1e-1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + pull * (w - [0, 1])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(max(w[1], 1e-3))


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to ``rows`` toxic texts and as many clean ones, first by a hash of their ids.

    labels: doc_id and toxic (0 or 1). An id with both counts as toxic. Three quarters of the
    texts give the log-odds, the others show how often runs appear by chance. Without labelled
    texts of both kinds the lexicon is empty and all texts get the same score.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    first = lambda value: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(first(0).union(first(1))), "doc_id")
    learn = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) > 0

    size = {r["toxic"]: r["count"] for r in texts.where(learn).groupBy("toxic").count().collect()}
    prior = F.lit(PRIOR) * (F.col("n0") + F.col("n1"))
    odds = lambda n, all_texts: F.log((F.col(n) + prior) / (F.lit(all_texts * (1 + PRIOR) + 1.0) - F.col(n)))
    lexicon = (
        map_texts(texts.where(learn).select("text", "toxic"), _texts_with_token, "token long, toxic long, n long")
        .groupBy("token").agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in (0, 1)])
        .withColumn("odds", odds("n1", size.get(1, 0)) - odds("n0", size.get(0, 0)))
        .withColumn("sure", F.col("odds") / F.sqrt(1 / (F.col("n0") + prior) + 1 / (F.col("n1") + prior)))
        .where((F.col("sure") >= SURE) & (F.col("odds") >= CLEAR)).orderBy(F.desc("sure"), "token").limit(LEXICON_ROWS).select("token", "odds").toPandas()
        if size.get(0) and size.get(1) else None)
    if lexicon is None or not len(lexicon):
        toxic, clean = share.get(1, 0), share.get(0, 0)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias=float(np.log((toxic + 0.5) / (clean + 1.5))))
    tokens = lexicon["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    model = ToxicityModel(tokens[order], lexicon["odds"].to_numpy()[order])

    other = texts.where(~learn).select("text", "toxic")
    chance = map_texts(
        other.where("toxic = 0"), lambda it: _run_totals(it, model), "words long, runs long, score double",
    ).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words", "runs", "score")]).first()
    typical = float(np.median(model.odds))  # one run of this score is added, as none may have been seen
    model = replace(model, rate=(chance["runs"] + 1) / (chance["words"] + 1), decay=(chance["runs"] + 1) / (chance["score"] + typical))
    found = map_texts(other, lambda it: _evidence(it, model), "toxic long, evidence double").toPandas()
    toxic = found["toxic"].to_numpy(float)
    drawn = {k: max(1, (toxic == k).sum()) for k in (0, 1)}
    weight = np.where(toxic == 1, share[1] / drawn[1], share[0] / drawn[0]) * len(toxic) / sum(share.values())
    bias, slope = fit_probability(found["evidence"].to_numpy(), toxic, weight)
    return replace(model, bias=bias, slope=slope)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        evidence, passages = [], []
        for words, runs in _text_runs(batch.column("text"), model):
            scores = np.array([r[2] for r in runs])
            expected = model.expected(scores, words)
            evidence.append(model.evidence(scores, words))
            passages.append([{"start": a, "end": b, "score": s, "expected": e} for (a, b, s), e in zip(runs, expected.tolist()) if e < 1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(model.probability(np.array(evidence, float))), pa.array(passages, PASSAGES)],
            ["doc_id", "score", "passages"])


PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())]))


def find_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and passages, one row per input row.

    A passage has its first and end byte in the UTF-8 text, its score and how many as good ones
    a clean text of the same length is expected to have; those that chance explains (1 or more)
    are left out. A NULL text counts as empty; texts without words have no passages. Other
    columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "score double, passages array<struct<start: bigint, end: bigint, score: double, expected: double>>")])
    return map_texts(docs.select("doc_id", "text"), lambda it: _score(it, shared.value), schema)


def toxicity_report(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model of the labelled rows outside the held-out fold."""
    learn = fold(5) != 0
    model = learn_toxicity(spark, docs.where(learn), labels.where(learn))
    return find_toxicity(spark, docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
