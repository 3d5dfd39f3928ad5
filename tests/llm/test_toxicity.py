"""Toxic passages: runs against a plain search, and held-out accuracy on made-up texts."""
import random

import numpy as np
import pytest

from tripscope.llm.toxicity import find_toxicity, learn_toxicity, maximal_runs

SCHEMA = "doc_id long, text string, toxic int, score int"  # the last two clash with names used inside


def _plain_runs(scores: list[float], offset: int = 0) -> list[tuple[int, int, float]]:
    """The best run, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    total, size, start = best[0], -best[1], -best[2]
    if total <= 0:
        return []
    end = start + size
    return [*_plain_runs(scores[:start], offset), (offset + start, offset + end - 1, total), *_plain_runs(scores[end:], offset + end)]


def test_runs_equal_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.25, 3.5, 0.75]) for _ in range(rng.randrange(0, 25))]
        at = np.array([k for k, s in enumerate(scores) if s > 0], int)
        found = maximal_runs(at, np.array(scores)[at] if len(at) else np.zeros(0), -1.0)
        assert [(a, b, pytest.approx(s)) for a, b, s in found] == _plain_runs(scores)


def _rows(n: int, seed: int) -> list[tuple]:
    """Made-up texts of nonsense words; a third of them also insult with made-up words in several forms."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.choice([1, 2, 3])))
    rows = []
    for k in range(n):
        words = [word() for _ in range(rng.choice([8, 30, 200]))]
        toxic = int(k % 3 == 0)
        for _ in range(rng.randrange(2, 6) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zwurk", "Xoqqen", "jixxuv"]) + rng.choice(["", "a", "eri", "ost."]))
        rows.append((seed * 10_000 + k, " ".join(words), toxic, 0))
    return rows


def test_unseen_texts_and_odd_ones(spark):
    train = spark.createDataFrame(_rows(900, 1), SCHEMA).repartition(3)
    model = learn_toxicity(spark, train, train.select("doc_id", "toxic").union(train.select("doc_id", "toxic").limit(5)))
    unseen = _rows(300, 2)
    long = " ".join(["tata"] * 50_000)
    odd = [(1, None, 0, 0), (2, "", 0, 0), (3, " \n", 0, 0), (4, long, 0, 0), (5, long + " zwurk zwurka xoqqen jixxuv jixxuveri", 1, 0), (None, "tata", 0, 0)]
    table = spark.createDataFrame([*unseen, *odd, odd[4]], SCHEMA)
    found = find_toxicity(spark, table, model).collect()
    assert len(found) == len(unseen) + len(odd) + 1
    score = {r.doc_id: r.score for r in found}
    right = np.mean([(score[k] >= 0.5) == bool(toxic) for k, _, toxic, _ in unseen])
    assert right >= 0.97
    assert [score[k] >= 0.5 for k in (1, 2, 3, 4, 5, None)] == [False, False, False, False, True, False]
    passage = next(r for r in found if r.doc_id == 5).passages[-1]
    assert (long + " zwurk zwurka xoqqen jixxuv jixxuveri")[passage.start:passage.end] == "zwurk zwurka xoqqen jixxuv jixxuveri"


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "some text", None, 0)], SCHEMA)
    for labels in (table, spark.createDataFrame([(1, "", 0, 0)], SCHEMA), spark.createDataFrame([(7, "", 1, 0)], SCHEMA)):
        model = learn_toxicity(spark, table, labels)
        (row,) = find_toxicity(spark, table, model).collect()
        assert 0 <= row.score <= 1 and row.passages == []
    assert find_toxicity(spark, table.limit(0), model).collect() == []
