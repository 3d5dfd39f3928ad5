"""Quality rules for web text: text statistics, fixed limits and a learned decision list.

The list is learned by sequential covering. A rule grows, one threshold at a time, on part
of the labelled rows, and is pruned on the rest; the rows that it covers are then set
aside for the next rule. The rules become one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
TRAINING_ROWS = 12_000  # labelled rows that the rules are learned from, at most
WINDOW = 5


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics that the rules use to docs (doc_id, text); NULL counts as empty text.

    n_repeat_words counts the words in 5-word windows that occur at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    at = lambda array, k: F.get(array, k)
    window = lambda h, k: F.xxhash64(h, *(at("hashes", k + i) for i in range(1, WINDOW)))
    near = lambda k: at("ordered", k)["hash"]
    count = lambda signs: F.length(F.regexp_replace("body", f"[^{signs}]+", "")).cast("long")
    found = (
        docs.select("doc_id", text.alias("body"))
        .withColumn("words", F.array_remove(F.split("body", SPACE), ""))
        .withColumns({
            "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": count(SYMBOLS), "n_capitals": count("A-Z"), "n_marks": count("!"),
            "lines": lines, "hashes": F.transform("words", lambda w: F.xxhash64(w))})
        .withColumn("windows", F.slice(F.transform("hashes", window), F.lit(1), F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))))
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))))
        .withColumn("places", F.sort_array(F.transform(
            F.filter(F.transform("ordered", lambda e, k: F.struct(
                e["place"].alias("place"),
                (F.coalesce(near(k - 1) == e["hash"], F.lit(False)) | F.coalesce(near(k + 1) == e["hash"], F.lit(False))).alias("twice"))),
                lambda e: e["twice"]), lambda e: e["place"]))))
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(at("places", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


#: What the learned conditions compare, by name.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "log_words": "ln(n_words + 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _worth(bad: int, good: int) -> float:
    """Share of bad rows, cautious about small numbers."""
    return (bad + 1) / (bad + good + 4)


def _widen(condition: Condition, value: np.ndarray, rows: np.ndarray, bad: np.ndarray) -> Condition:
    """Move a threshold to the middle between the rows left out and nearly all bad rows covered."""
    inside = (value > condition.threshold) == condition.above
    out, hit = value[rows & ~inside], value[rows & inside & bad]
    if not len(out) or not len(hit):
        return condition
    middle = (out.max() + np.quantile(hit, 0.02)) / 2 if condition.above else (out.min() + np.quantile(hit, 0.98)) / 2
    return Condition(condition.feature, condition.above, float(middle))


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, least: float = 0.7, most_rules: int = 12) -> list[list[Condition]]:
    """Decision list of conjunctions that single out the bad rows, best first; empty if nothing does."""
    n = len(bad)
    grow = np.arange(n) % 3 != 0
    left = np.ones(n, bool)
    cuts = {f: np.unique(np.quantile(v, np.linspace(0, 1, 41)[1:-1])) if n else [] for f, v in values.items()}
    rules: list[list[Condition]] = []
    while len(rules) < most_rules and (left & bad & grow).sum() >= 5:
        rule: list[Condition] = []
        rows = left & grow
        while (rows & ~bad).any() and len(rule) < 4:
            have = np.log2(_worth((rows & bad).sum(), (rows & ~bad).sum()))
            options = []
            for feature, thresholds in cuts.items():
                for cut in thresholds:
                    for above in (True, False):
                        now = rows & ((values[feature] > cut) == above)
                        hits = int((now & bad).sum())
                        options.append((hits * (np.log2(_worth(hits, int(now.sum()) - hits)) - have), Condition(feature, above, float(cut))))
            gain, condition = max(options, key=lambda x: x[0], default=(0, None))
            if gain <= 0:
                break
            condition = _widen(condition, values[condition.feature], rows, bad)
            rule.append(condition)
            rows = rows & condition.holds(values)
        score = lambda r: _worth((c := _covered(r, values, left & ~grow) & bad).sum(), _covered(r, values, left & ~grow).sum() - c.sum())
        while len(rule) > 1 and score(rule[:-1]) >= score(rule):
            rule.pop()
        if not rule or score(rule) < least:
            break
        rules.append(rule)
        left &= ~_covered(rule, values, left)
    return rules


def rules_column(rules: list[list[Condition]]) -> Column:
    """True where the list keeps a document: no rule against it applies."""
    verdict = None
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Rules from labelled documents (labels: doc_id, quality; 0 is bad).

    At most ``rows`` labelled documents are used, those first by a hash of their id, so the
    sample does not depend on the order or size of the tables.
    """
    sample = (
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = with_statistics(texts).join(F.broadcast(sample), "doc_id").select(
        "doc_id", (F.col("quality") == 0).alias("bad"), *(F.expr(e).alias(f) for f, e in FEATURES.items())).orderBy("doc_id").limit(2 * rows).collect()
    values = {f: np.array([r[f] for r in found], float) for f in FEATURES}
    return learn_rules(values, np.array([r["bad"] for r in found], bool))


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    base_failed marks texts of under ten words and those where more than a fifth of the
    words lie in repeated windows; they are never kept. Other columns are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return with_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & rules_column(rules))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return judge_quality(docs, learn_from_labels(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
