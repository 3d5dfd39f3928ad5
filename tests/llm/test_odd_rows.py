"""What every text operator makes of odd rows: one result per row, and the same for equal texts."""
import base64

import pytest

from tripscope.llm.byte_pair import encode_and_decode
from tripscope.llm.decontaminate import find_contamination
from tripscope.llm.jaccard_join import similar_groups
from tripscope.llm.language_id import identify_languages, learn_languages
from tripscope.llm.quality_classifier import learn_quality, score_quality
from tripscope.llm.quality_rules import judge_quality, learn_from_labels
from tripscope.llm.suffix_dedup import remove_repeats
from tripscope.llm.token_alignment import align_tokens, read_tokenizers
from tripscope.llm.toxicity import find_toxicity, learn_toxicity

PLAIN = "A plain sentence about rivers, stones and the light on both of them."
#: Made-up rows. The columns after lang clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, score double, node long, n int, row string, quality int, toxic int"
TEXTS = [
    (1, PLAIN, "en"), (2, PLAIN, "de"), (2, PLAIN, "de"), (3, None, None), (4, "", "en"), (5, " \t\n", None), (6, "word " * 200_000, "en"),
    (7, "x" * 1_000_000, None), (None, PLAIN, "en"), (None, None, None), (8, "\U0001F600", "fr"), (9, "12 34", "en"), (10, "a\x00b �", "en"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*t, 0.5, 1, 1, "r", k % 2, (k + 1) % 2) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3).checkpoint()


OPERATORS = {
    "languages": lambda spark, t: identify_languages(spark, t, learn_languages(t)),
    "tokens": lambda spark, t: encode_and_decode(spark, t),
    "quality score": lambda spark, t: score_quality(spark, t, learn_quality(t, t)),
    "quality rules": lambda spark, t: judge_quality(t, learn_from_labels(t, t)),
    "toxicity": lambda spark, t: find_toxicity(spark, t, learn_toxicity(spark, t, t)),
    "alignment": lambda spark, t: align_tokens(spark, t, read_tokenizers()),
    "contamination": lambda spark, t: find_contamination(spark, t, t.selectExpr("doc_id as item_id", "text").where("doc_id < 6")),
    "similar groups": lambda spark, t: similar_groups(spark, t),
    "repeats": lambda spark, t: remove_repeats(spark, t),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, odd, name):
    rows = OPERATORS[name](spark, odd).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(k) for k, *_ in TEXTS)
    results = {}
    for r in rows:
        values = r.asDict()
        results.setdefault(values.pop("doc_id"), []).append({k: v for k, v in values.items() if k not in ("text", "component_id")})
    assert results[2][0] == results[2][1] == results[1][0]
    assert results[3] == results[4]  # NULL counts as empty
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_tokens_are_the_texts_again(spark, odd):
    for r in encode_and_decode(spark, odd.where("doc_id is not null")).collect():
        assert bytes(r.decoded).decode() == (next(text for k, text, _ in TEXTS if k == r.doc_id) or "")


def test_rank_table_of_single_bytes(spark, odd, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([k])) + b" %d\n" % k for k in range(256)))
    (row,) = encode_and_decode(spark, odd.where("doc_id = 1"), str(ranks)).collect()
    assert (len(row.token_ids), bytes(row.decoded).decode()) == (4 * len(PLAIN), PLAIN)


def test_equally_likely_languages_go_by_name(spark, odd):
    model = learn_languages(spark.createDataFrame([(1, PLAIN, "b"), (2, PLAIN, "a")], "doc_id long, text string, lang string"))
    assert identify_languages(spark, odd.where("doc_id = 1"), model).first().lang_pred == "a"
