"""Text operators against plain versions of what they compute, on small rows with odd ones among them."""
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from tripscope.llm import byte_pair, suffix_dedup
from tripscope.llm.byte_pair import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from tripscope.llm.decontaminate import find_contamination
from tripscope.llm.jaccard_join import links_within, signatures, similar_groups
from tripscope.llm.language_id import identify_languages, learn_languages
from tripscope.llm.quality_classifier import estimate_prior, fit_quality, learn_quality, score_quality
from tripscope.llm.quality_rules import judge_quality, learn_from_labels, learn_rules, with_statistics
from tripscope.llm.suffix_dedup import remove_repeats, suffix_array

SCHEMA = "doc_id long, text string, node string, entry int"  # the last two clash with names used inside


def _texts() -> list[tuple]:
    """Made-up texts: random words, edited copies, repeats, NULL, empty, blank and a very long one."""
    rng = random.Random(4)
    words = [f"{a}{b}é" if b == "u" else f"{a}{b}" for a in "bcdfgklmnprst" for b in "aeiou"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 60, 150]))) for _ in range(25)]
    for text in texts[:12]:
        for edits in (0, 1, 2, 5):
            parts = text.split(" ")
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
    texts += [None, "", " \n\t", "One", "ab" * 400, " ".join(rng.choices(words, k=20_000)), texts[3].upper()]
    return [(k, text, "x", 1) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_similar_groups_equal_all_pairs(spark, docs, size, percent):
    sets = {k: _shingles(text, size) for k, text, *_ in _texts()}
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(spark, docs, size, percent).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_sets_over_the_threshold_share_an_index_entry():
    rng = np.random.default_rng(1)
    for n in [*range(6, 60), 150, 900]:
        a = np.sort(rng.integers(0, 2**64, n, dtype=np.uint64))
        for gone in range(int(n * 0.15) + 1):
            b = np.delete(a, rng.choice(n, gone, replace=False))
            if 100 * len(b) >= 85 * n and gone:
                assert len(np.intersect1d(signatures(a, 85), signatures(b, 85)))


def test_encoding_equals_a_reference_encoder_and_decodes_back(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(5)
    odd = ["".join(rng.choice(["a", "b", " ", "  ", "\n", "é", "'s", "1", "!", "\0", "aaaa"]) for _ in range(rng.randrange(30))) for _ in range(500)]
    texts = dict(enumerate(odd + [row[1] for row in _texts()]))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in decode_ids(spark, encode_texts(spark, frame)).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == own.encode_ordinary(text)
        assert r.decoded == text.encode()


def test_words_are_merged_once_whatever_stands_beside_them(monkeypatch):
    table = byte_pair.MergeTable({bytes([k]): k for k in range(256)})
    encoder = byte_pair._Encoder(table, SPLIT_PATTERN)
    merged, merge = [], table.merge
    monkeypatch.setattr(table, "merge", lambda words: merged.extend(words) or merge(words))
    texts = ["a red hat", "the red, hat.", "(red hat)\n"]
    found = [ids for text in texts for ids in encoder.encode([text])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [list(text.encode()) for text in texts]
    assert len(merged) == len(set(merged))



def test_contamination_equals_a_scan_for_every_window(spark, docs):
    texts = {k: text for k, text, *_ in _texts()}
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    items = [(1, " ".join(texts[2].split()[:40])), (2, "One"), (3, None), (4, " "), (5, "gone missing"), (10, texts[2][:200].upper()), (None, texts[0])]
    found = find_contamination(spark, docs, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        own, hit, names = words(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = words(text) if item is not None else []
            for window in [w[k:k + 13] for k in range(max(1, len(w) - 12))] if w else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        names.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(names))


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randrange(1, rng.choice([3, 4, 9])) for _ in range(rng.randrange(50))]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_removed_bytes_are_those_of_strings_seen_earlier(spark, docs):
    seen, expected = set(), {}
    for k, text, *_ in _texts():
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            gone.update(range(at, at + 100) if window in seen else ())
            seen.add(window)
        expected[k] = (bytes(c for i, c in enumerate(data) if i not in gone), len(gone))
    twice = docs.union(docs.where("doc_id = 0"))  # a repeated row is the same document
    found = remove_repeats(spark, twice).collect()
    assert len(found) == len(expected) + 1
    assert all((bytes(r.kept), r.n_removed) == expected[r.doc_id] for r in found)


def test_sets_just_below_the_threshold_are_not_linked():
    common, own = np.arange(400_021, dtype=np.uint64), np.arange(10**6, 10**6 + 35_296, dtype=np.uint64)
    sets = [np.concatenate([common, own]), np.concatenate([common, own + np.uint64(10**6)])]
    assert 100 * 400_021 < 85 * (2 * len(sets[0]) - 400_021)
    assert list(links_within(np.array([1, 2]), sets, 85)) == []
    assert list(links_within(np.array([1, 2]), [s[:-10] for s in sets], 85)) == [(1, 2)]


@pytest.mark.parametrize("crowded", [5000, 1])
def test_a_repeated_row_keeps_the_first_occurrence_of_a_shared_passage(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(6)
    shared, *own = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(5))
    first, second = f"{own[0]}1{shared}2{own[1]}", f"{own[2]}3{shared}4{own[3]}"
    docs = spark.createDataFrame([(1, first), (1, first), (2, second)], "doc_id long, text string")
    found = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(spark, docs).collect())
    assert found == [(1, first), (1, first), (2, second.replace(shared, ""))]


def test_languages_of_texts_with_own_letters(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(k, make("abcde" if k % 2 else "vwxyz"), "a" if k % 2 else "z") for k in range(40)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, make("abcde")), (2, make("vwxyz")), (3, None), (4, ""), (5, "12 !"), (6, "\U0001F600 \U0001F680\U0001F680")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark, new, model).collect()}
    assert found == {1: "a", 2: "z", 3: "und", 4: "und", 5: "und", 6: "und"}


def test_statistics_count_repeats_and_lines(spark):
    text = "a b c d e f\na b c d e f\n\nx # y"
    r = with_statistics(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (r[0].n_words, r[0].word_chars, r[0].n_symbols, r[0].n_dup_lines, r[0].n_repeat_words) == (15, 15, 1, 1, 12)
    assert (r[1].n_words, r[1].word_chars, r[1].n_symbols, r[1].n_dup_lines, r[1].n_repeat_words) == (0, 0, 0, 0, 0)


def test_rules_and_classifier_separate_symbols_from_prose(spark):
    rng = random.Random(3)
    make = lambda bad: " ".join(rng.choice(["stone", "river", "light", "walks"]) + str(k) + "###" * bad for k in range(30))
    texts = spark.createDataFrame([(k, make(k % 4 == 0)) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(200)], "doc_id long, quality int")
    kept = judge_quality(texts, learn_from_labels(texts, labels)).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in kept)
    scores = score_quality(spark, texts, learn_quality(texts, labels)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scores]) > 0.95
    assert learn_rules({"x": np.zeros(0)}, np.zeros(0, bool)) == []
    assert fit_quality(np.zeros((0, 3)), np.zeros((0, 3)), 0.5).bias == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_share_of_good_texts_is_found_without_bad_labels(share):
    rng = np.random.default_rng(1)
    good = lambda n: rng.normal(0, 1, (n, 5))
    mixed = np.concatenate([good(int(4000 * share)), rng.normal(2.5, 1, (4000 - int(4000 * share), 5))])
    assert estimate_prior(good(3000), rng.permutation(mixed)) == pytest.approx(share, abs=0.08)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        similar_groups(spark, nothing), remove_repeats(spark, nothing), decode_ids(spark, encode_texts(spark, nothing)),
        find_contamination(spark, nothing, benchmark), judge_quality(nothing, []),
        score_quality(spark, nothing, learn_quality(nothing, labels)),
    ):
        assert found.count() == 0
