"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens."""
import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripscope.llm import token_alignment
from tripscope.llm.token_alignment import alignment_report, byte_letters, read_tokenizers

SCHEMA = "doc_id long, text string, row string, n int, pair int"  # the last three clash with names used inside


def _texts() -> list[str | None]:
    """Made-up texts, odd ones among them: white space of all kinds, special tokens, NULL, characters that a tokenizer changes."""
    rng = random.Random(3)
    words = ["the", "Über", "naïve", "idea's", "12345", "🙂🙂", "foo\nbar", "don't", "zürnen", "(a)", "<s>", "<|endoftext|>", "x▁y", "日本語", "qzxv"]
    texts = [" ".join(rng.choices(words[:-5] + words[-2:], k=rng.choice([1, 5, 40]))) for _ in range(30)]
    texts += [" ".join(rng.choices(words, k=6)) for _ in range(10)]
    texts += [None, "", " ", "  ", "a  b", " lead", "trail ", "a \n b", "a\n  b", "tab\t x", "▁", "a  b", "é x", "\x00 null", "\n", "a\r\n b"]
    return [*texts, texts[0], " ".join(rng.choices(words[:6], k=20_000))]


def _plain(texts: list[str | None]) -> list[tuple]:
    a_file, b_file = read_tokenizers()
    a, b = Tokenizer.from_str(a_file), sentencepiece.SentencePieceProcessor(model_proto=b_file)
    a.encode_special_tokens = True
    letters = byte_letters()
    a_bytes = lambda k: bytes(letters[c] for c in a.id_to_token(k))
    b_bytes = lambda k: bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    found = []
    for text in texts:
        sides = []
        for ids, value in ((a.encode(f" {text}", add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)) if text else ():
            ends, at = {}, 0
            for k in ids:
                at += len(value(k))
                ends[at] = k
            sides.append((b"".join(map(value, ids)), ends))
        if not text or any(joined != f" {text}".encode() for joined, _ in sides):
            found.append(([], [], 0, 0))
            continue
        (_, a_ends), (_, b_ends) = sides
        both, start, groups = sorted(a_ends.keys() & b_ends.keys()), 0, []
        a_list, b_list = list(a_ends.items()), list(b_ends.items())
        for end in both:
            ids = []
            for side in (a_list, b_list):
                ids.append(",".join(str(k) for e, k in side[:end - start] if start < e <= end))
                while side and side[0][0] <= end:
                    side.pop(0)
            groups.append("|".join(ids))
            start = end
        found.append((groups, [(a_ends[e], b_ends[e]) for e in both], len(a_ends), len(b_ends)))
    count = Counter(link for _, links, _, _ in found for link in links)
    highest = {}
    for (_, k), n in count.items():
        highest[k] = max(highest.get(k, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for groups, links, n_a, n_b in found]


@pytest.mark.parametrize("frequent", [1, 50, 200_000])
def test_report_equals_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)  # with 1, all counts are looked up by a join
    texts = _texts()
    docs = spark.createDataFrame([(k, text, "x", 1, 2) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    rows = alignment_report(spark, docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == _plain(texts)


def test_no_documents(spark):
    assert alignment_report(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_in_use_are_aligned_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT_WORDS", 8)
    words = token_alignment._Words(token_alignment.TokenizerPair(*read_tokenizers()))
    aligned = []
    monkeypatch.setattr(words, "_add", lambda new: (aligned.extend(new), words.known.update(dict.fromkeys(new))))
    for extra in "abcdefghij":
        words.learn({"the", "of", "and", "to", "in", extra})
        assert len(words.known) <= 8
    assert sorted(aligned) == sorted(["the", "of", "and", "to", "in", *"abcdefghij"])
