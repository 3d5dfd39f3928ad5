"""Web page operators on small pages made up for the tests."""
import gzip
import hashlib
import io
import random
from itertools import product
from pathlib import Path

from tripscope.llm.html_text import WEIGHTS, block_costs, extract_main_text, learn_weights, main_text, minimum_cut, text_blocks
from tripscope.llm.url_filter import HostRule, judge_urls
from tripscope.llm.warc import parse_records, read_archive, read_manifest, write_archive


def test_archive_round_trip_with_revisits_and_small_files(spark, scratch):
    long = "<p>" + "word " * 40
    rows = [(5, "http://a/5", long), (2, "http://a/2", long), (9, None, long), (3, "http://a/3", "short"), (4, "http://a/4", "short"),
            (7, "http://a/7", None), (8, "http://a/8", "é" * 60), (None, "http://a/", long)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    write_archive(spark, pages, f"{scratch}/w", roll_bytes=300)
    assert read_manifest(spark, f"{scratch}/w").count() > 2
    found = read_archive(spark, f"{scratch}/w").collect()
    assert len(found) == len(rows)
    html = {page: text or "" for page, _, text in rows}
    for r in found:
        payload = html[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.refers_to == (2 if r.page_id in (5, 9) else None)
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload


def test_urls(spark):
    urls = {
        "https://WWW.Example.NET/en/a?b": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://x.net/en/": ("x.net", "/en/", "net/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"), "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://casino-win.org/en/1": ("casino-win.org", "/en/1", None, "block"), "http://a.org/casino": ("a.org", "/casino", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "t") for k, u in enumerate(urls)], "page_id long, url string, token string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark, pages).collect()}
    assert found == dict(enumerate(urls.values()))


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site <a href=/>home</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Title &amp; more</h1></header><p>First   <b>bold</b>
text.<p>Short.</p><form>Mail <input></form><div class="comments"><p>A reader wrote this rather long remark about it all.</p></div>
<p>Last&nbsp;one</p></article><aside>Related</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Title & more\nFirst bold text.\nShort.\nLast one"
    plain = "<div><div><a href=/>Home</a></div><div>" + "<p>" + "plain words in a row " * 12 + "</p><p>Yes.</p></div></div>"
    assert main_text(plain).endswith("\nYes.") and "Home" not in main_text(plain)
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<!-- open")], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_main_text(pages).orderBy("page_id").collect()][:2] == [0, 0]


def test_archives_of_the_same_pages_are_equal(spark, scratch):
    """Repeated and missing page_ids included; every record has a name of its own."""
    rows = [(k % 70 if k % 9 else None, f"http://a/{k % 5}", f"<p>{'text ' * (k % 40)}") for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for k, parts in enumerate((1, 7)):
        write_archive(spark, pages.repartition(parts), f"{scratch}/{k}", roll_bytes=2000)
    files = [{f.name: f.read_bytes() for f in Path(f"{scratch}/{k}").glob("part-*")} for k in (0, 1)]
    assert files[0] == files[1] and len(files[0]) > 32
    names = [fields["WARC-Record-ID"] for data in files[0].values() for fields, _ in parse_records(io.BytesIO(gzip.decompress(data)))]
    assert len(set(names)) == len(names) == 400
    assert read_archive(spark, f"{scratch}/0").rdd.getNumPartitions() > 32
    write_archive(spark, pages.limit(0), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").collect() == []


def test_rules_beyond_ascii_and_without_tokens(spark):
    urls = ["http://почта.рф/en/", "http://рф/", "http://x.рф.com/", "http://-/a", "http://b.-/", "http://a.b/é", "http://a.b/éa"]
    rules = (HostRule("рф/", "block"), HostRule("-/", "block"), HostRule("a.b/é", "block"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.rule for r in judge_urls(spark, pages, rules, ()).collect()}
    assert found == dict(enumerate(["рф/", "рф/", None, "-/", "-/", "a.b/é", "a.b/é"]))
    assert judge_urls(spark, pages.limit(0)).collect() == []


def test_markup_that_looks_like_quotes_or_words():
    assert main_text("<article><p title=it's>One two three.</p><p>They don't stop.</p></article>") == "One two three.\nThey don't stop."
    assert main_text("<article><p>super<wbr>cali<img src=a>fragil <a title=\"x > y\" href='>'>istic</a></p></article>") == "supercalifragil istic"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 9)
        costs = [rng.randrange(-20, 21) for _ in range(n)]
        ties = {(a, b): rng.randrange(0, 12) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}
        price = lambda keep: sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, keep)) + sum(w for (a, b), w in ties.items() if keep[a] != keep[b])
        assert price(minimum_cut(costs, ties)) == min(map(price, product([False, True], repeat=n)))


def test_learned_costs_and_neighbours_decide_blocks_without_marks(spark):
    """Made-up pages: half name their containers; the others use bare div elements around the same texts."""
    rng = random.Random(3)
    said = lambda n: " ".join(rng.choice(["stone", "river", "light", "walks,"]) for _ in range(n)) + "."
    pages, want = [], {}
    for k in range(80):
        paragraphs = [said(30), said(25), "Yes, they said.", said(40), "No.", said(35)]
        menu = "".join(f"<li>{rng.choice(['Home.', 'About us', 'Sign in'])}</li>" for _ in range(5))
        outer, inner = ("nav", "article") if k % 2 else ("div", "div")
        pages.append((k, "u", f"<html><body><{outer}><ul>{menu}</ul></{outer}><{inner}>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{inner}></body></html>", "x"))
        want[k] = "\n".join(paragraphs)
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    weights = learn_weights(table)
    assert weights != WEIGHTS
    found = extract_main_text(table.union(table.limit(1)))
    assert {r.page_id: r.text for r in found.collect()} == want and found.count() == 81
    # Without ties to their neighbours the short paragraphs would go.
    costs = block_costs(text_blocks(pages[0][2]), weights)
    assert min(costs[-6:]) < 0
    assert extract_main_text(table.limit(0)).collect() == []
    assert main_text("<p>" + "very long text. " * 100_000).count("very") == 100_000
