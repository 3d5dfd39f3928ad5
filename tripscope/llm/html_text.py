"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is a row of text blocks. Each block is tied to "content" or "boilerplate" as strongly
as its words, links and containers suggest, and to blocks near it, in the text and in the
element tree, by how close they are. What words and links suggest is learned from the blocks
of the given pages whose containers leave no doubt. The cheapest cut between the two labels keeps short
paragraphs with their article and stray sentences with their sidebar.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripscope.llm.byte_text import map_texts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCK_TAGS = frozenset((
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul").split())
SPACE_TAGS = frozenset("br td th".split())
VOID_TAGS = frozenset(("hr",))
CLOSES_ITSELF = frozenset("p li dt dd tr option".split())
#: Containers, and words in their class, id or role, that speak against and for content.
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav".split())
BOILERPLATE_WORDS = frozenset((
    "ad ads advert advertisement advertorial banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination popup privacy "
    "promo promotion related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget").split())
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())


class _Element:
    __slots__ = ("tag", "parent", "depth", "lean")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.lean = parent.lean if parent else 0  # -1 boilerplate, 1 content, as the containers say
        if self.lean < 0:
            return
        hints = set()
        if "=" in attributes:
            for found in _HINT.findall(attributes):
                hints.update(re.split(r"[^a-z0-9]+", "".join(found).lower()))
        if tag in BOILERPLATE_TAGS or tag == "header" and self.lean == 0 or hints & BOILERPLATE_WORDS and tag not in ("html", "body", "article", "main"):
            self.lean = -1
        elif tag in CONTENT_TAGS or hints & CONTENT_WORDS:
            self.lean = 1


def text_blocks(html: str) -> list[tuple[str, int, _Element]]:
    """Blocks in page order: text, number of its characters inside links, element around it."""
    top = place = _Element("", None)
    blocks: list[tuple[str, int, _Element]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append((text, linked, place))
            parts.clear()
        linked = 0

    for found in _TOKEN.finditer(html):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag in SPACE_TAGS:
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close_block()
            in_link = False
            if found[2]:
                node = place
                while node is not top and node.tag != tag:
                    node = node.parent
                place = node.parent if node is not top else place
            elif tag not in VOID_TAGS:
                if tag in CLOSES_ITSELF and place.tag == tag or place.tag == "p":
                    place = place.parent
                place = _Element(tag, place, found[4])
    parts.append(html[at:])
    close_block()
    return blocks


def _distance(a: _Element, b: _Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def block_features(text: str, linked: int, tag: str) -> tuple[float, ...]:
    """What the text of a block says about it, whatever its containers."""
    words = text.count(" ") + 1
    marks = sum(map(text.count, ".,;:!?"))
    return (
        1.0, min(words, 40) / 40, min(linked, len(text)) / max(len(text), 1), float(tag in ("h1", "h2", "h3")), min(marks / words, 1.0),
        float(text[-1] in ".!?"))


#: Weights of the features for pages that give none, in the unit of ``ties``: short blocks and links speak against content.
WEIGHTS = (-12.0, 40.0, -60.0, 8.0, 0.0, 0.0)
TRAINING_PAGES = 5000  # pages that weights are learned from
LEAST_BLOCKS = 50  # marked blocks of either kind below which WEIGHTS are used
SCALE = 30.0  # cost of a block that looks like content without any doubt
MARKED = 150  # cost of what the containers say


def block_costs(blocks: list[tuple[str, int, _Element]], weights: tuple[float, ...] = WEIGHTS) -> list[int]:
    """How strongly each block is tied to content (positive) or boilerplate (negative)."""
    out = []
    for text, linked, place in blocks:
        own = round(sum(w * x for w, x in zip(weights, block_features(text, linked, place.tag))))
        out.append(own + MARKED * place.lean if place.lean >= 0 else min(own, 0) - MARKED)
    return out


def _marked_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per kind of marked block: number, sums of features and of their products, as (kind, cell, total)."""
    n = len(WEIGHTS)
    total = np.zeros((2, n, n))
    for batch in batches:
        for html in batch.column("html"):
            for text, linked, place in text_blocks(html.as_py() or ""):
                if place.lean:
                    x = np.array(block_features(text, linked, place.tag))
                    total[int(place.lean > 0)] += np.outer(x, x)
    kind, cell = np.divmod(np.arange(total.size), n * n)
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(cell), pa.array(total.ravel())], ["kind", "cell", "total"])


def learn_weights(pages: DataFrame, rows: int = TRAINING_PAGES) -> tuple[float, ...]:
    """Least-squares weights that tell content from boilerplate on up to ``rows`` pages, first by a hash of their ids.

    Only blocks inside containers such as article or nav count, both kinds equally.
    """
    n = len(WEIGHTS)
    chosen = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    sums = map_texts(
        pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html"), _marked_sums, "kind long, cell long, total double",
    ).groupBy("kind", "cell").agg(F.sum("total").alias("total")).orderBy("kind", "cell").toPandas()["total"].to_numpy()
    bad, good = sums.reshape(2, n, n) if len(sums) else np.zeros((2, n, n))
    if min(bad[0, 0], good[0, 0]) < LEAST_BLOCKS:  # the first feature is always 1
        return WEIGHTS
    bad, good = bad / bad[0, 0], good / good[0, 0]
    return tuple((SCALE * np.linalg.solve(bad + good + 1e-3 * np.eye(n), good[0] - bad[0])).tolist())


def minimum_cut(costs: list[int], ties: dict[tuple[int, int], int]) -> list[bool]:
    """Blocks on the content side of a minimum cut. ties: cost of giving two blocks different labels.

    Flow goes from blocks tied to content, along ties, to those tied to boilerplate, by
    shortest paths first. What is still reached from content in the end is content.
    """
    n = len(costs)
    room: list[dict[int, int]] = [{} for _ in range(n)]
    for (a, b), weight in ties.items():
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    supply, demand = [max(c, 0) for c in costs], [max(-c, 0) for c in costs]
    while True:
        before = [-1 if supply[k] else None for k in range(n)]
        queue = deque(k for k in range(n) if supply[k])
        moved = False
        while queue:
            k = queue.popleft()
            if demand[k]:
                path = [k]
                while before[path[-1]] != -1:
                    path.append(before[path[-1]])
                path.reverse()
                amount = min([supply[path[0]], demand[k], *(room[a].get(b, 0) for a, b in zip(path, path[1:]))])
                if amount:  # else an earlier path of this round has used it up
                    moved = True
                    supply[path[0]] -= amount
                    demand[k] -= amount
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= amount
                        room[b][a] = room[b].get(a, 0) + amount
                continue
            for other, free in room[k].items():
                if free and before[other] is None:
                    before[other] = k
                    queue.append(other)
        if not moved:
            return [x is not None for x in before]


def main_text(html: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    blocks = text_blocks(html or "")
    costs = block_costs(blocks, weights)
    ties: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for k, (_, _, place) in enumerate(blocks):
        near = {k - 1, last.get(id(place.parent), k - 1)} if k else ()
        for other in near:
            ties[other, k] = 48 // (1 + _distance(blocks[other][2], place))
        last[id(place.parent)] = k
    return "\n".join(text for (text, _, _), keep in zip(blocks, minimum_cut(costs, ties)) if keep)


def _extract(batches: Iterator[pa.RecordBatch], weights: tuple[float, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), weights) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of pages (page_id, url, html).

    Blocks are joined by line breaks. A NULL or empty page, and one without content, has an
    empty text. Other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), "html")
    weights = learn_weights(pages)
    return map_texts(pages, lambda it: _extract(it, weights), f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
