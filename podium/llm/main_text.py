"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A page is a sequence of text blocks.  A linear classifier looks at the elements around a
block, their class names, and the block's length, links and punctuation; its score becomes the
price of calling the block content or boilerplate.  Neighbouring blocks, and blocks under the same
parent element, pay for being labelled differently.  The cheapest labelling of all blocks is a
minimum cut between the two labels, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.llm.corpus import read_table
from podium.llm.words import blocks

#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("head script style template noscript svg canvas object iframe audio video select "
                   "datalist textarea button annotation annotation-xml".split())
#: Elements that hold no content and need no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Formulas and their parts.
MATH = frozenset("math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi "
                 "mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
                 "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split())
#: Elements that run on inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u "
                   "var wbr td th".split()) | MATH
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same group.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th",
          "th": "td th", "option": "option"}
#: Elements that hold the parts of a page around its article.
FRAME = frozenset("nav header footer aside form menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Words in class names, ids and roles of boilerplate.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner banners breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header "
    "masthead menu menus modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promotion recommended related replies reply respond search share sharing sidebar "
    "skip social sponsor sponsored subscribe toolbar widget widgets".split())
#: Those of them that also count on an ``article`` element, which may hold a reader's comment.
COMMENT_NAMES = frozenset("comment comments replies reply".split())
#: Further words in ids of such parts.  Inside an article an id counts only if it has no others, because
#: ids of its sections are made from their headings.
PART_NAMES = frozenset(
    "area articles bar block bottom box container content form inner items left links list main "
    "outer panel post posts right section site slot text top wrap wrapper zone".split())
#: Words in class names, ids and roles of the article itself.
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

#: Price of separating neighbouring blocks, and more if they share a parent element.
NEIGHBOURS, SIBLINGS = 1.0, 1.5
#: Flow below this is a rounding error.
TINY = 1e-9


@dataclass
class Block:
    """A block of text and what the classifier looks at."""

    parent: int
    framed: bool
    in_article: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _words(*names: str) -> set[str]:
    """The words that names are made of, however they are joined."""
    return set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()))


class _Blocks(HTMLParser):
    """Collects a page's visible text blocks in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: name, number, whether hidden, in a frame part, in the article.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        self.count = 0
        self.links = 0
        self.found: list[Block] = []
        self.current: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        elif tag in ("br", "td", "th", "mtd"):
            self._add(" ")
        if tag in VOID:
            return
        if tag in CLOSES and self.open[-1][0] in CLOSES[tag].split():
            self._close(len(self.open) - 1)
        _, _, hidden, framed, article = self.open[-1]
        values = {name: value or "" for name, value in attrs}
        label, names = _words(values.get("id", "")), _words(values.get("class", ""), values.get("role", ""))
        if not article:
            names |= label
        elif tag in INLINE or tag in HEADINGS:
            names = set()
        elif label <= (COMMENT_NAMES if tag == "section" else FRAME_NAMES) | PART_NAMES:
            names |= label
        hidden = (hidden or tag in HIDDEN or "hidden" in values
                  or "display:none" in values.get("style", "").replace(" ", "").lower())
        if tag not in ("html", "body"):
            if article:  # its own headline, not the page's
                names.discard("header")
            framed = (framed or (tag in FRAME and not (article and tag == "header"))
                      or bool(names & (COMMENT_NAMES if tag in ARTICLE else FRAME_NAMES)))
            article = article or tag in ARTICLE or bool(names & ARTICLE_NAMES)
        self.count += 1
        self.links += tag == "a"
        self.open.append((tag, self.count, hidden, framed, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and tag not in MATH and self.open[at][0] not in INLINE:
                return

    def _break(self) -> None:
        # A formula's hidden annotation may hold any elements, and the sentence goes on after it.
        if not self.open[-1][2]:
            self.current = None

    def _close(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, *_ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self._add(data)

    def _add(self, data: str) -> None:
        if self.current is None:
            if not data.strip():
                return
            outer = list(islice((o for o in reversed(self.open) if o[0] not in INLINE), 2))
            _, _, _, framed, article = self.open[-1]
            self.current = Block(outer[-1][1], framed, article,
                                 outer[0][0] in HEADINGS)
            self.found.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, white space collapsed."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.found:
        block.text = " ".join("".join(block.parts).split())
    return [block for block in parser.found if block.text]


def content_score(block: Block) -> float:
    """How much a block looks like content (above 0) or boilerplate (below 0)."""
    size = len(block.text)
    score = -0.5 + min(size, 200) / 100 - 3 * min(block.linked / size, 1)
    score += 0.5 * (block.text[-1] in ".!?:;\"'”»…") + 0.5 * block.heading
    return score + 8 * block.in_article - 20 * block.framed


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling: which nodes stay on the side of positive scores.

    Labelling a node against its score costs the score's size, and an edge costs its weight if
    its ends get different labels.
    """
    left = list(scores)
    around: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        around[a][b] = around[a].get(b, 0) + weight
        around[b][a] = around[b].get(a, 0) + weight
    while True:
        # Steps to each node from the nearest that still has flow to send.
        steps = {n: 0 for n, score in enumerate(left) if score > TINY}
        sources = list(steps)
        queue = deque(sources)
        while queue:
            node = queue.popleft()
            for other, room in around[node].items():
                if room > TINY and other not in steps:
                    steps[other] = steps[node] + 1
                    queue.append(other)
        if not any(left[node] < -TINY for node in steps):
            return [n in steps for n in range(len(scores))]
        # Fill all shortest ways at once, so that long pages take few rounds.
        ahead = {node: [other for other in around[node] if steps.get(other) == count + 1]
                 for node, count in steps.items()}
        for source in sources:
            path = [source]
            while path:
                node = path[-1]
                if left[node] < -TINY:
                    flow = min([left[source], -left[node],
                                *(around[a][b] for a, b in pairwise(path))])
                    left[source] -= flow
                    left[node] += flow
                    for a, b in pairwise(path):
                        around[a][b] -= flow
                        around[b][a] += flow
                    path = [source] if left[source] > TINY else []
                elif not ahead[node]:
                    path.pop()
                    if path:
                        ahead[path[-1]].pop()
                elif around[node][ahead[node][-1]] > TINY:
                    path.append(ahead[node][-1])
                else:
                    ahead[node].pop()


def main_text(html: str | None) -> str:
    """The page's article as plain text, its blocks separated by an empty line."""
    found = page_blocks(html or "")
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for n, block in enumerate(found):
        if n:
            edges[n - 1, n] = NEIGHBOURS
        if block.parent in latest:
            pair = latest[block.parent], n
            edges[pair] = edges.get(pair, 0) + SIBLINGS
        latest[block.parent] = n
    labels = minimum_cut([content_score(block) for block in found], edges)
    return "\n\n".join(b.text for b, content in zip(found, labels, strict=True) if content)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "html"):
            texts = [main_text(html) for html in block["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block["page_id"], block["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: (page_id, url, text, n_chars), a row per row of ``pages``.

    A page whose ``html`` is null or empty, or holds only boilerplate, has an empty text.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"],
                           T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", "html").mapInArrow(_texts, schema)


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages: (page_id, url, text, n_chars)."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
