"""The main text of web pages, without menus, adverts, footers and comments.

A page is read as a flat row of text blocks. Each block is described by its
number of words and share of linked words, by the same figures of the blocks
before and after it, and by the kind of page region it stands in. A decision
tree, trained on a small table of labelled blocks, keeps or drops it.

Defined cases: an empty table gives no rows, and rows that share an id or have
none are read each by itself; a NULL or empty page, and one without text, gives an empty text;
unclosed and misnested tags, hidden ones too, end with the element around them,
and a head also at the first tag or text that cannot stand in it; a page of any
length is read whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that end the text block before them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: Tags whose content is never shown as text.
HIDDEN_TAGS = frozenset("button head iframe noscript object script select style svg template textarea title".split())
TRACKED_TAGS = BLOCK_TAGS | HIDDEN_TAGS
#: Tags that can stand in a page's head; any other one ends it.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript object script style template title".split())
#: Tags without content, which are never open.
EMPTY_TAGS = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Hidden controls and drawings, and the parts of a page that cannot stand in them and so end them.
SMALL_TAGS = ("button", "select", "svg")
PART_TAGS = frozenset("article aside body footer header main nav section".split())
#: Tags and words in class, id and role that mark the regions around the main text.
SIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn such a mark around or only describe a layout: "no-sidebar", "with-menu".
NOT_MARKS = frozenset("has hide no show with without".split())
#: Tags and words of regions whose own articles are teasers or comments; in other regions an article is the main text.
CLOSED_TAGS = frozenset("aside footer form nav".split())
CLOSED_WORDS = frozenset("ad ads advert advertisement advertising comment comments disqus promo promoted related replies respond sidebar sponsored widget".split())
MAIN_TAGS = frozenset(("article", "main"))

#: Labelled pages, made up for training: "+12" stands for a block of 12 words that belongs to the main text, "-3" for one
#: of 3 words that does not.
LABELLED_PAGES = """
<nav><ul><li><a>-1</a><li><a>-2</a><li><a>-1</a></ul></nav><div class=ad>-9</div><article><h1>+9</h1><p>+80<p>+3<p>+45</article><footer>-12</footer>
<header><a>-2</a><p>-8</p></header><main><h1>+6</h1><p>+55</p><p>+1</p><p>+2 <a>+9</a></p></main><aside><p>-30</p><a>-6</a></aside><footer>-40</footer>
<article><header><h1>+5</h1><p>+3</p></header><p>+120</p><div class=comments><p>-35</p><p>-4</p><p>-60</p></div></article><div class=cookie-notice>-25</div>
<div><a>-1</a> <a>-1</a> <a>-1</a></div><div><h1>+7</h1><p>+60</p><p>+35</p><p>+12</p><p>+48</p></div><div><a>-5</a></div><div><a>-7</a></div><div>-4</div>
<ul><li><a>-2</a><li><a>-1</a><li><a>-3</a></ul><p>+40</p><p>+25 <a>+3</a></p><p>+70</p><ul><li><a>-6</a><li><a>-8</a><li><a>-5</a></ul><p>-5</p>
<form><p>-14</p></form><article><p>+1</p></article><aside>-50</aside><article><p>+18</p><ul><li>+4<li>+2<li>+6</ul><p><a>+5</a></p></article>
<p>+30</p>
<h1>+6</h1><p>+70</p>
<div><p>+60<p>+25<p>+35</div>
<p>+9<p>+50<p>+20
<div class=sidebar><h2>-3</h2><p>-28</p></div><div><p>+33</p><h2>+3</h2><p>+90</p></div><div class=footer>-16</div><table><tr><td><a>-2</a><td><a>-2</a></table>
"""


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, region) of each block; region: 1 main, -1 or -2 (closed) beside it, 0 unknown."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        #: Each open tag with the region and the hiding around it.
        self.open: list[tuple[str, int, bool]] = []
        #: Where each tag is open, and where those blocks are that tags within a line do not end.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.walls: list[int] = []
        self.region = self.links = self.linked = 0
        self.hidden = False
        self.parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.close_tag("p")
        elif tag == "br":
            self.parts.append(" ")
        if self.hidden:
            if tag == "body" or (self.open[-1][0] == "head" and tag not in HEAD_TAGS):
                self.close_tag("head")
            if tag in PART_TAGS:
                for small in SMALL_TAGS:
                    self.close_tag(small)
        if tag in EMPTY_TAGS:
            return
        self.places[tag].append(len(self.open))
        if tag in BLOCK_TAGS and tag != "p":
            self.walls.append(len(self.open))
        self.open.append((tag, self.region, self.hidden))
        if tag in HIDDEN_TAGS:
            self.hidden = True
        elif tag == "a":
            self.links = int(not self.hidden)
        elif tag in BLOCK_TAGS and tag != "p":
            self.region = self._region(tag, attrs)

    def close_tag(self, tag: str) -> None:
        """End the innermost open ``tag`` with all that is open in it; paragraphs and tags within a line end no block around them."""
        places = self.places[tag]
        small = tag == "p" or tag not in TRACKED_TAGS
        if not places or (small and self.walls and self.walls[-1] > places[-1]):
            return
        start = places[-1]
        _, self.region, self.hidden = self.open[start]
        for name, *_ in self.open[start:]:
            self.places[name].pop()
        del self.open[start:]
        while self.walls and self.walls[-1] >= start:
            self.walls.pop()

    def _region(self, tag: str, attrs: list) -> int:
        marks = [mark for k, v in attrs if k in ("class", "id", "role") for mark in (v or "").lower().split()]
        if tag in MAIN_TAGS or "main" in marks:
            return self.region if self.region == -2 else 1
        if self.region < 0 or tag == "body":
            return self.region
        # A mark counts whole or by its last word: "site-footer", but neither "header-fixed" nor "no-sidebar".
        parts = [re.split(r"[-_]+", mark) for mark in marks]
        named = {own[-1] for own in parts if own[0] not in NOT_MARKS}
        if tag in CLOSED_TAGS or named & CLOSED_WORDS:
            return -2
        beside = tag in SIDE_TAGS or named & SIDE_WORDS
        if beside and not (self.region > 0 and tag == "header"):  # an article's own header holds its title
            return -1
        return self.region

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a":
            self.links = 0
        self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden and self.open[-1][0] == "head" and data.strip():
            self.close_tag("head")
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), self.region))
        self.parts, self.linked, self.links = [], 0, 0


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page: text, words, linked words and region."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """A row for each block: region, then words and share of linked words of it, the one before and the one after."""
    words = np.array([0, *(b[1] for b in blocks), 0], float)
    links = np.array([0, *(b[2] for b in blocks), 0], float) / np.maximum(words, 1)
    own = [max(b[3], -1) for b in blocks]
    return np.column_stack((own, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A classification tree: (feature, limit, tree up to the limit, tree beyond it), or the answer at a leaf."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            side = x[:, feature] <= limit
            impurity = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (side, ~side))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, limit
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, limit = best
    side = x[:, feature] <= limit
    return feature, limit, grow_tree(x[side], y[side], depth - 1), grow_tree(x[~side], y[~side], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | bool:
    """The tree grown from the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES.strip().splitlines():
        blocks = text_blocks(re.sub(r"([+-])(\d+)", lambda m: " ".join([f"w{m[1]}"] * int(m[2])), page))
        rows.append(block_features(blocks))
        labels += [text.startswith("w+") for text, *_ in blocks]
    return grow_tree(np.vstack(rows), np.array(labels))


def _keeps(tree: tuple | bool, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str | None) -> str:
    """The main blocks of a page in page order, with an empty line between them."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    tree = trained_tree()
    return "\n\n".join(block[0] for block, row in zip(blocks, block_features(blocks).tolist()) if _keeps(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url and text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([main_text(html) for html in part.column(2).to_pylist()], pa.string())
                yield pa.record_batch([*part.columns[:2], texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
