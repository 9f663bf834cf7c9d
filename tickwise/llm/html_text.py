"""Main text of web pages: flat text blocks, classified by their own and their neighbours' shape.

A page is read as a flat sequence of text blocks; scripts, styles, forms, comments and parts that name
themselves as menus, adverts, side bars, notices or reader comments never become blocks. Names that only mention
such a part do not count, nor do those of elements that are or hold an article.

Each block is described by its number of words and its link density, by those of the blocks before and after it,
and by the nearest blocks of text. A decision tree, grown from the small labelled table below, tells text from
boilerplate, inside and outside of article tags alike: a linked headline or a list of sources within the text stays.

Null and empty pages give empty text, as do pages without a text block. Markup may be cut off anywhere, and end
tags may be missing. Repeated rows give equal texts; an empty table gives an empty one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import text_of

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
COMMENTS = r"comments?|respond|responses?|replies|disqus"
#: What parts other than the article are called.
PART = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor|sponsors|sponsored|promos?|promotions?|banner|nav|navbar|navigation|menus?|menubar|breadcrumbs?|header|masthead|footer|side-?bar|aside|widgets?|related"
    r"|recommended|recommendations?|share|sharing|social|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|subscription|sign-?up|login|search|complementary|contentinfo|" + COMMENTS + ")"
)
#: A whole name made of such words. Names that only mention a part, like has-sidebar or comments-open, do not fit.
OTHER_PART = re.compile(rf"(?:site[\s_-]+)?{PART}(?:[\s_-]+(?:{PART}|list|links?|buttons?|bar|box|slot|\d+))*", re.I)
COMMENT_PART = re.compile(rf"(?:{COMMENTS})(?![^\W_])", re.I)
OTHER_TAGS = frozenset("head nav header footer aside form button dialog menu label fieldset".split())
#: Of these, the ones that never hold the page's article. Others are kept if an article is inside.
SIDE_TAGS = frozenset("nav footer aside button dialog menu label".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that hold nothing.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What a new element ends, as end tags can be left out, and what it looks no further than.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
}
TARGET = re.compile(r"(?<![\w-])href\s*=", re.I)

#: Labelled pages, one a line: the words of each block, with * if all are linked or their linked share, and + for text.
LABELLED = """
2* 3* 2* +8 +60 +45 +70 2* 3*
1* 1* 1* 1* +12 +80 +5 +40 1 2*
2* 4* 3* +7* +50 +60 4* 5* 6*
3 2* 2* +6* +3 +90 +30:0.3 1* 2*
+5 +40 +4* +3* +5* +4* +35 2* 1*
1* 2* +6 +25 +3* +6* +7* +3* +60 +20 9* 12* 8*
+4* +20 +70 +55:0.1 9* 12* 8* 2
+1 +45 +2 +60 5* 4*
1* 2* 1* 2* +10 +20 +15 +30 4:0.8 2*
+6 +8 +7 +5 +9
+9 +14 +4 +11:0.4
2* +3 +60 +5 1* 1* 1* +40 2* 1*
+12* +35 +28 +44:0.2 3* 3* 3*
2* 2* 1 1* +5 +9 1* 2* 1 3*
+2 +90 +6:0.5 +70 12:0.9 18:0.8 15:0.9
10* 9* 11* +7 +120 +4:0.4 +80 8* 9*
1* 1* 2* 1* 3* 2*
5* 7* 6* 4*
3* 1* 2 1*
+1 +50
+3
+1 +9
+5 +14 +1 +10
+60 +1 +70 +2 +8 +1
+3 +20 +14 +1 +7 2* 1*
1* 1* +6* +12 +11
1* 1* +5* +10 +10
2* 1* +8* +9 +30
1* 2* 3* +9 +8 +10
4* 5* +10 +9
+10 +9 +5* +5* +10 +9 1* 1*
+12 +9 +6* +4* +7* +9 +8
5* 6* 4* +30 +12
+10 +9 4* 5*
1* 3* 2* 3* +5 +30 +80 2* 11* 7* 3*
2* 2* 3* +8 +90 +20 5* 12* 2* 9*
1* 2* +9* +30 +18 +2 +25 4* 3* 2*
+5 +12 +11 +5* +6* +12 +10 1* 1*
+80 +3 +4 +2 +3 +40 2* 3* 2
"""


def part_names(attributes: str) -> list[str]:
    """The names in a tag's attributes that say it is a part other than the article."""
    found = ((kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(attributes))
    names = (name for kind, value in found for name in ([value.strip()] if kind == "aria-label" else value.split()))
    return [name for name in names if OTHER_PART.fullmatch(name)]


class Part:
    """An element and what it holds, up to the next part inside it."""

    __slots__ = ("around", "left_out", "sure")

    def __init__(self, around: Part | None = None, sure: bool = False) -> None:
        self.around, self.left_out, self.sure = around, around is not None, sure or around is not None and around.sure

    def keep(self) -> None:
        """Keep this part and all around it, unless one of them surely holds no article."""
        part = self
        while part.left_out and not part.sure:
            part.left_out = False
            part = part.around


def _end_before(tag: str, open_tags: list[tuple]) -> None:
    """Close what ends where an element of this tag starts: paragraphs at any block, items at the next one."""
    at = len(open_tags) - 1
    if tag not in INLINE:
        while open_tags[at][0] in INLINE:
            at -= 1
        if open_tags[at][0] == "p":
            del open_tags[at:]
    ended, limits = ENDS.get(tag, ((), ()))
    for at in range(len(open_tags) - 1, 0, -1) if ended else ():
        if open_tags[at][0] in limits:
            break
        if open_tags[at][0] in ended:
            del open_tags[at:]
            break


def blocks(page: str) -> list[tuple[str, int, int]]:
    """Text, words and linked words of every block outside of other parts, in page order."""
    found: list[list[tuple[Part, str, int, int]]] = []
    line: list[tuple[Part, str, int, int]] = []
    outside = ("", Part(), False, False)
    open_tags = [outside]  # tag, part of the page, inside an article, inside a link
    _, part, article, in_link = outside
    told = False

    def add(raw: str) -> None:
        if raw:
            plain = html.unescape(raw) if "&" in raw else raw
            n = len(plain.split())
            line.append((part, plain, n, n * in_link))

    def end_block() -> None:
        nonlocal line, told
        if line:
            told = told or article and any(n and not around.left_out for around, _, n, _ in line)
            found.append(line)
            line = []

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            end_block()
        if tag in EMPTY or tag in ("html", "body"):
            continue
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        else:
            _end_before(tag, open_tags)
            _, part, article, in_link = open_tags[-1]
            if tag in ARTICLE_TAGS:
                part.keep()
            elif tag in OTHER_TAGS and not (tag == "header" and article):
                part = Part(part, tag in SIDE_TAGS)
            elif names := part_names(m[4]):
                # Below an article, articles among the comments are comments.
                part = Part(part, told and any(map(COMMENT_PART.match, names)))
            open_tags.append((tag, part, article or tag in ARTICLE_TAGS, TARGET.search(m[4]) is not None if tag == "a" else in_link))
        _, part, article, in_link = open_tags[-1]
    add(page[at:])
    end_block()
    read = []
    for pieces in found:
        pieces = [piece[1:] for piece in pieces if not piece[0].left_out]
        if joined := " ".join("".join(text for text, _, _ in pieces).split()):
            read.append((joined, sum(n for _, n, _ in pieces), sum(n for _, _, n in pieces)))
    return read


def shapes(found: list[tuple[int, float]]) -> np.ndarray:
    """Words and link density of each block, of the one before and of the one after, and the words of the
    nearest blocks on both sides that are not mostly links."""
    own = np.array([(0, 0), *((words, linked / max(words, 1)) for words, linked in found), (0, 0)], float)
    text = np.where(own[:, 1] < 0.5, own[:, 0], 0)
    nearest = np.arange(len(own))
    before = np.maximum.accumulate(np.where(text > 0, nearest, 0))
    after = np.minimum.accumulate(np.where(text > 0, nearest, len(own) - 1)[::-1])[::-1]
    return np.hstack([own[1:-1], own[:-2], own[2:], text[before[:-2], None], text[after[2:], None]])


def grow(x: np.ndarray, y: np.ndarray, least: int = 1) -> tuple | float:
    """A decision tree: (feature, limit, tree up to the limit, tree above), or the share of text."""
    if len(y) < 2 * least or y.min() == y.max():
        return float(y.mean())
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = [(impurity(y[x[:, f] <= v]) + impurity(y[x[:, f] > v]), f, v) for f in range(x.shape[1]) for v in np.unique(x[:, f])[:-1]]
    if not splits:
        return float(y.mean())
    _, f, v = min(splits)
    above = np.unique(x[:, f])
    limit = (v + above[above > v][0]) / 2
    low = x[:, f] <= v
    return f, limit, grow(x[low], y[low], least), grow(x[~low], y[~low], least)


@lru_cache(maxsize=1)
def _tree() -> tuple:
    described, labels = [], []
    for page in LABELLED.split("\n"):
        blocks = [re.fullmatch(r"(\+?)(\d+)(\*?):?(.*)", block).groups() for block in page.split()]
        if blocks:
            described.append(shapes([(int(n), int(n) * (1 if full else float(share or 0))) for _, n, full, share in blocks]))
            labels += [mark == "+" for mark, *_ in blocks]
    return grow(np.vstack(described), np.array(labels, float))


def is_text(shape: np.ndarray) -> bool:
    node = _tree()
    while isinstance(node, tuple):
        feature, limit, low, high = node
        node = low if shape[feature] <= limit else high
    return node >= 0.5


def main_text(page: str) -> str:
    """The text blocks of a page that belong to its article, joined by spaces."""
    found = blocks(page)
    return " ".join(block[0] for block, shape in zip(found, shapes([block[1:] for block in found])) if is_text(shape))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = pa.array([main_text(page) for page in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Id, url and main text of every page."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), text_of(page).alias("html"))
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(_read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
