"""Main text of web pages: the article without menus, headers, footers, adverts, forms, comments and other surroundings.

A page becomes a flat list of text blocks. A decision tree keeps or drops each
block by the words and the link density of the block and its two neighbours,
by its kind, and by what the elements around it say of their contents. The tree
is grown from LABELLED_PAGES.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches

#: Elements inside a block; all others end it. A line break is white space.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
UNSEEN = frozenset("iframe noembed noframes noscript script select style svg template textarea title".split())

#: Names of elements, classes, ids and roles that hold surroundings, whatever is in them.
EDGE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs button comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer login menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo recommended related search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Names that hold the main text.
BODY_NAMES = frozenset("article content entry main post story".split())
#: First parts of class names that speak of other elements, such as has-sidebar.
ABOUT_OTHERS = frozenset("has is no with without".split())
EDGE, OPEN, BODY = -1, 0, 1
#: Surroundings in which a named main text may still lie, such as a form around the whole page.
FRAME = -2

#: Made-up pages that the tree learns from. Each block: place (EDGE, OPEN, BODY), heading, words, linked words, main text.
LABELLED_PAGES = [
    # Marked up throughout, with short and fully linked paragraphs in the article.
    [
        (EDGE, 0, 1, 1, 0),
        (EDGE, 0, 2, 2, 0),
        (EDGE, 0, 9, 0, 0),
        (BODY, 1, 7, 0, 1),
        (BODY, 0, 64, 2, 1),
        (BODY, 0, 1, 0, 1),
        (BODY, 0, 4, 4, 1),
        (BODY, 0, 31, 0, 1),
        (EDGE, 0, 42, 0, 0),
        (EDGE, 0, 6, 1, 0),
    ],
    # A long notice and an advert before the article, readers' comments after it.
    [
        (EDGE, 0, 55, 3, 0),
        (EDGE, 1, 4, 0, 0),
        (EDGE, 0, 38, 0, 0),
        (BODY, 0, 12, 0, 1),
        (BODY, 0, 90, 0, 1),
        (BODY, 1, 3, 0, 1),
        (BODY, 0, 2, 0, 1),
        (EDGE, 1, 2, 0, 0),
        (EDGE, 0, 70, 0, 0),
        (EDGE, 0, 25, 0, 0),
    ],
    # Only paragraphs and lists, without any name.
    [
        (OPEN, 0, 1, 1, 0),
        (OPEN, 0, 1, 1, 0),
        (OPEN, 0, 2, 2, 0),
        (OPEN, 1, 8, 0, 1),
        (OPEN, 0, 48, 0, 1),
        (OPEN, 0, 75, 4, 1),
        (OPEN, 0, 5, 0, 1),
        (OPEN, 0, 33, 1, 1),
        (OPEN, 1, 4, 0, 1),
        (OPEN, 0, 26, 0, 1),
        (OPEN, 0, 3, 3, 0),
        (OPEN, 0, 5, 4, 0),
        (OPEN, 0, 7, 0, 0),
    ],
    # A teaser list: short texts between links, then the article and link lists under a heading.
    [
        (OPEN, 0, 6, 6, 0),
        (OPEN, 0, 8, 0, 0),
        (OPEN, 0, 5, 5, 0),
        (OPEN, 0, 6, 0, 0),
        (OPEN, 0, 7, 7, 0),
        (OPEN, 1, 6, 0, 1),
        (OPEN, 0, 17, 0, 1),
        (OPEN, 0, 120, 3, 1),
        (OPEN, 0, 14, 0, 1),
        (OPEN, 0, 41, 0, 1),
        (OPEN, 1, 2, 0, 0),
        (OPEN, 0, 9, 9, 0),
        (OPEN, 0, 8, 8, 0),
        (OPEN, 0, 22, 14, 0),
    ],
    # An encyclopedia article without names: long paragraphs with many links.
    [
        (OPEN, 0, 4, 4, 0),
        (OPEN, 0, 12, 7, 0),
        (OPEN, 1, 5, 0, 1),
        (OPEN, 0, 60, 18, 1),
        (OPEN, 0, 44, 9, 1),
        (OPEN, 0, 28, 8, 1),
        (OPEN, 0, 81, 12, 1),
        (OPEN, 0, 19, 10, 0),
        (OPEN, 0, 16, 13, 0),
        (OPEN, 0, 5, 3, 0),
    ],
    # An article of short paragraphs and links to the very end of the page, after a long and little linked notice.
    [
        (EDGE, 0, 80, 1, 0),
        (BODY, 1, 5, 0, 1),
        (BODY, 0, 3, 0, 1),
        (BODY, 0, 6, 6, 1),
        (BODY, 0, 8, 8, 1),
        (BODY, 1, 2, 2, 1),
        (BODY, 0, 9, 5, 1),
        (BODY, 0, 2, 0, 1),
    ],
    # Single texts, and pages of links alone.
    [(BODY, 0, 1, 0, 1)],
    [(BODY, 1, 4, 4, 1), (BODY, 0, 3, 3, 1), (EDGE, 0, 4, 4, 0)],
    [(EDGE, 0, 60, 0, 0), (BODY, 0, 3, 0, 1), (EDGE, 0, 45, 0, 0), (EDGE, 0, 50, 0, 0), (EDGE, 0, 30, 0, 0)],
    [(OPEN, 0, 35, 0, 1)],
    [(OPEN, 0, 13, 0, 1)],
    [(OPEN, 1, 3, 0, 0), (OPEN, 0, 4, 4, 0), (OPEN, 0, 3, 3, 0), (OPEN, 0, 11, 10, 0)],
]


class Block(NamedTuple):
    text: str
    place: int
    heading: bool
    words: int
    linked: int


_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_BARE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _parts(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Text and tags of a page in order: (tag, closing, attributes, text), with an empty tag for text. Takes linear time."""
    at, last_end, tag_like = 0, page.rfind(">"), _TAG
    while (found := page.find("<", at)) >= 0:
        if found > at:
            yield "", False, "", page[at:found]
        following = page[found + 1 : found + 2]
        if not (following.isascii() and following.isalpha() or following in ("/", "!", "?")) or not following:
            yield "", False, "", "<"
            at = found + 1
            continue
        if found > last_end:
            return
        if page.startswith("<!--", found):
            end = page.find("-->", found + 4)
            if end < 0:
                return
            at = end + 3
            continue
        tag = tag_like.match(page, found)
        if tag is None and following not in ("!", "?"):
            # A quote that never ends: from here on tags end at the first bracket.
            tag_like = _BARE_TAG
            tag = tag_like.match(page, found)
        if tag is None:
            at = page.find(">", found) + 1
            continue
        name, at = tag[2].lower(), tag.end()
        if name in UNSEEN and not tag[1]:
            end = re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE).search(page, at)
            if end is None:
                return
            at = end.start()
            continue
        yield name, bool(tag[1]), tag[3], ""
    if at < len(page):
        yield "", False, "", page[at:]


def _place(tag: str, attributes: str, outer: int) -> int:
    names = {tag}
    if attributes and tag not in ("html", "body"):
        for found in _NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").lower().split():
                parts = re.split("[-_]+", name)
                if parts[0] not in ABOUT_OTHERS:
                    names |= {parts[0], parts[-1]}
    if outer == EDGE or names & EDGE_NAMES or (outer == BODY and "form" in names):
        return EDGE
    if names & BODY_NAMES:
        return BODY
    return FRAME if outer != BODY and names & {"header", "form"} else outer


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, white space within them turned into single spaces; empty ones are left out."""
    found: list[Block] = []
    texts: list[str] = []
    linked_texts: list[str] = []
    open_tags: list[tuple[str, int]] = [("", OPEN)]
    counts: Counter[str] = Counter()
    heading = in_link = False

    def finish() -> None:
        if texts:
            words = html.unescape("".join(texts)).split()
            if words:
                linked = len(html.unescape("".join(linked_texts)).split())
                place = EDGE if open_tags[-1][1] == FRAME else open_tags[-1][1]
                found.append(Block(" ".join(words), place, heading, len(words), linked))
            texts.clear()
            linked_texts.clear()

    for tag, closing, attributes, text in _parts(page):
        if not tag:
            texts.append(text)
            if in_link:
                linked_texts.append(text)
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
                linked_texts.append(" ")
            elif tag == "br":
                texts.append(" ")
        else:
            finish()
            heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if closing:
                # An end tag closes what is still open inside its element.
                while counts[tag]:
                    inner = open_tags.pop()[0]
                    counts[inner] -= 1
                    if inner == tag:
                        break
            elif tag not in VOID:
                if tag == "p" and open_tags[-1][0] == "p":
                    open_tags.pop()
                    counts["p"] -= 1
                open_tags.append((tag, _place(tag, attributes, open_tags[-1][1])))
                counts[tag] += 1
    finish()
    return found


def features(rows: np.ndarray) -> np.ndarray:
    """Place, heading, then words and link density of each block, of the one before and of the one after it.

    ``rows`` holds place, heading, words and linked words of a page's blocks.
    """
    own = np.column_stack((rows[:, 2], rows[:, 3] / np.maximum(rows[:, 2], 1)))
    none = np.zeros((1, 2))
    return np.column_stack((rows[:, :2], own, np.vstack((none, own[:-1])), np.vstack((own[1:], none))))


class Split(NamedTuple):
    feature: int
    limit: float
    below: Split | float
    above: Split | float


def grow(table: np.ndarray, labels: np.ndarray, depth: int = 6) -> Split | float:
    """A decision tree whose splits leave the least Gini impurity; a leaf is the share of main text."""
    share = float(labels.mean())
    if not depth or share in (0, 1):
        return share
    best = None
    for feature in range(table.shape[1]):
        values = np.unique(table[:, feature])
        for limit in ((values[1:] + values[:-1]) / 2).tolist():
            below = table[:, feature] < limit
            impurity = sum(labels[s].var() * s.sum() for s in (below, ~below))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, limit, below
    if best is None:
        return share
    _, feature, limit, below = best
    return Split(feature, limit, grow(table[below], labels[below], depth - 1), grow(table[~below], labels[~below], depth - 1))


@cache
def trained_tree() -> Split | float:
    pages = [np.array(page, float) for page in LABELLED_PAGES]
    return grow(np.vstack([features(page[:, :4]) for page in pages]), np.concatenate([page[:, 4] for page in pages]))


def shares(tree: Split | float, table: np.ndarray) -> np.ndarray:
    """The tree's share of main text for every row of features."""
    if not isinstance(tree, Split):
        return np.full(len(table), tree)
    below = table[:, tree.feature] < tree.limit
    found = np.empty(len(table))
    found[below], found[~below] = shares(tree.below, table[below]), shares(tree.above, table[~below])
    return found


def main_text(page: str) -> str:
    """The blocks of main text in page order, one a line."""
    found = blocks(page)
    if not found:
        return ""
    kept = shares(trained_tree(), features(np.array([b[1:] for b in found], float))) >= 0.5
    return "\n".join(block.text for block, stays in zip(found, kept.tolist(), strict=True) if stays)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html; others are ignored).

    A null or empty page, and one without main text, has an empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    found = map_batches(rows, extracted, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
