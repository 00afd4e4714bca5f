"""The main text of web pages, without the menus, notices, adverts and comments around it.

A page is read as a flat list of text blocks. A decision tree judges each by its own words and share of link
words, those of the blocks before and after it, and whether the elements around it belong to an article or name
something beside one. The tree is grown from ``labelled_blocks`` on every call, which takes a moment.

In a block, character references are decoded and white space becomes one space. Scripts, styles, form controls
and other text that a page doesn't show as text are never part of a block.

Cases: a null or empty page, or one without main text, gives an empty text. Markup may be cut off, badly nested
or very long. Null ids and repeated rows are treated like any other. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.labelled_blocks import BLOCKS
from dropwatch.llm.tokens import Rows, rows

#: Comments, elements whose content isn't text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object|canvas|audio|video)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9-]*)((?>(?:[^>"']|"[^"]*"|'[^']*')*))>"""
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that run on within a block. All others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold others for a while; ``li``, ``p`` and the like often lack their end tags.
CONTAINERS = frozenset("article aside blockquote center details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
UNSEEN = re.compile(r"\bhidden\b(?!-)|display\s*:\s*none", re.IGNORECASE)
#: Elements, and words in names of elements, that belong to an article.
MAIN_TAGS = frozenset(("article", "main"))
MAIN_WORDS = frozenset("article content entry main post story".split())
#: Elements, and words in names of elements, that stand beside an article.
BESIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related search share "
    "sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)
#: Words for what readers wrote; articles inside are theirs.
READER_WORDS = frozenset("comment comments disqus replies reply respond".split())

ARTICLE, BESIDE, READERS = 1, -1, -2


class Block(NamedTuple):
    text: str
    words: int
    links: int
    place: int


def place(outer: int, tag: str, names: str) -> int:
    """Whether an element belongs to an article, given the place of the element around it."""
    found = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())) if names else set()
    if outer == READERS or found & READER_WORDS:
        return READERS
    if tag in MAIN_TAGS:
        return ARTICLE
    if tag in BESIDE_TAGS or found & BESIDE_WORDS or (tag == "header" and outer != ARTICLE):
        return BESIDE
    return ARTICLE if found & MAIN_WORDS and outer != BESIDE else outer


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order."""
    found: list[Block] = []
    text: list[str] = []
    links: list[str] = []
    around = [("", 0)]  # open containers, each with its place
    linked, own, at = False, 0, 0

    def close() -> None:
        if text:
            shown = unescape("".join(text)).split()
            if shown:
                found.append(Block(" ".join(shown), len(shown), len(unescape(" ".join(links)).split()), own or around[-1][1]))
            text.clear()
            links.clear()

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            text.append(html[at : mark.start()])
            if linked:
                links.append(text[-1])
        at = mark.end()
        end, tag = mark[2], (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not end
        elif tag == "br":
            text.append(" ")
        if tag in INLINE:
            continue
        close()
        linked = False
        names = " ".join(map("".join, NAMES.findall(mark[4]))) if "=" in mark[4] and tag not in ("html", "body") else ""
        outer = around[-1][1]
        own = 0
        if tag in CONTAINERS:
            if not end:
                around.append((tag, BESIDE if UNSEEN.search(mark[4]) else place(outer, tag, names)))
            elif any(name == tag for name, _ in around):
                while around.pop()[0] != tag:
                    pass
        elif not end and mark[4]:
            own = BESIDE if UNSEEN.search(mark[4]) else place(outer, tag, names)
    if at < len(html):
        text.append(html[at:])
    close()
    return found


def features(found: list[Block]) -> np.ndarray:
    """A row for each block: place, then words and share of link words of itself and of its neighbours."""
    own = np.array([(b.words, min(1.0, b.links / b.words)) for b in found]).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([[max(b.place, BESIDE) for b in found], own, around[:-2], around[2:]])


def labelled() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled blocks."""
    rows_, labels = [], []
    for page in BLOCKS.strip().split("\n\n"):
        found = []
        for line in page.split("\n"):
            label, words, links, *path = line.split()
            where = 0
            for element in path:
                tag, _, names = element.partition(".")
                where = place(where, tag, names)
            found.append(Block("", int(words), int(links), where))
            labels.append(label == "+")
        rows_.append(features(found))
    return np.concatenate(rows_), np.array(labels)


class Tree:
    """A decision tree: each node splits where the two sides are purest; a leaf says what most of its rows are."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 6, smallest: int = 2) -> None:
        self.label, self.column = bool(2 * y.sum() > len(y)), -1
        best = 2 * y.mean() * (1 - y.mean()) * len(y) - 1e-9
        for column in range(x.shape[1] if depth else 0):
            values = np.unique(x[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                left = x[:, column] <= cut
                sides = y[left], y[~left]
                impure = sum(2 * s.mean() * (1 - s.mean()) * len(s) for s in sides)
                if min(map(len, sides)) >= smallest and impure < best:
                    best, self.column, self.cut = impure, column, cut
        if self.column >= 0:
            left = x[:, self.column] <= self.cut
            self.sides = [Tree(x[s], y[s], depth - 1, smallest) for s in (left, ~left)]

    def judge(self, x: np.ndarray) -> np.ndarray:
        """For each row, whether it is main text."""
        if self.column < 0:
            return np.full(len(x), self.label)
        left = x[:, self.column] <= self.cut
        return np.where(left, self.sides[0].judge(x), self.sides[1].judge(x))


def main_text(html: str | None, tree: Tree) -> str:
    """The main text of one page, a line for each block."""
    found = blocks(html or "")
    return "\n".join(b.text for b, kept in zip(found, tree.judge(features(found))) if kept) if found else ""


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text`` per page."""
    tree = Tree(*labelled())
    plain = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = Rows(pa.schema([batch.schema.field("id"), ("url", pa.string()), ("text", pa.string())]), 500)
            for page_id, url, html in rows([batch], "id", "url", "html"):
                yield from out.add(page_id, url, main_text(html, tree))
            yield from out.rest()

    return plain.mapInArrow(read, f"id {plain.schema['id'].dataType.simpleString()}, url string, text string")
