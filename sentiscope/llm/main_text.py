"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes one line. Menus, forms, adverts, reader
comments and the like are left out. The text lengths of neighbouring lines, less the text of links, are
summed in a sliding window. The text begins where the sums surge above a threshold, and ends where
they dive below it. Elements give hints: a line in an article element counts as longer than it is, lines
outside of it count as shorter, and short lines in the same container as the text around them stay.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sentiscope.functions.html import markup
from sentiscope.llm.shingles import slices
from sentiscope.llm.stages import schema_with

WINDOW = 3
#: Characters in a window from which it is dense, and the part of the page's densest window that
#: is enough on pages with little text.
DENSE, DENSE_PART = 80, 0.2

#: Part of its length that a line outside the page's article elements counts with.
OUTSIDE = 0.25
#: Elements may be nested so deep, as in browsers; what is opened further inside is not told apart.
DEEPEST = 512

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_APART = frozenset("aside button dialog footer form head iframe menu nav noscript select svg template textarea title".split())
#: Elements that set parts of a page apart; paragraphs, lists and tables stand inside them.
_BOXES = frozenset("article body center div main section".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SENTENCE_END = re.compile(r"""[.!?:;\u2026\u3002\uff01\uff1f]["'\u201c\u201d\u2019\u00bb)\]]*$""")
_COPYRIGHT = re.compile(r"\W*(?:\u00a9|\(c\) ?\d|copyright\b|all rights reserved)", re.IGNORECASE)
#: Words in class, id or role attributes of elements that are not part of an article.
_APART_WORDS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|)(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary"""
    r"""|contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sidebar|social"""
    r"""|sponsored|subscribe|toolbar|widget)(?![a-z])""",
    re.IGNORECASE,
)


class _Line(NamedTuple):
    """Text of one block, and how many of its characters are links. ``article`` and ``box`` are the
    numbers of the innermost such elements around it, 0 if there is none; ``named`` has those of
    all elements around it whose attributes have words of ``_APART_WORDS``."""

    text: str
    links: int
    article: int
    box: int
    heading: bool
    named: tuple[int, ...]


class _Open(NamedTuple):
    """An open element with what holds for the text in it."""

    name: str
    apart: bool = False
    link: bool = False
    article: int = 0
    box: int = 0
    heading: bool = False
    named: tuple[int, ...] = ()


def _lines(html: str) -> tuple[list[_Line], set[int]]:
    """The page's blocks in order, and the numbers of named elements that hold an article."""
    lines: list[_Line] = []
    holders: set[int] = set()
    parts: list[str] = []
    opened: list[_Open] = []
    names: Counter[str] = Counter()
    now = page = _Open("")
    links = 0

    def end_line() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text and not now.apart:
            lines.append(_Line(text, min(links, len(text)), now.article, now.box, now.heading, now.named))
        parts.clear()
        links = 0

    def close(first: int) -> None:
        names.subtract(x.name for x in opened[first:])
        del opened[first:]

    for number, (kind, name, attributes) in enumerate(markup(html), 1):
        if kind == "text":
            parts.append(name)
            if now.link:
                links += len(" ".join(name.split()))
            continue
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            end_line()
            if kind == "start" and opened and opened[-1].name == "p":
                close(len(opened) - 1)
                now = opened[-1] if opened else page
        if kind == "end":
            for k in range(len(opened) - 1, -1, -1) if names[name] else ():
                if opened[k].name == name:
                    if parts and any(x.apart or x.named for x in opened[k:]):
                        end_line()
                    close(k)
                    break
                if name not in _BLOCKS and opened[k].name in _BLOCKS:
                    break
        elif name not in _VOID and not attributes.endswith("/") and len(opened) < DEEPEST:
            article = name in ("article", "main")
            apart = name in _APART or name == "header" and not now.article
            named = bool(attributes and _APART_WORDS.search(attributes))
            if article and not named:
                holders.update(now.named)
            named = named and name not in ("html", "body", "article", "main")
            if (apart or named) and parts:
                end_line()
            names[name] += 1
            opened.append(
                _Open(
                    name,
                    now.apart or apart,
                    now.link or name == "a",
                    number if article else now.article,
                    0 if name == "body" else number if name in _BOXES else now.box,
                    now.heading or name in _HEADINGS,
                    (*now.named, number) if named else now.named,
                )
            )
        now = opened[-1] if opened else page
    end_line()
    return lines, holders


def _weights(lines: list[_Line]) -> np.ndarray:
    """Length of each line without its links. Where the page marks articles, their lines count as dense
    by themselves, and the others with a part of their length only."""
    own = np.array([len(x.text) - x.links for x in lines], float)
    inside = np.array([x.article > 0 for x in lines])
    return np.where(inside, own + DENSE, own * OUTSIDE) if inside.any() else own


def _dense_lines(lines: list[_Line]) -> list[_Line]:
    """The lines between surge and dive points of the window sums.

    Windows end where an article element does, so that its text doesn't make its neighbours dense.
    """
    own = _weights(lines)
    cuts = [0, *(i for i in range(1, len(lines)) if (lines[i].article > 0) != (lines[i - 1].article > 0)), len(lines)]
    parts = [np.convolve(own[i:j], np.ones(WINDOW))[WINDOW // 2 :][: j - i] for i, j in zip(cuts, cuts[1:])]
    least = min(DENSE, DENSE_PART * max(x.max() for x in parts))
    if not least:
        return []
    return [x for i, j, sums in zip(cuts, cuts[1:], parts) for x in _stretches(lines[i:j], own[i:j], sums, least)]


def _stretches(lines: list[_Line], own: np.ndarray, sums: np.ndarray, least: float) -> list[_Line]:
    """The lines of dense stretches, without what is there only for the text next to it."""

    def stray(i: int, inner: int) -> bool:
        """Whether a line at the end of a stretch is only there for the long line next to it."""
        line = lines[i]
        if line.article:
            return False
        if _COPYRIGHT.match(line.text):
            return True
        if line.heading:
            return i > inner
        if line.box != lines[inner].box:
            return own[i] < least / 2
        return own[i] < least / WINDOW and not _SENTENCE_END.search(line.text)

    edges = np.flatnonzero(np.diff(np.concatenate([[False], sums >= least, [False]]).astype(int))).tolist()
    stretches: list[tuple[int, int]] = []
    for start, end in zip(edges[::2], edges[1::2]):
        start += stray(start, min(start + 1, end - 1))
        end -= end > start and stray(end - 1, max(end - 2, start))
        if start >= end:
            continue
        # A heading may be followed by short lines, such as a date.
        above = [i for i in range(max(0, start - WINDOW), start) if lines[i].heading and lines[i].box == lines[start].box]
        start = above[0] if above else start
        # Short lines between two stretches, such as a list, belong to the text around them.
        if stretches and len({x.box for x in lines[stretches[-1][1] - 1 : start + 1]}) == 1:
            start = stretches.pop()[0]
        stretches.append((start, end))
    kept = {i for start, end in stretches for i in range(start, end)}
    # A container with text, but without links of its own and copyright lines, is text as a whole.
    mixed = {x.box for x in lines if 2 * x.links > len(x.text) or _COPYRIGHT.match(x.text)}
    whole = {lines[i].box for i in kept} - mixed - {0}
    return [x for i, x in enumerate(lines) if i in kept or x.box in whole]


def _without_named(lines: list[_Line], holders: set[int]) -> list[_Line]:
    """The lines outside the elements that their attributes call menus, adverts or the like.

    An element that holds an article or most of the page's text is none of these, whatever it is
    called: ``no-sidebar`` may stand on the element around the whole page.
    """
    sizes: Counter[int] = Counter()
    for x in lines:
        for number in x.named:
            sizes[number] += len(x.text)
    half = sum(len(x.text) for x in lines) / 2
    out = {number for number, size in sizes.items() if size <= half and number not in holders}
    return [x for x in lines if out.isdisjoint(x.named)]


def main_text(html: str) -> str:
    """The main text of one page: its blocks joined by newlines; empty if there is none."""
    lines = _without_named(*_lines(html))
    return "\n".join(x.text for x in _dense_lines(lines)) if lines else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) from the column ``html``.

    Character references are decoded and white space inside a block is one space. Null or empty
    html, and pages without article, give an empty text. Existing columns with the new names
    are replaced; all others stay.
    """
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    read = list(dict.fromkeys([*others, "html"]))

    def run(batches):
        for batch in batches:
            for start, html in slices(batch.column("html")):
                rows = batch.slice(start, len(html))
                text = pa.array([main_text(h or "") for h in html.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), text, pc.utf8_length(text).cast(pa.int64())], [*others, "text", "n_chars"])

    return pages.select(*read).mapInArrow(run, schema_with(pages, others, "text string, n_chars long"))
