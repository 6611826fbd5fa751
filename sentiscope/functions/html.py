"""HTML parsing as UDFs.

Spark has no tolerant HTML parser (``xpath`` needs well-formed XML, and stored pages have
unclosed tags, ``</p>`` inside scripts and no ``</html>``), so each page is passed over once by a
few regular expressions on the executors. The parser is a small per-row helper; everything around it -- choosing the latest response, validating and comparing
links, joining, grouping -- stays in Spark expressions.

Parsing follows what a browser-tolerant parser shows a user:

* tag and attribute names ignore case; the first of a repeated attribute wins;
* comments hold no elements, and script or style text holds no elements or text;
* title and textarea hold plain text: tags inside them are characters, not elements;
* entities are decoded in text and in attribute values;
* a tag inside a word does not split it, while an element right after another starts anew;
* title and article text have runs of white space collapsed to one space and are trimmed.
"""

from __future__ import annotations

import re
import sys
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below run on executors, which need not have this package installed:
# pickle this module's functions by value so each task carries the code it runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("meta", T.StringType()),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
    ]
)

# Elements whose content is plain text up to their end tag; that of the others isn't shown.
_PLAIN_TEXT = ("title", "textarea")
_HIDDEN = ("script", "style")
_END_OF = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in _PLAIN_TEXT + _HIDDEN}

# A tag from '<' to '>'. Only a quoted value may hold a '>'; without its closing quote it reaches to the
# end of the page. No part gives back what it took, so a tag is passed over once.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(>?)"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=>][^\s/=>]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
_EMPTY_COMMENT = re.compile("-?>")
_COMMENT_END = re.compile(r"--!?>")

_RUNS = re.compile(r"[ \t\n\f\r]+")


def collapse(text: str) -> str:
    """Collapse runs of white space to one space and trim the ends."""
    return _RUNS.sub(" ", text).strip(" ")


def _attribute(attributes: str, name: str) -> str | None:
    """Value of the first attribute called ``name``: '' if it has none, null if there is no such one."""
    for found in _ATTRIBUTE.finditer(attributes):
        if found[1].lower() == name:
            value = found[2] or ""
            return unescape(value[1:-1] if value[:1] in ('"', "'") else value)
    return None


def markup(html: str):
    """The page as a run of (kind, name or text, attributes): 'start' and 'end' of elements, and 'text'.

    Passes over the page once, whatever is unclosed: as in a browser, an unclosed tag or comment
    takes in the rest of the page.
    """
    size, at, shown = len(html), 0, 0
    while (at := html.find("<", at)) >= 0:
        after = html[at + 1 : at + 2]
        tag = None
        if after.isascii() and after.isalpha() or after == "/" and html[at + 2 : at + 3].isascii() and html[at + 2 : at + 3].isalpha():
            tag = _TAG.match(html, at)
            end = tag.end() if tag[4] else size
        elif html.startswith("<!--", at):
            found = _EMPTY_COMMENT.match(html, at + 4) or _COMMENT_END.search(html, at + 4)
            end = found.end() if found else size
        elif after and after in "!?/":
            end = html.find(">", at) + 1 or size
        else:
            at += 1
            continue
        if at > shown:
            yield "text", unescape(html[shown:at]), ""
        at = shown = end
        if tag is None or not tag[4]:
            continue
        name = tag[2].lower()
        if tag[1]:
            yield "end", name, ""
            continue
        yield "start", name, tag[3]
        if name in _END_OF:
            found = _END_OF[name].search(html, at)
            end = found.start() if found else size
            if name in _PLAIN_TEXT and end > at:
                yield "text", unescape(html[at:end]), ""
            at = shown = end
    if shown < size:
        yield "text", unescape(html[shown:]), ""


def parse_page(html: str | None):
    """(title, meta, hrefs) of one page; title is None when the page has no <title>."""
    title, description, hrefs = None, None, []
    in_title = False
    for kind, value, attributes in markup(html or ""):
        if in_title and kind == "text":
            title = collapse(value)
        in_title = False
        if kind != "start":
            continue
        if value == "a":
            hrefs.append(_attribute(attributes, "href") or "")
        elif value == "title" and title is None:
            title, in_title = "", True
        elif value == "meta" and description is None and _attribute(attributes, "name") == "description":
            description = _attribute(attributes, "content") or ""
    return title, description or "", hrefs


def page_articles(html: str | None) -> list[str]:
    """Text of every <article> element in document order.

    Two elements are separated by a space if nothing stands between the end of one and the start of
    the next, and so are lines.
    """
    parts, spans, is_open = [], [], []
    after_end = False
    for kind, value, _ in markup(html or ""):
        if kind == "text":
            parts.append(value)
        elif kind == "start":
            if after_end or value == "br":
                parts.append(" ")
            if value == "article":
                is_open.append(len(spans))
                spans.append([len(parts), None])
        elif value == "article" and is_open:
            spans[is_open.pop()][1] = len(parts)
        after_end = kind == "end"
    return [collapse("".join(parts[start:end])) for start, end in spans]


# Plain UDFs hand a worker some hundred pages at a time. An Arrow batch holds thousands, whatever their
# length, so that a worker's memory would grow with the pages in its partition.
#
# Declared non-deterministic only so that the optimizer never copies a parse into a pushed
# down filter (for example the ``size(hrefs) > 0`` it infers from an explode): each page is
# parsed exactly once per plan. Parsing itself is deterministic, so recomputing a lost
# partition gives the same rows.
_parse_udf = F.udf(lambda html: None if html is None else parse_page(html), PAGE_SCHEMA, useArrow=False).asNondeterministic()
_articles_udf = F.udf(
    lambda html: None if html is None else page_articles(html), T.ArrayType(T.StringType()), useArrow=False
).asNondeterministic()


def parsed_page(html: Column) -> Column:
    """Struct ``(title, meta, hrefs)`` of an HTML body; null in, null out.

    Pass null for rows that must not be parsed (non-HTML responses): a Python UDF under
    ``when`` is still evaluated on every row.
    """
    return _parse_udf(html)


def article_texts(html: Column) -> Column:
    """Array of the text of every ``<article>`` element; null in, null out."""
    return _articles_udf(html)
