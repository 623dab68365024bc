"""Parse possibly malformed HTML into a table of the block-level nodes that contain text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from html import unescape
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class NodeKind(IntEnum):
    """Semantic category of a tag. A ``RUN`` is an anonymous text node between block elements."""

    RUN = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    QUOTE = auto()
    LIST = auto()
    ITEM = auto()
    TABLE = auto()
    BOX = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    MARGIN = auto()
    FORM = auto()


_TAGS_BY_KIND = {
    NodeKind.PARAGRAPH: "p",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.QUOTE: "blockquote pre figure figcaption",
    NodeKind.LIST: "ul ol dl",
    NodeKind.ITEM: "li dt dd",
    NodeKind.TABLE: "table caption tr td th",
    NodeKind.BOX: "div section center address details summary hgroup",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.MARGIN: "nav aside footer menu dialog",
    NodeKind.FORM: "form fieldset legend label button select",
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph or heading.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)
_TEXT_ONLY_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

# Bit flags derived from an element's attributes. Training pages label their main content with ``data-main``.
CONTENT = 1
BOILERPLATE = 2
HEADER = 4
HIDDEN = 8
MARKED = 16

# Tokens commonly used in class, id and role attributes.
_CUE_TOKENS = {
    CONTENT: "article articlebody body content entry main post prose story text",
    HEADER: "head header masthead top",
    BOILERPLATE: """ad ads adsbygoogle advert adverts advertisement advertising alert banner bottom breadcrumb
        breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs
        dialog disclaimer discussion disqus feedback foot footer gdpr legal login menu modal nav navbar navigation
        newsletter notice pager pagination paywall popular popup promo promotion rail recommended related replies
        reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
        teaser thread toolbar topbar trending widget widgets""",
}
_CUE_BY_TOKEN = {
    token: cue for cue, tokens in _CUE_TOKENS.items() for token in tokens.split()
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Nodes(NamedTuple):
    """Columnar DOM nodes for a batch of pages, in pre-order. A subtree spans from its node to ``end`` (exclusive).

    Each page has a root, which is its own parent. Only leaves have ``text``, with character references decoded and
    whitespace collapsed. Elements with the same tag and class tokens share a ``signature``.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    signature: np.ndarray
    link_chars: np.ndarray
    text: list[str]

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.depth == 0) - 1

    @property
    def n_children(self) -> np.ndarray:
        return np.bincount(self.parent[self.depth > 0], minlength=len(self.parent))


def parse_pages(pages: Iterable[str]) -> Nodes:
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html)
    *numeric_columns, text = zip(*map(attrgetter(*Nodes._fields), builder.rows))
    return Nodes(*map(np.array, numeric_columns), list(text))


def _parse_attributes(attributes: str) -> tuple[int, tuple[str, ...]]:
    """Return an element's cue bitmask and class tokens."""
    if not attributes:
        return 0, ()
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    cue_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = sum(
        {_CUE_BY_TOKEN.get(token.lower(), 0) for token in _TOKEN.findall(cue_text)}
    )
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return cues + HIDDEN * is_hidden + MARKED * ("data-main" in values), tuple(
        _TOKEN.findall(values.get("class", ""))
    )


@dataclass
class _Node:
    parent: int
    end: int
    depth: int
    kind: int
    cues: int
    signature: int
    link_chars: int = 0
    text: str = ""


class _TreeBuilder:
    """Accumulates the ``rows`` of ``Nodes``. Inline tags and elements without text produce no node."""

    def __init__(self) -> None:
        self.rows: list[_Node] = []
        self._open: list[tuple[str, int]] = []
        self._n_open: dict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._link_chars = self._run_cues = 0

    def add_page(self, html: str) -> None:
        self._start("", "")
        in_link = False
        for _, slash, name, attributes, text in batched(
            [None] * 4 + _MARKUP.split(html.lstrip("\ufeff")), 5
        ):
            tag = name and name.lower()
            if tag == "a":
                in_link = not slash and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._run.append(" ")
            elif tag == "span" and "data-main" in attributes:
                self._run_cues = MARKED
            elif tag in _KIND_BY_TAG and slash:
                self._end(tag)
            elif tag in _KIND_BY_TAG:
                while (
                    innermost := self._open[-1][0]
                ) in _TEXT_ONLY_TAGS or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
                self._start(tag, attributes)
            if text:
                self._run.append(unescape(text))
                self._link_chars += in_link and len(text.strip())
        self._end("")

    def _start(self, tag: str, attributes: str) -> None:
        self._flush()
        cues, class_tokens = _parse_attributes(attributes)
        self._add(_KIND_BY_TAG.get(tag, NodeKind.BOX), cues, hash((tag, class_tokens)))
        self._open.append((tag, len(self.rows) - 1))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        self._run.append(" ")
        target_open_count = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > target_open_count:
            self._close()

    def _close(self) -> None:
        tag, row_idx = self._open[-1]
        self._flush(is_whole_content=row_idx == len(self.rows) - 1)
        self._open.pop()
        self._n_open[tag] -= 1
        self.rows[row_idx].end = len(self.rows)
        if tag and not self.rows[-1].text:
            self.rows.pop()

    def _flush(self, is_whole_content: bool = False) -> None:
        if text := " ".join("".join(self._run).split()):
            if not is_whole_content:
                self._add(NodeKind.RUN, 0, 0)
            leaf = self.rows[-1]
            leaf.text, leaf.link_chars, leaf.cues = (
                text,
                min(self._link_chars, len(text)),
                leaf.cues | self._run_cues,
            )
        self._run, self._link_chars, self._run_cues = [], 0, 0

    def _add(self, kind: int, cues: int, signature: int) -> None:
        parent = self._open[-1][1] if self._open else len(self.rows)
        self.rows.append(
            _Node(parent, len(self.rows) + 1, len(self._open), kind, cues, signature)
        )
