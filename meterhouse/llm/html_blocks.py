"""Parse HTML, including malformed markup, into leaf text blocks and their ancestor tag paths."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element categories, based on the HTML standard.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SKIPPED_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# For elements with optional end tags: the open elements each one implicitly closes, and the containers that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Browsers also stop nesting at this depth. Deeper elements still end blocks, and their text is kept.
_MAX_DEPTH = 512

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>|\Z))
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """A node in a tag path. ``names`` holds its class, id, role and itemprop tokens, and ``parent`` is -1 for the root."""

    tag: str
    names: tuple[str, ...]
    parent: int
    in_link: bool
    is_unread: bool


class Block(NamedTuple):
    """A run of text with no block boundary. ``element`` is the index of the innermost element containing all of it."""

    text: str
    element: int
    link_share: float


class Page:
    """A parsed page: its ``elements``, parents first, and its ``blocks`` in document order.

    Character references are decoded and each run of whitespace, or ``<br>``, collapses to one space.
    Comments, scripts, styles, controls and hidden elements produce no blocks.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("html", (), -1, False, False)]
        self.blocks: list[Block] = []
        self._open, self._open_tags = [0], Counter()
        self._texts: list[str] = []
        self._holder, self._link_chars = None, 0

        html, position = html.removeprefix("\ufeff"), 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if self.elements[current].is_unread:
            return
        self._texts.append(
            unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        if text and not text.isspace():
            self._link_chars += len(text) * self.elements[current].in_link
            self._holder = (
                current
                if self._holder is None
                else self._common_ancestor(self._holder, current)
            )

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "br":
            self._add_text(" ")
        elif is_end_tag:
            self._close(tag)
        else:
            self._close_implied(tag)
            if (
                tag not in _VOID_TAGS
                and len(self._open) < _MAX_DEPTH
                and not (tag in _SKIPPED_TAGS and attributes.endswith("/"))
            ):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        parent = self.elements[self._open[-1]]
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_skipped = (
            parent.is_unread
            or tag in _SKIPPED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        self.elements.append(
            Element(
                tag, names, self._open[-1], parent.in_link or tag == "a", is_skipped
            )
        )
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1

    def _close_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            siblings, containers = _IMPLIED_END_TAGS[tag]
            open_tags = (self.elements[index].tag for index in reversed(self._open))
            nearest = next(
                (
                    open_tag
                    for open_tag in open_tags
                    if open_tag in siblings or open_tag in containers
                ),
                None,
            )
            if nearest in siblings:
                self._close(nearest)

    def _common_ancestor(self, first: int, second: int) -> int:
        while first != second:
            first, second = min(first, second), self.elements[max(first, second)].parent
        return first

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, self._holder, min(self._link_chars / len(text), 1.0))
                )
            self._texts, self._holder, self._link_chars = [], None, 0


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_text = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    is_hidden = (
        "hidden" in values
        or _INVISIBLE_STYLE.search(values.get("style", "")) is not None
    )
    return tuple(word.lower() for word in _NAME_WORD.findall(name_text)), is_hidden
