"""HTML parsing into an element tree and its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: block-level, void (no end tag) and non-content (no page text).
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
# Class names that indicate ads, which can also appear on inline elements.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """A block element. ``names`` holds its class, id and role; numeric fields are for scoring."""

    tag: str
    parent: Element | None
    names: str = ""
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    """A line of text directly inside ``element``."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (root first) and text blocks, both in document order."""
    parser = _PageParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    # Flush the remaining input unless it is a truncated tag or comment.
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    in_link: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks = []
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._text, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            while (open_tag := self._stack[-1].element.tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(open_tag)
        _, element, skip_text, in_link = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            element = Element(tag, element, names)
            self.elements.append(element)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_inline_ad = tag not in BLOCK_TAGS and ADVERT_WORDS & set(
            attributes.get("class", "").split()
        )
        skip_text = (
            skip_text or is_hidden or bool(is_inline_ad) or tag in NON_CONTENT_TAGS
        )
        self._stack.append(
            _OpenTag(
                tag, element, skip_text, in_link or tag == "a" and "href" in attributes
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the stdlib raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                TextBlock(text, self._link_chars, self._stack[-1].element)
            )
        self._text, self._link_chars = [], 0
