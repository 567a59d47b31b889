"""A lenient HTML tree builder on top of the standard library's HTML tokenizer."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINERS = frozenset("article body center div form main section td".split())
BLOCKS = (
    TEXT_BLOCKS
    | CONTAINERS
    | set("aside details fieldset footer header hgroup hr menu nav table th tr".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_FORMATTING_TAGS = frozenset("b big em font i s small strike strong tt u".split())

# Rules are (tags to close, barriers): a start tag closes a matching open element unless a barrier is open inside it.
_PARAGRAPH_CLOSE_RULE = (
    ("p",),
    ("button", "caption", "object", "table", "td", "template", "th"),
)
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "option": (("option",), ("select",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# An end tag is ignored as misnested if one of its barrier tags is still open inside its element.
_END_TAG_BARRIERS = dict.fromkeys(_FORMATTING_TAGS, BLOCKS) | {"div": ("td", "th")}

# A number this long is not a valid code point, and Python refuses to parse very long integers.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `number` is its index in document order; `content` holds its text nodes and child elements."""

    number: int
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    content: list[Element | str] = field(default_factory=list)

    @property
    def children(self) -> list[Element]:
        return [item for item in self.content if isinstance(item, Element)]


def parse_elements(html: str) -> list[Element]:
    """Parse HTML and return all elements in document order, starting with a single root `body`.

    Decodes character references and tolerates missing or unmatched end tags and arbitrarily deep nesting.
    """
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(0, "body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCKS:
            self._close(*_PARAGRAPH_CLOSE_RULE)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        element = Element(len(self.elements), tag, dict(attrs), self._open[-1])
        self.elements.append(element)
        self._open[-1].content.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths[tag]):
            self.handle_starttag(tag, [])
        self._close(
            HEADINGS if tag in HEADINGS else (tag,), _END_TAG_BARRIERS.get(tag, ())
        )

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, dropping any truncated trailing tag or comment that the base class would emit as text."""
        if len(self.rawdata) > 1 and self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags, barriers) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(barriers):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
