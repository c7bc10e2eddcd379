"""A lenient HTML parser that builds an element tree despite unclosed and unmatched tags.

Some versions of ``html.parser`` raise on malformed declarations and take quadratic time on
unterminated markup. One such page would stop a whole job, so this module scans tags in one pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit blocks of text.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that every page has, even if their tags are omitted.
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
# Start tag -> (open tags that it implicitly closes, tags that bound the search scope).
_AUTO_CLOSE_RULES = {
    "a": ({"a"}, BLOCKS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.I) for tag in ("script", "style", "textarea")
}
# Matches a comment, tag or declaration. Each may stop at end of input, so none backtracks.
_MARKUP = re.compile(
    r"<!(?=--).*?(?:--!?>|\Z)"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate to eight digits: that already exceeds any code point, and int() rejects thousands.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An element with child elements and text nodes. ``number`` is its index in document order."""

    tag: str
    attributes: dict[str, str]
    number: int
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Return all elements in document order, body first. Character references are decoded."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        if not match[2]:
            continue
        is_end_tag = match[1]
        tag = match[2].lower()
        raw_attrs = match[3]
        if not is_end_tag:
            attr_matches = _ATTRIBUTE.findall(raw_attrs)
            builder.start(
                tag, {name.lower(): "".join(value) for name, *value in attr_matches}
            )
        if is_end_tag or raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", {}, 0, None)]
        self.open_elements = self.elements.copy()
        # Depths of open elements by tag, to avoid scanning the stack on deeply nested pages.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.block_depths = [0]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCKS:
            self._close_from(self._depth({"p", "title"}))
        if tag in _AUTO_CLOSE_RULES:
            tags_to_close, scope_tags = _AUTO_CLOSE_RULES[tag]
            if (depth := self._depth(tags_to_close)) and depth > self._depth(
                scope_tags
            ):
                self._close_from(depth)
        parent = self.open_elements[-1]
        element = Element(tag, attributes, len(self.elements), parent)
        self.elements.append(element)
        parent.children.append(element)
        if tag not in _VOID_TAGS:
            self.depths[tag].append(len(self.open_elements))
            if tag in BLOCKS:
                self.block_depths.append(len(self.open_elements))
            self.open_elements.append(element)

    def end(self, tag: str) -> None:
        depth = self._depth(HEADINGS if tag in HEADINGS else {tag})
        # A formatting end tag must not close a block that was opened inside that element.
        if (
            tag in ("b", "em", "font", "i", "span", "strong", "u")
            and depth < self.block_depths[-1]
        ):
            return
        self._close_from(depth)

    def add_text(self, text: str) -> None:
        if text:
            self.open_elements[-1].children.append(
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            )

    def _depth(self, tags: set[str] | frozenset[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self.open_elements):
            tag = self.open_elements.pop().tag
            self.depths[tag].pop()
            if tag in BLOCKS:
                self.block_depths.pop()
