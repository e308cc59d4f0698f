"""A lenient HTML parser that builds a tree of a page's container elements, with no depth limit.

Paragraphs, list items and inline markup do not become elements: all text blocks between two containers form a single
leaf. Pages that share a template therefore have the same tree regardless of article length.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from halfstar.llm.marks import ElementKind, BoilerplateMark, classify

TEXT_TAG = "#text"

# HTML tags by category: containers, block-level elements, void elements, and elements whose content is not page text.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset figure footer form h1 header main menu nav section "
    "table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    "address blockquote br caption dd dl dt figcaption h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary "
    "tbody tfoot th thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)

# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)

# Used to truncate numeric character references. Eight significant digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TextBlock(NamedTuple):
    """A run of text and the tag of its innermost enclosing block element."""

    tag: str
    text: str


@dataclass(eq=False, slots=True)
class Element:
    kind: ElementKind
    parent: "Element | None" = None
    blocks: list[TextBlock] = field(default_factory=list)
    n_links: int = 0
    link_chars: int = 0


def parse_html(html: str) -> list[Element]:
    """Return the root and all elements in document order, decoding character references and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(classify(tag.lower(), attributes), attributes.endswith("/"))
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements


class _OpenTag(NamedTuple):
    """An open tag, the element that receives its text, and the stack index of its innermost block."""

    tag: str
    element: Element
    block: int
    is_muted: bool


class _TreeBuilder:
    """Tracks the open tags and the current block's text. Inline boilerplate, such as a button, just has its text dropped.

    A custom element (one with a hyphen in its tag) is treated as inline markup unless it is marked as boilerplate.
    """

    def __init__(self) -> None:
        self.elements = [Element(ElementKind("body", "body"))]
        self._stack = [_OpenTag("", self.elements[0], 0, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_links = self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if not self._stack[-1].is_muted:
            self._pieces.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self._places["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            top = self._stack[-1]
            if not (
                self.elements[-1].blocks and self.elements[-1].parent is top.element
            ):
                self.elements.append(
                    Element(ElementKind(TEXT_TAG, TEXT_TAG), top.element)
                )
            leaf = self.elements[-1]
            leaf.blocks.append(TextBlock(self._stack[top.block].tag, text))
            leaf.n_links += self._n_links
            leaf.link_chars += self._link_chars
        self._pieces, self._n_links, self._link_chars = [], 0, 0

    def start(self, kind: ElementKind, is_self_closing: bool) -> None:
        tag, is_block = kind.tag, kind.tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br" and self._places["p"][-1:] > self._places["button"][-1:]:
                self.end("p")
            while (
                innermost_tag := self._stack[self._stack[-1].block].tag
            ) in IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost_tag)
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (is_self_closing and tag != "a" and not is_block)
        ):
            return
        _, element, block_index, is_muted = self._stack[-1]
        if (
            tag in CONTAINER_TAGS
            or kind.is_article
            or (kind.mark and (is_block or "-" in tag))
        ):
            self.end_block()
            self.elements.append(element := Element(kind, element))
        self._n_links += tag == "a"
        self._places[tag].append(len(self._stack))
        is_muted |= not is_block and kind.mark == BoilerplateMark.TAGGED
        self._stack.append(
            _OpenTag(
                tag, element, len(self._stack) if is_block else block_index, is_muted
            )
        )

    def end(self, tag: str) -> None:
        """Close the tag and all tags still open inside it. A plain inline end tag never closes a block."""
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self._places[tag]:
            return
        index = self._places[tag][-1]
        if (
            tag in BLOCK_TAGS
            or "-" in tag
            or index > self._stack[-1].block
            or self._stack[index].is_muted
        ):
            if self._stack[-1].element is not self._stack[index - 1].element:
                self.end_block()
            while len(self._stack) > index:
                self._places[self._stack.pop().tag].pop()
