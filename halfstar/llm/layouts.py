"""Page *layouts*: DOM trees with each text replaced by a hash and statistics, which is all that later stages need."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

from halfstar.llm.dom import TEXT_TAG, Element, parse_html
from halfstar.llm.marks import HEADING_TAGS, BoilerplateMark

# Text with a higher link density than this is treated as navigation.
LINK_DENSITY_THRESHOLD = 0.7

# Minimum length at which a text could be an article on its own.
ARTICLE_CHARS = 200


@dataclass(eq=False, slots=True)
class Node:
    """A container, or a leaf whose text has the hash ``value``. ``n_links`` is 0 unless the leaf is mostly links."""

    parent: "Node | None"
    label: str
    mark: int
    is_article: bool
    value: int | None = None
    n_chars: int = 0
    n_blocks: int = 0
    n_links: int = 0
    is_heading: bool = False
    children: list["Node"] = field(init=False, default_factory=list)
    in_article: bool = field(init=False)
    under_mark: int = field(init=False)

    def __post_init__(self) -> None:
        self.in_article, self.under_mark = self.is_article, self.mark
        if self.parent:
            self.parent.children.append(self)
            self.in_article |= self.parent.in_article
            self.under_mark = max(self.mark, self.parent.under_mark)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def values(self) -> Collection[int]:
        return (self.value,) if self.n_blocks else ()


class PageOutline(NamedTuple):
    """A page's JSON layout, its leaf ``texts``, and the indices of the texts not marked as boilerplate."""

    layout: str
    texts: list[str]
    unmarked: list[int]


def build_outline(html: str) -> PageOutline:
    """Parse a page into an outline. Definite boilerplate is pruned to its outermost element, kept to help alignment."""
    elements = parse_html(html)
    n_chars = subtree_sums(
        elements, lambda el: sum(len(block.text) for block in el.blocks)
    )
    marks = _resolve_marks(elements, n_chars)
    row_indices = {None: None}
    is_marked = {None: False}
    rows, texts, unmarked = [], [], []
    for element in elements:
        kind = element.kind
        mark = marks.get(element, BoilerplateMark.NONE)
        # Bare text in an article's header, outside its headings and paragraphs, is a byline or a date.
        blocks = [block for block in element.blocks if block.tag != "header"]
        if (
            element.blocks
            and not blocks
            and n_chars[element] == n_chars[element.parent]
        ):
            blocks = element.blocks
        if element.parent not in row_indices or (kind.tag == TEXT_TAG and not blocks):
            continue
        if mark != BoilerplateMark.TAGGED:
            row_indices[element], is_marked[element] = (
                len(rows),
                is_marked[element.parent] or mark != BoilerplateMark.NONE,
            )
        rows.append([row_indices[element.parent], kind.label, mark, kind.is_article])
        if blocks:
            text = " ".join(block.text for block in blocks)
            n_links = (
                max(element.n_links, 1)
                if element.link_chars > LINK_DENSITY_THRESHOLD * len(text)
                else 0
            )
            rows[-1] += [
                hash_text(text),
                len(text),
                len(blocks),
                n_links,
                all(block.tag in HEADING_TAGS for block in blocks),
            ]
            unmarked += [] if is_marked[element] else [len(texts)]
            texts.append(text)
    return PageOutline(json.dumps(rows, separators=(",", ":")), texts, unmarked)


def parse_layout(layout: str) -> list[Node]:
    """Deserialize a JSON layout into nodes in document order, starting with the root."""
    nodes = []
    for parent_index, *node_fields in json.loads(layout):
        nodes.append(
            Node(None if parent_index is None else nodes[parent_index], *node_fields)
        )
    return nodes


def get_leaves(nodes: list[Node]) -> list[Node]:
    return [node for node in nodes if node.n_blocks]


def fingerprint(leaves: list[Node]) -> int:
    """Hash a page's potential article text, so duplicates match even if their comments or short boilerplate differ."""
    content_hashes = [
        leaf.value
        for leaf in leaves
        if not leaf.under_mark
        or (
            leaf.under_mark == BoilerplateMark.NAMED
            and leaf.n_chars >= ARTICLE_CHARS
            and not leaf.n_links
        )
    ]
    return hash_text(repr(content_hashes))


def hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def subtree_sums[T: (Element, Node)](
    nodes: Sequence[T], value_fn: Callable[[T], float]
) -> dict[T, float]:
    """Sum ``value_fn`` over each node and its descendants. ``nodes`` must be in document order."""
    sums = {node: value_fn(node) for node in nodes}
    for node in nodes[:0:-1]:
        sums[node.parent] += sums[node]
    return sums


def _resolve_marks(
    elements: list[Element], n_chars: dict[Element, int]
) -> dict[Element, BoilerplateMark]:
    """Return the effective boilerplate marks, clearing those on the article, its own header and its ancestors."""
    root = elements[0]
    n_mains, n_headlines = (
        subtree_sums(elements, lambda el, tag=tag: el.kind.tag == tag)
        for tag in ("main", "h1")
    )

    def dominates_page(element: Element) -> bool:
        return (
            n_headlines[element] > 0
            and 2 * n_chars[element] > n_chars[root]
            and not element.kind.is_header
        )

    marks = {}
    in_article = {root: False}
    n_marks = {root: 0}
    strongest_mark = {root: BoilerplateMark.NONE}
    for element in elements[1:]:
        kind, parent = element.kind, element.parent
        in_article[element] = in_article[parent] or kind.is_article
        is_page_wrapper = n_mains[element] or (
            kind.tag == "form" and dominates_page(element)
        )
        is_article_header = kind.is_header and (
            in_article[parent] or kind.names_text or parent.kind.names_text
        )
        marks[element] = (
            BoilerplateMark.NONE if is_page_wrapper or is_article_header else kind.mark
        )
        n_marks[element], strongest_mark[element] = n_marks[parent] + bool(
            marks[element]
        ), max(strongest_mark[parent], marks[element])

    # If the page has an unmarked article or headline, similar elements inside boilerplate are teasers or comments.
    unmarked_tags = {el.kind.tag for el in elements if n_chars[el] and not n_marks[el]}
    if "article" in unmarked_tags:
        return marks

    def is_article_candidate(element: Element) -> bool:
        is_weakly_marked = (
            element.kind.mark != BoilerplateMark.TAGGED
            and strongest_mark[element.parent] <= BoilerplateMark.NAMED
        )
        if "h1" in unmarked_tags:
            return (
                element.kind.is_article and is_weakly_marked and dominates_page(element)
            )
        return (
            element.kind.is_article and (is_weakly_marked or n_headlines[element] > 0)
        ) or dominates_page(element)

    def score_candidate(element: Element) -> tuple:
        return (
            (1, -n_marks[element], n_chars[element])
            if element.kind.is_article
            else (0, n_marks[element])
        )

    article = max(
        filter(is_article_candidate, elements[1:]), key=score_candidate, default=None
    )
    while article:
        marks[article], article = BoilerplateMark.NONE, article.parent
    return marks
