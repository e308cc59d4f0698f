"""Main content selection, based on a page's layout and the text at the same positions on the site's other pages.

Leaves that are constant across pages are template, and those that vary are content. Comments and teasers also vary,
so the article is restricted to the region that contains most of the content.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import dropwhile, takewhile
from typing import NamedTuple

from halfstar.llm.layouts import ARTICLE_CHARS, Node, subtree_sums
from halfstar.llm.marks import BoilerplateMark

# Minimum page count for text inside article markup to be template. The second applies if it is most of the article.
MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_BODY_PAGES = 10


class LeafEvidence(NamedTuple):
    """Site-level statistics for one leaf.

    ``weight`` is the mean text length at the leaf's position, and ``share`` is that position's fraction of all the
    site's varying text. ``rotates`` is true if the position has at most half as many distinct texts as pages. If the
    leaf's own text is constant at that position, ``n_showing`` is the number of pages that contain it.
    """

    weight: float
    share: float = 0.0
    rotates: bool = False
    n_showing: int = 0


def select_article_leaves(
    nodes: list[Node], evidence: dict[Node, LeafEvidence]
) -> set[Node]:
    """Return the leaves that make up the article. ``evidence`` must cover all leaves, in document order."""
    all_varying = {
        leaf
        for leaf, stats in evidence.items()
        if not stats.n_showing and (leaf.in_article or not stats.rotates)
    }
    leaves = _get_unmarked_leaves(
        nodes, _find_overridden_labels(nodes, evidence, all_varying)
    )
    varying = [leaf for leaf in leaves if leaf in all_varying]
    article_content = _select_marked_content(
        [leaf for leaf in leaves if leaf.in_article], evidence
    )
    content = article_content or varying
    weights = Counter()
    for leaf in [leaf for leaf in content if not leaf.n_links] or article_content:
        weights[leaf.parent] += evidence[leaf].weight
    if not weights:
        return set()

    region = _find_main_region(nodes, weights)
    node_to_part = _map_nodes_to_parts(nodes, region)
    selected = {
        leaf
        for leaf in content
        if leaf in node_to_part and (leaf.parent in weights or not _is_menu(leaf))
    }
    # Two articles may share a headline, so a headline in the same part as selected content is never template.
    content_parts = {node_to_part[leaf] for leaf in selected}
    headlines = [
        leaf
        for leaf in leaves
        if leaf.parent.tag == "h1" and node_to_part.get(leaf) in content_parts
    ]
    selected.update(headlines or _find_lead_in(content, node_to_part, region[0].parent))
    if all(leaf.is_heading for leaf in selected):
        selected.update(
            _find_shared_body(
                (leaf for leaf in leaves if leaf in node_to_part), selected, evidence
            )
        )
    return selected


def _get_unmarked_leaves(nodes: list[Node], overridden_labels: set[str]) -> list[Node]:
    reachable = {None}
    for node in nodes:
        if node.parent in reachable and (
            not node.mark
            or (node.mark == BoilerplateMark.NAMED and node.label in overridden_labels)
        ):
            reachable.add(node)
    return [node for node in nodes if node.n_blocks and node in reachable]


def _find_overridden_labels(
    nodes: list[Node], evidence: dict[Node, LeafEvidence], varying: set[Node]
) -> set[str]:
    """Return labels wrongly marked as boilerplate: they hold most of the site's content, and no unmarked prose varies."""
    has_unmarked_article = any(
        leaf.in_article and not leaf.under_mark for leaf in evidence
    )
    prose = [
        leaf
        for leaf in evidence
        if leaf in varying and not leaf.n_links and not leaf.is_heading
    ]
    prose = [leaf for leaf in prose if leaf.in_article or not has_unmarked_article]
    candidates = [
        leaf
        for leaf in prose
        if leaf.under_mark == BoilerplateMark.NAMED
        and evidence[leaf].weight >= ARTICLE_CHARS
    ]
    if not candidates or not all(leaf.under_mark for leaf in prose):
        return set()
    labels = {
        node.label
        for node in _iter_self_and_ancestors(
            max(candidates, key=lambda leaf: evidence[leaf].share)
        )
        if node.mark
    }
    return (
        labels
        if sum(
            evidence[leaf].share
            for leaf in _get_unmarked_leaves(nodes, labels)
            if leaf.under_mark
        )
        > 0.5
        else set()
    )


def _select_marked_content(
    leaves: list[Node], evidence: dict[Node, LeafEvidence]
) -> list[Node]:
    """Drop template leaves inside article markup. If nothing varies, the article was republished and is kept whole."""
    if all(evidence[leaf].n_showing for leaf in leaves):
        return leaves
    total_chars = sum(leaf.n_chars for leaf in leaves)

    def is_template(leaf: Node) -> bool:
        min_pages = (
            MIN_TEMPLATE_BODY_PAGES
            if 2 * leaf.n_chars > total_chars
            else MIN_TEMPLATE_PAGES
        )
        return (
            evidence[leaf].n_showing >= min_pages
            and not leaf.is_heading
            and not _is_in_table_or_figure(leaf)
        )

    return [leaf for leaf in leaves if not is_template(leaf)]


def _find_shared_body(
    region: Iterable[Node], headings: set[Node], evidence: dict[Node, LeafEvidence]
) -> list[Node]:
    """Return the constant text following headings that have no other body, excluding short notices on many pages."""
    following = [
        leaf
        for leaf in dropwhile(lambda leaf: leaf not in headings, region)
        if leaf not in headings
    ]
    return [
        leaf
        for leaf in [leaf for leaf in following if leaf.in_article] or following[:1]
        if not leaf.n_links
        and (
            leaf.n_chars >= ARTICLE_CHARS
            or evidence[leaf].n_showing < MIN_TEMPLATE_BODY_PAGES
        )
    ]


def _find_main_region(nodes: list[Node], weights: Counter[Node]) -> list[Node]:
    """Return the article element enclosing the container with the most content.

    If there is none, start from that container and its siblings with the same label, and expand until the region
    contains a headline or more than half of all content. A region that merely interrupts an enclosing container's
    body text is expanded to that container.
    """
    ((node, _),) = weights.most_common(1)
    if article := next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(node)
            if ancestor.tag == "article"
        ),
        None,
    ):
        return [article]
    subtree_weights = subtree_sums(nodes, lambda n: weights[n])
    n_containers = subtree_sums(nodes, lambda n: n in weights)
    n_blocks = subtree_sums(nodes, lambda n: n.n_blocks)
    n_headlines = subtree_sums(nodes, lambda n: n.tag == "h1" and not n.under_mark)
    while node.parent and not node.is_article:
        include_siblings = (
            n_blocks[node] == 1 or node.label != node.tag or node.tag == "section"
        )
        region = (
            [sibling for sibling in node.parent.children if sibling.label == node.label]
            if include_siblings
            else [node]
        )
        has_most_content = (
            2 * sum(subtree_weights[part] for part in region)
            > subtree_weights[nodes[0]]
        )
        if node.tag != "h1" and (
            has_most_content or any(n_headlines[part] for part in region)
        ):
            n_in_region = sum(n_containers[part] for part in region)
            enclosing = next(
                (
                    ancestor
                    for ancestor in _iter_self_and_ancestors(node)
                    if n_containers[ancestor] > n_in_region
                ),
                nodes[0],
            )
            return [enclosing] if enclosing.parent and enclosing in weights else region
        node = node.parent
    return [node]


def _map_nodes_to_parts(nodes: list[Node], region: list[Node]) -> dict[Node, Node]:
    """Map each node in a region to the top-level part of the region that contains it."""
    node_to_part = {part: part for part in region}
    for node in nodes:
        if node.parent in node_to_part:
            node_to_part[node] = node_to_part[node.parent]
    return node_to_part


def _find_lead_in(
    content: list[Node], node_to_part: dict[Node, Node], container: Node | None
) -> list[Node]:
    """Return the last headline before a region, plus the content between them if both are in a non-root container."""
    preceding = [
        leaf
        for leaf in takewhile(lambda leaf: leaf not in node_to_part, content)
        if not leaf.n_links
    ]
    headline_indices = [
        index for index, leaf in enumerate(preceding) if leaf.parent.tag == "h1"
    ]
    lead_in = preceding[headline_indices[-1] :] if headline_indices else []
    return (
        lead_in
        if lead_in
        and container
        and container.parent
        and container in _iter_self_and_ancestors(lead_in[0])
        else lead_in[:1]
    )


def _is_in_table_or_figure(leaf: Node) -> bool:
    """Return whether the leaf is in an article's table or figure, where short texts recur and links are content."""
    return leaf.in_article and leaf.parent.tag in ("table", "td", "figure")


def _is_menu(leaf: Node) -> bool:
    return leaf.n_links >= (2 if leaf.in_article else 1) and not _is_in_table_or_figure(
        leaf
    )


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
