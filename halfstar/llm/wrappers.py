"""Wrapper induction: merge a site's page layouts into one template tree by simple tree matching (Yang, 1991).

The wrapper's nodes (*slots*) assign a position id to every leaf of every page, so that leaves with the same role on
different pages can be compared. The wrapper's size is bounded. A node without a matching slot gets an id derived from
its label and its parent's id, and is then treated like any other node.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from halfstar.llm.layouts import Node, hash_text

# Limits on a wrapper's slot count and depth. Long sibling lists are truncated to OUTER_SIBLINGS nodes at each end,
# which is where template elements appear.
MAX_SLOTS = 1000
MAX_DEPTH = 64
OUTER_SIBLINGS = 32

# Maximum number of recurring texts serialised per slot. They are only used to help align later pages.
MAX_TRACKED_TEXTS = 32


@dataclass(eq=False)
class Slot:
    """A node of the wrapper tree. ``values`` counts the hashes of the texts aligned with it."""

    label: str
    values: Counter[int] = field(default_factory=Counter)
    children: list["Slot"] = field(default_factory=list)

    @classmethod
    def of_page(cls, node: Node, depth: int = 0) -> "Slot":
        children = _outer(node.children) if depth < MAX_DEPTH else []
        return cls(
            node.label,
            Counter(node.values),
            [cls.of_page(child, depth + 1) for child in children],
        )

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        def deserialize(label: str, values: list, children: list) -> Slot:
            return cls(
                label,
                Counter(dict(values)),
                [deserialize(*child) for child in children],
            )

        return deserialize(*json.loads(text))

    def to_json(self) -> str:
        def serialize(slot: Slot) -> list:
            recurring = [
                (value, n)
                for value, n in slot.values.most_common(MAX_TRACKED_TEXTS)
                if n > 1
            ]
            return [
                slot.label,
                recurring,
                [serialize(child) for child in slot.children],
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def absorb(self, other: "Slot") -> "Slot":
        """Merge another wrapper of the same site into this one, inserting unmatched slots in their original order."""
        remaining_slots = MAX_SLOTS - sum(1 for _ in self.walk())

        def merge(target: Slot, source: Slot, child_matches: tuple[Match, ...]) -> None:
            nonlocal remaining_slots
            target.values.update(source.values)
            matches, insert_index = {match.node: match for match in child_matches}, 0
            for child in source.children:
                if child in matches:
                    merge(matches[child].slot, child, matches[child].children)
                    insert_index = (
                        target.children.index(matches[child].slot, insert_index) + 1
                    )
                elif remaining_slots > 0:
                    remaining_slots, insert_index = (
                        remaining_slots - 1,
                        insert_index + 1,
                    )
                    target.children.insert(insert_index - 1, Slot(child.label))
                    merge(target.children[insert_index - 1], child, ())

        merge(self, other, match_trees(self, other).children)
        return self

    def places(self, nodes: list[Node]) -> dict[Node, int]:
        """Map each node of a page to a position id: its slot's index, or a hash of its parent's id and its label."""
        slot_indices = {slot: index for index, slot in enumerate(self.walk())}
        position_ids = {
            node: slot_indices[slot]
            for node, slot in match_trees(self, nodes[0]).pairs()
        }
        for node in nodes:
            if node not in position_ids:
                position_ids[node] = hash_text(
                    f"{position_ids[node.parent]} {node.label}"
                )
        return position_ids


class Match(NamedTuple):
    slot: Slot
    node: Node | Slot
    score: int
    children: tuple["Match", ...]

    def pairs(self) -> Iterator[tuple[Node | Slot, Slot]]:
        yield self.node, self.slot
        for child in self.children:
            yield from child.pairs()


def match_trees(slot: Slot, node: Node | Slot) -> Match:
    """Return the maximum matching of two trees that preserves labels, parents and sibling order.

    Each matched pair scores one, plus one if it shares a text. In the dynamic programming table, ``best[j]`` holds the
    score and matches of the slot's children processed so far against the node's first ``j`` children.
    """
    children = _outer(node.children) if isinstance(node, Node) else node.children
    best: list[tuple[int, tuple[Match, ...]]] = [(0, ())] * (len(children) + 1)
    for slot_child in slot.children:
        row = [best[0]]
        for j, node_child in enumerate(children):
            candidate = row[j] if row[j][0] > best[j + 1][0] else best[j + 1]
            if slot_child.label == node_child.label:
                match = match_trees(slot_child, node_child)
                if best[j][0] + match.score > candidate[0]:
                    candidate = best[j][0] + match.score, (*best[j][1], match)
            row.append(candidate)
        best = row
    has_shared_text = not slot.values.keys().isdisjoint(node.values)
    return Match(slot, node, best[-1][0] + 1 + has_shared_text, best[-1][1])


def _outer(siblings: list[Node]) -> list[Node]:
    return siblings[:OUTER_SIBLINGS] + siblings[OUTER_SIBLINGS:][-OUTER_SIBLINGS:]
