"""A double-array trie (Aoe, 1989) over byte strings, with vectorized prefix search from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NOT_FOUND = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which a node's child for a byte is ``base[node] + byte``, provided that ``check[child] == node``.

    ``value`` holds the value of the key that ends at a node, or ``NOT_FOUND``.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, giving each node the first base with free slots for all its children."""
        base, check, value = {}, {}, {}
        allocator = _SlotAllocator()
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = allocator.claim(list(children))
            for byte, group in children.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, group))
        size = max(base.values(), default=0) + 256
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, NOT_FOUND),
            _to_dense_array(value, size, NOT_FOUND),
        )

    def prefixes(
        self, content: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length from 1 up, the indices into ``starts`` where a key of that length matches, and the values.

        A match cannot extend past the corresponding entry of ``limits``.
        """
        active = np.arange(len(starts))
        nodes = np.full(len(starts), ROOT)
        length = 0
        while (in_bounds := starts[active] + length < limits[active]).any():
            active = active[in_bounds]
            nodes = nodes[in_bounds]
            children = self.base[nodes] + content[starts[active] + length]
            has_child = self.check[children] == nodes
            active = active[has_child]
            nodes = children[has_child]
            length = length + 1
            values = self.value[nodes]
            yield length, active[values != NOT_FOUND], values[values != NOT_FOUND]


class _SlotAllocator:
    """Tracks which slots of the trie arrays are occupied."""

    def __init__(self) -> None:
        self._taken = bytearray([1]) + bytearray(512)
        self._resume_at: dict[int, int] = {}

    def claim(self, labels: list[int]) -> int:
        """Allocate a slot for each of the sorted labels and return their base.

        The search resumes where the last one for the same number of labels ended.
        """
        slot = max(labels[0], self._resume_at.get(len(labels), 0))
        while True:
            slot = self._taken.index(0, slot)
            base = slot - labels[0]
            if not any(self._taken[base + label] for label in labels):
                break
            slot += 1
        self._resume_at[len(labels)] = slot
        for label in labels:
            self._taken[base + label] = 1
        self._taken.extend(bytes(max(0, base + 1024 - len(self._taken))))
        return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
