"""Vectorized lookup of 64-bit fingerprints."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

MIN_SLOTS_PER_KEY = 4

# Sentinel values for slots that no key, or more than one key, maps to.
MISSING = -1
COLLISION = -2


@dataclass(frozen=True)
class KeyIndex:
    """An index from distinct ``keys`` to their positions.

    Fingerprints are uniformly distributed, so the leading bits of most keys address a unique slot, which allows
    branchless lookups of whole arrays. Only colliding keys fall back to a hash table.
    """

    keys: np.ndarray

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key, or -1 if it is not in the index."""
        if not len(self.keys):
            return np.full(len(query_keys), MISSING, np.int32)
        shift, slots, overflow_index, overflow_positions = self._tables
        positions = slots.take((query_keys >> shift) & len(slots) - 1)
        collisions = np.flatnonzero(positions == COLLISION)
        positions |= -(self.keys.take(np.maximum(positions, 0)) != query_keys).view(
            np.int8
        )
        positions[collisions] = overflow_positions[
            overflow_index.get_indexer(query_keys[collisions])
        ]
        return positions

    @cached_property
    def _tables(self) -> tuple[int, np.ndarray, pd.Index, np.ndarray]:
        n_bits = (MIN_SLOTS_PER_KEY * len(self.keys)).bit_length()
        slot_ids = self.keys >> 64 - n_bits
        positions = np.arange(len(self.keys))
        slots = np.full(2**n_bits, MISSING, np.int32)
        slots[slot_ids] = positions
        slots[slot_ids[slots[slot_ids] != positions]] = COLLISION
        collisions = np.flatnonzero(slots[slot_ids] == COLLISION)
        return (
            64 - n_bits,
            slots,
            pd.Index(self.keys[collisions]),
            np.append(collisions, MISSING),
        )
