"""A Bloom filter over 64-bit fingerprints, built with Spark and probed with NumPy.

It prunes most non-matching keys before a join. There are no false negatives, so the filter never affects results: a
more saturated filter just passes more false positives on to the join.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# Each key sets two bits in a single 64-bit word. The filter size is capped at 16 MB.
KEYS_PER_WORD = 2
MAX_WORDS = 2**21


@dataclass(frozen=True)
class KeyFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> "KeyFilter":
        """Build a filter from a key column of a materialized DataFrame."""
        words = np.zeros(
            min(MAX_WORDS, 2 ** (df.count() // KEYS_PER_WORD).bit_length()), np.int64
        )
        word_index = expr(f"shiftright({key_col}, 12) & {len(words) - 1} AS place")
        bitmask = expr(
            f"shiftleft(1L, int({key_col} & 63)) | shiftleft(1L, int(shiftright({key_col}, 6) & 63))"
        )
        nonzero_words = (
            df.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
        )
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> 12) & (len(self.words) - 1)]
        return ((words >> (keys & 63)) & (words >> ((keys >> 6) & 63)) & 1).astype(bool)
