"""Vectorized 64-bit word fingerprints for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import lengths_to_offsets, byte_view, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(content: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte window starting at each position as a uint64, zero-padded past the end of the content."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), f"{byte_order}u8", padded, strides=(1,))


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fingerprint of every ASCII-lowercased word, and the offsets that delimit each text's words."""
    content, offsets = byte_view(pc.ascii_lower(texts))
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return _hash_words(uint64_windows(content), starts, lengths), np.searchsorted(
        starts, offsets
    )


def _hash_words(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each word's eight-byte chunks, seeding each with the number of bytes remaining in the word."""

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked_chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(masked_chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
