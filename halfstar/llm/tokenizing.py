"""Batch tokenization that encodes each distinct word only once per batch."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)

# Flattened token ids, and the offsets that delimit each text's ids.
Encoded = tuple[np.ndarray, np.ndarray]

# The pre-tokenization regex that byte-level BPE tokenizers use to split text before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of all whitespace characters.
WHITE_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# A space followed by a Latin, Greek or Cyrillic word. Character classes for these scripts agree across regex engines.
PLAIN_WORD_PATTERN = (
    r"^ [\x21-\x7e\x{c0}-\x{52f}][\t\n\r\x20-\x7e\x{a1}-\x{52f}\x{2010}-\x{2027}]*$"
)
MAX_PLAIN_WORD_LENGTH = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_words(
    content: np.ndarray,
    offsets: np.ndarray,
    split_points: np.ndarray,
    encode: Callable[[pa.Array], Encoded],
) -> Encoded:
    """Split the texts delimited by ``offsets`` into words at ``split_points`` and encode each distinct word once."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(content, word_offsets).dictionary_encode()
    ids, id_offsets = encode(words.dictionary)
    word_indices = words.indices.to_numpy()
    lengths = np.diff(id_offsets)[word_indices]
    return (
        ids[concat_ranges(id_offsets[word_indices], lengths)],
        lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)],
    )


class BatchTokenizer:
    """Encodes texts using a ``tokenizers`` JSON definition, without truncation or added special tokens.

    For byte-level BPE, plain words go through ``tiktoken``, which applies the same merges about ten times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger = None
        if ranks := _byte_level_ranks(json.loads(definition)):
            self._merger = tiktoken.Encoding(
                "", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_lengths = np.zeros(self.n_ids, np.int64)
            self._token_lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> Encoded:
        if not self._merger:
            return self._encode_each(texts)
        # It is safe to split before a space followed by non-whitespace, because no token crosses that boundary.
        content, offsets = byte_view(texts)
        spaces = np.flatnonzero(content[:-1] == 0x20)
        split_points = spaces[~np.isin(content[spaces + 1], WHITE_SPACE_LEADS)]
        return encode_by_words(content, offsets, split_points, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Encoded:
        words = words.view(pa.string())
        short_mask = pc.less_equal(pc.binary_length(words), MAX_PLAIN_WORD_LENGTH)
        plain_mask = pc.and_(
            short_mask, pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        )
        for token in self._added_tokens:
            plain_mask = pc.and_not(plain_mask, pc.match_substring(words, token))
        plain_ids, plain_offsets = self._encode_plain(words.filter(plain_mask))
        other_ids, other_offsets = self._encode_each(
            words.filter(pc.invert(plain_mask))
        )

        is_plain = plain_mask.to_numpy(zero_copy_only=False)
        lengths = _interleave(is_plain, np.diff(plain_offsets), np.diff(other_offsets))
        return _interleave(
            np.repeat(is_plain, lengths), plain_ids, other_ids
        ), lengths_to_offsets(lengths)

    def _encode_plain(self, words: pa.Array) -> Encoded:
        content, offsets = byte_view(words)
        ids = self._merger.encode_to_numpy(
            content.tobytes().decode(), disallowed_special=()
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), offsets
        )

    def _encode_each(self, texts: pa.Array) -> Encoded:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets([len(ids) for ids in id_lists])


@lru_cache(maxsize=1)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    """Return the tokenizer for ``definition``, cached per worker. It defaults to one thread, as Spark parallelizes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchTokenizer(definition)


def _interleave(
    mask: np.ndarray, true_values: np.ndarray, false_values: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(mask), true_values.dtype)
    merged[mask], merged[~mask] = true_values, false_values
    return merged


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE with ids increasing in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
