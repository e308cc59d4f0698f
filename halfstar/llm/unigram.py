"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. Spaces are part of the pieces, where a marker
represents them, and every text is prefixed with one space. Out-of-vocabulary characters fall back to one id per byte.
No other normalization is applied, so decoding is lossless, even for text that contains the marker itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from halfstar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    find_group_offsets,
    lists,
    concat_ranges,
    chunk_ranges,
)
from halfstar.llm.batches import Batches, Columns, map_batches, split_batches
from halfstar.llm.corpus import null_to_empty
from halfstar.llm.double_array import DoubleArrayTrie
from halfstar.llm.tokenizing import Encoded, encode_by_words

SPACE_MARKER = "▁"
SPACE_BYTE = 0x20

# SentencePiece's decoded text for an unknown id, and its penalty for an unknown character relative to the rarest piece.
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

BATCH_BYTES = 2**22
LATTICE_BYTES = 2**17
DECODE_BATCH_IDS = 2**19


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary. Each id's bytes are stored in ``surfaces`` at the offsets given by ``surface_bounds``.

    ``is_seam`` flags the byte pairs that are never adjacent within a piece or character. Every segmentation has a
    boundary between such bytes, so text can safely be split there.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: np.ndarray
    surface_bounds: np.ndarray
    is_seam: np.ndarray

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model, which must have byte fallback.

        BPE models score pieces by negated merge rank. These ranks are converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            processor.id_to_piece(piece_id)
            .replace(SPACE_MARKER, " ")
            .encode(): piece_id
            for piece_id in normal_ids
        }

        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[
                np.array(normal_ids)[np.argsort(-scores[normal_ids], kind="stable")]
            ] = np.log(zipf / zipf.sum())
        scores[processor.unk_id()] = scores[normal_ids].min() - UNKNOWN_PENALTY

        id_to_surface = {piece_id: piece for piece, piece_id in pieces.items()} | {
            processor.unk_id(): UNKNOWN_TEXT.encode()
        }
        id_to_surface |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            is_boundary[pair] = False
        return cls(
            DoubleArrayTrie.build(pieces),
            scores,
            np.array(byte_ids, np.int32),
            processor.unk_id(),
            *byte_view(
                pa.array([id_to_surface.get(piece_id, b"") for piece_id in ids])
            ),
            is_boundary,
        )

    def encode(self, texts: pa.Array) -> Encoded:
        content, offsets = byte_view(texts)
        is_nonempty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][is_nonempty], SPACE_BYTE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_word_start = self.is_seam.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        return encode_by_words(
            content, offsets, np.flatnonzero(is_word_start) + 1, self._encode_words
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        lengths = np.diff(self.surface_bounds)[ids]
        texts = to_binary_array(
            self.surfaces[concat_ranges(self.surface_bounds[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]

    def _encode_words(self, words: pa.Array) -> Encoded:
        content, offsets = byte_view(words)
        ids_by_position = np.empty(len(content), np.int32)
        for first, end in chunk_ranges(offsets, LATTICE_BYTES):
            chunk = slice(offsets[first], offsets[end])
            ids_by_position[chunk] = self._viterbi(
                content[chunk], offsets[first : end + 1] - offsets[first]
            )
        starts = np.flatnonzero(ids_by_position >= 0)
        return ids_by_position[starts], np.searchsorted(starts, offsets)

    def _lattice(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word index, start, end and id of each matching piece and each out-of-vocabulary character."""
        starts = np.flatnonzero(content & 0xC0 != 0x80)
        char_widths = np.diff(starts, append=len(content))
        word_indices = np.searchsorted(offsets, starts, "right") - 1
        is_unknown = np.ones(len(starts), bool)
        edges = []
        for length, char_indices, ids in self.trie.prefixes(
            content, starts, offsets[word_indices + 1]
        ):
            is_unknown[char_indices[char_widths[char_indices] == length]] = False
            edges.append((char_indices, starts[char_indices] + length, ids))
        unknown = np.flatnonzero(is_unknown)
        edges.append(
            (
                unknown,
                starts[unknown] + char_widths[unknown],
                np.full(len(unknown), self.unknown_id),
            )
        )
        char_indices, ends, ids = map(np.concatenate, zip(*edges))
        return word_indices[char_indices], starts[char_indices], ends, ids

    def _viterbi(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id starting at each byte on each word's best path, or -1 if none. Vectorized across words."""
        word_indices, starts, ends, ids = self._lattice(content, offsets)
        relative_ends = (ends - offsets[word_indices]).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )
        order = np.argsort(relative_ends, kind="stable")
        # Offset node ids by the word index so a word's last node is distinct from the next word's first node.
        sources = (starts + word_indices)[order]
        targets = (ends + word_indices)[order]
        starts = starts[order]
        ids = ids[order]
        scores = self.scores[ids]
        first_nodes = offsets + np.arange(len(offsets))

        best_scores = np.full(first_nodes[-1], -np.inf)
        best_scores[first_nodes[:-1]] = 0
        for low, high in pairwise(find_group_offsets(relative_ends[order]).tolist()):
            np.maximum.at(
                best_scores,
                targets[low:high],
                best_scores[sources[low:high]] + scores[low:high],
            )

        # Break ties between a node's incoming edges by taking the last one, which is the longest piece.
        best_edges = np.flatnonzero(
            best_scores[sources] + scores == best_scores[targets]
        )
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, targets[best_edges], best_edges)
        on_path = np.zeros(len(ids), bool)
        edges = backpointers[first_nodes[1:] - 1]
        while len(edges := edges[edges >= 0]):
            on_path[edges] = True
            edges = backpointers[sources[edges]]

        ids_by_position = np.full(len(content), -1, np.int32)
        ids_by_position[starts[on_path]] = ids[on_path]
        needs_fallback = on_path & (ids == self.unknown_id)
        fallback_positions = concat_ranges(
            starts[needs_fallback], (targets - sources)[needs_fallback]
        )
        ids_by_position[fallback_positions] = self.byte_ids[content[fallback_positions]]
        return ids_by_position


def encode_documents(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id`` and ``piece_ids`` for each row, without a shuffle.

    The model is broadcast, and its size depends only on its vocabulary. Long texts are not truncated, and null or empty
    text produces no ids. Ties between segmentations go to the one ending in the longer piece. Null ids and duplicate
    rows pass through. Other columns are ignored. Empty input gives empty output.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts, partial(_encode, broadcast_model), "doc_id bigint, piece_ids array<int>"
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``piece_ids`` and the decoded ``text`` for each row.

    Null ``piece_ids`` decode to an empty string, and control ids produce no text. Null or out-of-vocabulary ids decode
    to ``UNKNOWN_TEXT``, and invalid UTF-8 to the replacement character. Rows of any length are decoded independently,
    including duplicates and rows with a null ``doc_id``. Other columns are dropped, including any existing ``text``
    column. Empty input gives empty output.
    """
    ids = encoded.select(
        col("doc_id").cast("bigint"), col("piece_ids").cast("array<int>")
    )
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        ids,
        partial(_decode, broadcast_model),
        "doc_id bigint, piece_ids array<int>, text string",
    )


def _encode(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        yield {
            "doc_id": batch["doc_id"],
            "piece_ids": lists(*model.value.encode(batch["text"])),
        }


def _decode(model: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["piece_ids"]).fill_null(0).to_numpy()
        )
        for first, end in chunk_ranges(offsets, DECODE_BATCH_IDS):
            piece_ids = batch["piece_ids"][first:end]
            ids = piece_ids.flatten().fill_null(-1).to_numpy()
            texts = model.value.decode(ids, offsets[first : end + 1] - offsets[first])
            yield {
                "doc_id": batch["doc_id"][first:end],
                "piece_ids": piece_ids,
                "text": texts,
            }
