"""Exact top-k retrieval within one index segment, by grouping documents by the query terms they contain.

A document's *mask* records which query terms it contains. Starting from all documents, each term's bitmap splits
every group with AND and AND NOT, leaving one group per distinct mask. A document's score is bounded by the sum of
its terms' maximum impacts, so masks are evaluated in descending order of that upper bound, stopping once it falls
below the k-th best score.
"""

from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import changes, find_group_offsets

WORD_BITS = 64


class MaskGroups(NamedTuple):
    """One sparse bitmap per mask, sorted by descending score upper bound (``maximum``).

    Consecutive ``bounds`` delimit a mask's non-zero bitmap words. ``places`` holds their indices in the dense bitmap
    and ``bits`` holds their values.
    """

    maximum: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    bits: np.ndarray

    def documents(self, start: int, end: int) -> np.ndarray:
        """Return the ids of the documents in mask groups ``start`` (inclusive) to ``end`` (exclusive)."""
        word_slice = slice(self.bounds[start], self.bounds[end])
        set_bits = np.flatnonzero(
            np.unpackbits(
                self.bits[word_slice].astype("<u8").view(np.uint8), bitorder="little"
            )
        )
        return (
            self.places[word_slice][set_bits // WORD_BITS] * WORD_BITS
            + set_bits % WORD_BITS
        )


class Segment:
    """Postings sorted by term and document, each with an *impact*: its score contribution for one query term.

    Document ids range from 0 to ``n_documents`` (exclusive). Postings without a positive impact are dropped.
    """

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> None:
        terms, documents, self._impacts = (
            column[impacts > 0] for column in (terms, documents, impacts)
        )
        offsets = find_group_offsets(terms)
        self._terms = terms[offsets[:-1]]
        self._maxima = np.maximum.reduceat(self._impacts, offsets[:-1])
        n_words = n_documents // WORD_BITS + 1
        self._bitmaps = np.zeros((len(self._terms), n_words), np.uint64)
        self._cells = self._cell(
            np.repeat(np.arange(len(self._terms)), np.diff(offsets)), documents
        )
        bit_values = np.uint64(1) << (self._cells % WORD_BITS).astype(np.uint64)
        np.add.at(self._bitmaps.reshape(-1), self._cells // WORD_BITS, bit_values)

    def search(
        self, terms: np.ndarray, query_tf: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that qualify for the top k and their scores, including ties with the k-th score.

        ``terms`` holds the distinct query terms and ``query_tf`` their frequencies in the query. ``top_scores`` holds
        the current top-k scores in ascending order, with unfilled slots padded with the minimum acceptable score.
        """
        is_indexed = np.isin(terms, self._terms, assume_unique=True)
        rows = np.searchsorted(self._terms, terms[is_indexed])
        query_tf = query_tf[is_indexed]
        groups = self.group_by_mask(rows, self._maxima[rows] * query_tf, top_scores[0])
        documents = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_evaluated = 0
        while n_evaluated < (
            n_eligible := np.count_nonzero(groups.maximum >= top_scores[0])
        ):
            end = min(n_eligible, 2 * n_evaluated + len(top_scores))
            batch_docs = groups.documents(n_evaluated, end)
            batch_scores = self._score(rows, query_tf, batch_docs)
            documents = np.append(documents, batch_docs)
            scores = np.append(scores, batch_scores)
            top_scores = np.sort(np.append(top_scores, batch_scores))[
                -len(top_scores) :
            ]
            n_evaluated = end
        return documents[scores >= top_scores[0]], scores[scores >= top_scores[0]]

    def group_by_mask(
        self, rows: np.ndarray, max_impacts: np.ndarray, min_score: int
    ) -> MaskGroups:
        """Group documents by mask over the given bitmap rows, keeping groups whose upper bound reaches ``min_score``.

        ``min_score`` must be positive. The highest-impact terms are split on first, so groups are pruned early.
        """
        word_indices = np.arange(
            self._bitmaps.shape[1] if max_impacts.sum() >= min_score else 0
        )
        bits = np.full(len(word_indices), ~np.uint64(0))
        max_scores = np.full(len(word_indices), max_impacts.sum())
        mask_ids = np.zeros(len(word_indices), np.int64)
        for term in np.argsort(-max_impacts):
            hit_bits = bits & self._bitmaps[rows[term]][word_indices]
            miss_bits = bits ^ hit_bits
            hits = np.flatnonzero(hit_bits)
            misses = np.flatnonzero(
                (miss_bits != 0) & (max_scores >= min_score + max_impacts[term])
            )
            bits = np.concatenate([hit_bits[hits], miss_bits[misses]])
            word_indices = np.concatenate([word_indices[hits], word_indices[misses]])
            max_scores = np.concatenate(
                [max_scores[hits], max_scores[misses] - max_impacts[term]]
            )
            # Renumber the masks at every step so that a query can have any number of terms.
            mask_ids = np.cumsum(
                changes(np.concatenate([mask_ids[hits], ~mask_ids[misses]]))
            )
        order = np.argsort(-max_scores, kind="stable")
        offsets = find_group_offsets(mask_ids[order])
        return MaskGroups(
            max_scores[order[offsets[:-1]]], offsets, word_indices[order], bits[order]
        )

    def _score(
        self, rows: np.ndarray, query_tf: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        words = self._bitmaps[rows[:, None], documents // WORD_BITS]
        term_idx, doc_idx = np.nonzero(
            (words >> (documents % WORD_BITS).astype(np.uint64)) & np.uint64(1)
        )
        posting_idx = np.searchsorted(
            self._cells, self._cell(rows[term_idx], documents[doc_idx])
        )
        scores = np.zeros(len(documents), np.int64)
        np.add.at(scores, doc_idx, query_tf[term_idx] * self._impacts[posting_idx])
        return scores

    def _cell(self, rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the bit index of each (row, document) pair in the flattened bitmaps."""
        return rows * (self._bitmaps.shape[1] * WORD_BITS) + documents
