"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using T-occurrence search.

1. Deduplicate documents with identical shingle sets, keeping the first as the representative.
2. Apply a prefix filter in hash order, which prunes most documents as having too little overlap to match any other.
3. Fully index the remaining candidates, and sort each document's inverted lists by length.
4. ``cell_search`` groups the documents that share a short list and finds each one's matches with DivideSkip.

Shingles are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, sort_array, struct

from halfstar.llm.arrays import lengths_to_offsets, changes, lists
from halfstar.llm.batches import Batches, Columns, map_batches, split_batches
from halfstar.llm.cell_search import CellSearch
from halfstar.llm.cells import meets_threshold
from halfstar.llm.components import relabel
from halfstar.llm.corpus import with_row_ids, exclude_rows
from halfstar.llm.hashing import GOLDEN_GAMMA, word_fingerprints
from halfstar.llm.workspace import run_in_workspace
from halfstar.operators.joins import Salting
from halfstar.storage.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = Fraction(4, 5)

# Extend the minimal filter prefix by this fraction of the set size. The required overlap grows by the same amount.
PREFIX_SURPLUS = Fraction(1, 10)

BATCH_BYTES = 2**20


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for a component's first row) for each row.

    A document's shingle set contains its n-grams of ``shingle_words`` words, ASCII-lowercased; a shorter text is a
    single shingle. Two documents are linked if the exact Jaccard similarity of their sets is at least ``threshold``.
    Each connected component of these links is identified by its smallest ``doc_id``.

    Null or blank texts have an empty set and match nothing. Long texts are never truncated. Rows with a null or
    duplicate ``doc_id`` are treated as separate documents, and null ids sort first. Other columns are ignored, and
    empty input produces an empty result.
    """
    return _cluster_documents(
        with_row_ids(documents), shingle_words, _to_fraction(threshold)
    ).drop("row_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as ``kept``, with all their columns."""
    rows = with_row_ids(documents)
    return exclude_rows(
        rows,
        _cluster_documents(rows, shingle_words, _to_fraction(threshold)).filter(
            "NOT kept"
        ),
    )


def find_duplicate_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction | float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the links used by ``find_near_duplicates``: ``doc_id``, an earlier ``other_id`` and their ``similarity``.

    A document with the same shingle set as an earlier one is linked only to the first occurrence. All links between
    these representatives are listed, which for a large cluster is far more expensive than finding its component.
    """

    def build_links(documents: DataFrame) -> DataFrame:
        summaries, duplicates, search = _prepare_search(
            with_row_ids(documents), shingle_words, _to_fraction(threshold)
        )
        links = search.links().unionByName(
            duplicates.selectExpr("row_id", "component AS other_id", "1D AS similarity")
        )
        other_ids = summaries.selectExpr("row_id AS other_id", "doc_id AS other")
        links_with_ids = links.join(summaries, "row_id").join(other_ids, "other_id")
        return links_with_ids.selectExpr("doc_id", "other AS other_id", "similarity")

    return run_in_workspace(build_links, documents)


def _to_fraction(threshold: Fraction | float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_documents(
    rows: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def build_clusters(rows: DataFrame) -> DataFrame:
        summaries, duplicates, search = _prepare_search(rows, shingle_words, threshold)
        components = search.components()
        labels = components.unionByName(relabel(duplicates, "component", components))
        assignments = labels.join(
            summaries.selectExpr("row_id AS component", "doc_id AS component_id"),
            "component",
        )
        return summaries.join(assignments, "row_id", "left").selectExpr(
            *("row_id", "doc_id", "size AS n_shingles"),
            *(
                "if(component IS NULL, doc_id, component_id) AS component_id",
                "component IS NULL AS kept",
            ),
        )

    return run_in_workspace(build_clusters, rows)


def _prepare_search(
    rows: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, CellSearch]:
    """Return the per-row set summaries, the rows with duplicate sets, and a search over the remaining candidates."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "expected at least one word to a shingle, and a threshold above 0 and up to 1"
        )
    schema = (
        "row_id bigint, doc_id bigint, size bigint, digest binary, prefix array<bigint>"
    )
    summaries = materialize(
        map_batches(
            rows.drop("row"), partial(_summarize_sets, shingle_words, threshold), schema
        )
    )
    duplicates = materialize(_find_duplicate_sets(summaries))
    candidates = materialize(
        _apply_prefix_filter(summaries, threshold).join(
            duplicates, "row_id", "left_anti"
        )
    )
    texts = rows.select("row_id", "text").join(
        candidates.hint("shuffle_hash"), "row_id", "left_semi"
    )
    return (
        summaries,
        duplicates,
        CellSearch(_rank_shingles(texts, shingle_words), threshold),
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text."""
    word_hashes, offsets = word_fingerprints(texts)
    ngrams = [word_hashes]
    for length in range(1, shingle_words):
        ngrams.append(ngrams[-1][:-1] * GOLDEN_GAMMA + word_hashes[length:])
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        length = max(1, min(shingle_words, end - start))
        shingles = np.sort(ngrams[length - 1][start : end - length + 1].view(np.int64))
        shingle_sets.append(shingles[changes(shingles)])
    return shingle_sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return lists(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def _summarize_sets(
    shingle_words: int, threshold: Fraction, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        sizes = [len(shingles) for shingles in shingle_sets]
        prefix_lengths = [
            size - ceil(threshold * size) + ceil(PREFIX_SURPLUS * size)
            for size in sizes
        ]
        yield {
            "row_id": batch["row_id"],
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ],
            "prefix": _to_list_array(
                [
                    shingles[:length]
                    for shingles, length in zip(shingle_sets, prefix_lengths)
                ]
            ),
        }


def _list_shingles(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        yield {
            "row_id": batch["row_id"],
            "shingles": _to_list_array(
                _build_shingle_sets(batch["text"], shingle_words)
            ),
        }


def _find_duplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return the rows whose shingle set duplicates an earlier row's, with the first occurrence as ``component``."""
    non_empty = summaries.filter("size > 0").select("row_id", "digest")
    groups = non_empty.groupBy("digest").agg(
        F.min("row_id").alias("component"), count("*").alias("n")
    )
    members = non_empty.join(materialize(groups.filter("n > 1")), "digest")
    return members.filter("row_id > component").select("row_id", "component")


def _apply_prefix_filter(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate rows. The prefixes of two matching sets overlap by at least the smaller prefix surplus."""
    prefixes = summaries.select("row_id", explode("prefix").alias("shingle"))
    shingle_counts = prefixes.groupBy("shingle").agg(
        F.min("row_id").alias("row_id"), count("*").alias("n")
    )
    unshared_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("row_id")
        .agg(count("*").alias("n_unshared"))
    )
    prefix_lengths = summaries.filter("size > 0").select(
        "row_id", "size", F.size("prefix").alias("length")
    )
    has_min_overlap = meets_threshold(
        expr("length - coalesce(n_unshared, 0)"), PREFIX_SURPLUS * threshold, "size"
    )
    return (
        prefix_lengths.join(unshared_counts, "row_id", "left")
        .filter(has_min_overlap)
        .select("row_id")
    )


def _rank_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's set ``size`` and the ``shingles`` it shares with other rows, sorted from rarest to commonest."""
    schema = "row_id bigint, shingles array<bigint>"
    shingle_sets = materialize(
        map_batches(texts, partial(_list_shingles, shingle_words), schema)
    )
    postings = shingle_sets.select(
        "row_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = materialize(
        postings.groupBy("shingle").agg(count("*").alias("n")).filter("n > 1")
    )
    salting = Salting.of_counts(frequencies, "shingle")
    shared_postings = salting.join(
        salting.spread(postings), frequencies, "inner"
    ).repartition("row_id")
    sorted_shingles = sort_array(collect_list(struct("n", "shingle")))["shingle"]
    return materialize(
        shared_postings.groupBy("row_id", "size").agg(sorted_shingles.alias("shingles"))
    )
