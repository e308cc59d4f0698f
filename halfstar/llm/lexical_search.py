"""Top-k lexical search with BM25, scored in integer arithmetic so that results are exactly reproducible.

Query items are processed in blocks of bounded size. For each block, one pass over the texts writes the postings of its
terms to *segments* of a few thousand documents, from which Spark aggregates the corpus statistics. Each task then
searches its own segments using ``presence_masks``. Only counts and per-task top-k lists are shuffled, so neither
frequent terms nor large groups of duplicates cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
)

from halfstar.llm.arrays import to_binary_array, lengths_to_offsets, byte_view
from halfstar.llm.batches import Batches, Columns, map_batches, split_batches
from halfstar.llm.corpus import ascii_lower, with_row_ids
from halfstar.llm.presence_masks import Segment
from halfstar.llm.workspace import run_in_workspace
from halfstar.operators.ordering import add_running_sums
from halfstar.sources.tables import create_local_table
from halfstar.storage.scratch import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Maximum total size of a block's items, excluding the last one. Each block is broadcast to every executor.
BLOCK_BYTES = 2**20

# A segment is flushed when it reaches either limit.
SEGMENT_DOCUMENTS = 2**12
SEGMENT_POSTINGS = 2**20

BATCH_BYTES = 2**21

SEGMENTS = (
    "row_ids array<bigint>, doc_ids array<bigint>, lengths array<bigint>, "
    "terms array<int>, n_postings array<int>, documents binary, frequencies binary"
)
HITS = "item_row bigint, item_id bigint, row_id bigint, doc_id bigint, score bigint"
RANKING = "item_id bigint, rank int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths, and length normalization ``b`` in hundredths.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has the weight
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has the normalized length
    ``m = 100 - b + b * n * N div L``, and scores ``w * (10^9 * tf div (1000 * tf + k1 * m))`` for a term with
    frequency ``tf``.
    """

    k1: int = 8
    b: int = 75


def search(
    documents: DataFrame, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``.

    ``items`` has the columns ``item_id`` and ``text``. Text is ASCII-lowercased, a query term counts once for each
    occurrence in the item, and ties are broken by ascending ``doc_id``, nulls first.

    Null or empty texts have no terms: such documents are excluded from statistics and results, and such items produce
    no rows. Long texts are never truncated. Each row is a separate document or item, even if it is a duplicate or has a
    null id. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or scoring.k1 < 0 or not 0 <= scoring.b <= 100:
        raise ValueError(
            "expected a positive k, a k1 that is not negative, and a b from 0 to 100"
        )
    spark = documents.sparkSession
    texts = with_row_ids(documents).drop("row")
    blocks = _build_query_blocks(items)
    rankings = [
        run_in_workspace(
            partial(_search_block, k=k, scoring=scoring),
            texts,
            blocks.filter(col("block") == block_id),
        )
        for (block_id,) in blocks.select("block").distinct().collect()
    ]
    return reduce(
        DataFrame.unionByName, rankings, create_local_table(spark, [], RANKING)
    )


class _CorpusStatistics(NamedTuple):
    n_documents: int
    n_terms: int
    weights: np.ndarray


def _build_query_blocks(items: DataFrame) -> DataFrame:
    """Return ``item_row``, ``item_id``, ``terms`` and the assigned ``block`` for each item with at least one term."""
    rows = with_row_ids(items.select(col("item_id").alias("doc_id"), "text")).drop(
        "row"
    )
    queries = add_running_sums(
        rows, ["row_id"], {"n_bytes": octet_length("text")}
    ).select(
        col("row_id").alias("item_row"),
        col("doc_id").alias("item_id"),
        regexp_extract_all(ascii_lower(col("text")), lit(TERM), 0).alias("terms"),
        expr(f"(n_bytes - octet_length(text)) div {BLOCK_BYTES} AS block"),
    )
    return materialize(queries.filter("size(terms) > 0"))


def _search_block(
    texts: DataFrame, block: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    items = block.toArrow()
    terms = items["terms"].combine_chunks()
    encoded = terms.flatten().cast(pa.binary()).dictionary_encode()
    term_ids_by_item = np.split(
        encoded.indices.to_numpy(),
        lengths_to_offsets(terms.value_lengths().to_numpy())[1:-1],
    )
    item_keys = zip(items["item_row"].to_pylist(), items["item_id"].to_pylist())
    queries = {
        key: np.unique(term_ids, return_counts=True)
        for key, term_ids in zip(item_keys, term_ids_by_item)
    }

    segments = materialize(
        map_batches(
            texts, partial(_build_segments, sc.broadcast(encoded.dictionary)), SEGMENTS
        )
    )
    shared = sc.broadcast(
        (queries, _compute_statistics(segments, len(encoded.dictionary)))
    )
    hits = map_batches(segments, partial(_search_segments, shared, k, scoring), HITS)
    rank = row_number().over(
        Window.partitionBy("item_row").orderBy(desc("score"), "row_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _compute_statistics(segments: DataFrame, vocab_size: int) -> _CorpusStatistics:
    doc_lengths = segments.select(explode("lengths").alias("n"))
    n_documents, n_terms = doc_lengths.selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    ).first()
    idf_table = (
        segments.selectExpr("inline(arrays_zip(terms, n_postings)) AS (term, n)")
        .groupBy("term")
        .agg(
            expr(
                f"floor(1000 * ln({2 * n_documents + 2}D / (2 * sum(n) + 1))) AS weight"
            )
        )
        .toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return _CorpusStatistics(n_documents, n_terms, weights)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat binary array of terms and the term count of each text."""
    text_bytes, offsets = byte_view(pc.ascii_lower(texts))
    in_term = _IS_TERM_BYTE.take(text_bytes)
    continues_term = np.zeros(len(text_bytes) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    lengths = np.flatnonzero(in_term & ~continues_term[1:]) + 1 - starts
    return to_binary_array(text_bytes[in_term], lengths_to_offsets(lengths)), np.diff(
        np.searchsorted(starts, offsets)
    )


def _build_segments(vocabulary: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield one row per segment. Postings are packed with the term id in the high 32 bits, the document in the low."""
    doc_metadata, postings, frequencies = [], [], []

    def serialize_segment() -> Columns:
        packed = np.concatenate(postings)
        order = np.argsort(packed, kind="stable")
        term_ids, n_postings = np.unique(packed >> 32, return_counts=True)
        return {
            name: [column]
            for name, column in zip(
                ("row_ids", "doc_ids", "lengths"), zip(*doc_metadata)
            )
        } | {
            "terms": [term_ids.tolist()],
            "n_postings": [n_postings.tolist()],
            "documents": [packed[order].astype("<u4").tobytes()],
            "frequencies": [np.concatenate(frequencies)[order].astype("<u4").tobytes()],
        }

    for batch in split_batches(batches, "text", BATCH_BYTES):
        terms, lengths = _split_terms(batch["text"])
        term_ids = (
            pc.index_in(terms, vocabulary.value)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        doc_indices = np.repeat(np.arange(len(batch)) + len(doc_metadata), lengths)
        packed, counts = np.unique(
            (term_ids << 32 | doc_indices)[term_ids >= 0], return_counts=True
        )
        doc_metadata += zip(
            batch["row_id"].to_pylist(), batch["doc_id"].to_pylist(), lengths.tolist()
        )
        postings.append(packed)
        frequencies.append(counts)
        if (
            len(doc_metadata) >= SEGMENT_DOCUMENTS
            or sum(map(len, postings)) >= SEGMENT_POSTINGS
        ):
            yield serialize_segment()
            doc_metadata, postings, frequencies = [], [], []
    if doc_metadata:
        yield serialize_segment()


def _load_segment(
    segment_row: pa.StructScalar, statistics: _CorpusStatistics, scoring: Bm25
) -> Segment:
    lengths, terms, n_postings = (
        segment_row[name].values.to_numpy()
        for name in ("lengths", "terms", "n_postings")
    )
    doc_indices = np.frombuffer(segment_row["documents"].as_buffer(), "<u4").astype(
        np.int64
    )
    tf = np.frombuffer(segment_row["frequencies"].as_buffer(), "<u4").astype(np.int64)
    # Use Python ints: the product can overflow 64 bits in a large corpus, although the quotient cannot.
    scaled_lengths = (
        lengths.astype(object)
        * (scoring.b * statistics.n_documents)
        // max(statistics.n_terms, 1)
    )
    length_norms = 100 - scoring.b + scaled_lengths.astype(np.int64)
    terms = np.repeat(terms, n_postings)
    impacts = statistics.weights[terms] * (
        10**9 * tf // (1000 * tf + scoring.k1 * length_norms[doc_indices])
    )
    return Segment(terms, doc_indices, impacts, len(lengths))


def _search_segments(
    shared: Broadcast, k: int, scoring: Bm25, batches: Batches
) -> Iterator[Columns]:
    """Yield each item's top-k hits across a task's segments. Earlier hits raise the threshold for later segments."""
    queries, statistics = shared.value
    top_k_by_item: dict[tuple, list[tuple]] = {key: [] for key in queries}
    for segment_row in (row for batch in batches for row in batch.to_struct_array()):
        segment = _load_segment(segment_row, statistics, scoring)
        row_ids, doc_ids = (
            segment_row["row_ids"].values.to_numpy(),
            segment_row["doc_ids"].as_py(),
        )
        for key, top_k in top_k_by_item.items():
            top_scores = np.array(
                [1] * (k - len(top_k)) + [score for *_, score in reversed(top_k)]
            )
            matches, scores = segment.search(*queries[key], top_scores)
            top_indices = np.lexsort((row_ids[matches], -scores))[:k]
            top_k += [
                (row_ids[i], doc_ids[i], score)
                for i, score in zip(matches[top_indices], scores[top_indices])
            ]
            top_k[:] = sorted(top_k, key=lambda hit: (-hit[2], hit[0]))[:k]
    if hits := [(*key, *hit) for key, top_k in top_k_by_item.items() for hit in top_k]:
        yield dict(
            zip(
                ("item_row", "item_id", "row_id", "doc_id", "score"),
                map(list, zip(*hits)),
            )
        )
