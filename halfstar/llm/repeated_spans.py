"""Suffix-array deduplication: remove every long substring that already occurred earlier in the corpus.

A *window* is the first ``min_bytes`` bytes of a suffix. The full suffix array is never materialized:

1. Windows are bucketed by their minimizer, the q-gram with the smallest hash. Identical windows share a bucket, as do
   most adjacent windows, so one compact row represents a whole *run* of consecutive windows.
2. Buckets with a single run need no further work. Only the runs of the other buckets are joined back to their bytes.
3. Each task sorts its buckets' suffixes by bucket-pointer refinement and marks all but the first occurrence of each
   window as duplicates.
4. Buckets too large for one task are salted into parts. The surviving windows are rebucketed by longer q-grams, which
   use more context to separate them, until no bucket is oversized.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    octet_length,
    size,
    struct,
    substring,
    when,
)

from halfstar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    find_group_offsets,
    concat_ranges,
    chunk_ranges,
)
from halfstar.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from halfstar.llm.bucket_refinement import find_shared_prefix_buckets
from halfstar.llm.corpus import WORD_PATTERN, bind_once, with_row_ids
from halfstar.llm.hashing import GOLDEN_GAMMA, uint64_windows, mix
from halfstar.llm.spans import map_gaps, merge_spans, total_length, with_spans
from halfstar.llm.workspace import run_in_workspace
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import get_shuffle_partitions

MIN_BYTES = 100

# Bucket parts target a quarter of the average partition size, with this minimum run count and maximum byte size.
MIN_PART_RUNS = 100
PART_BYTES = 800_000

# Windows per overlapping chunk of a long text, and the approximate size in bytes of a batch of texts.
CHUNK_WINDOWS = 2**16
BATCH_BYTES = 2**16


def find_repeated_spans(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans``, their size ``n_removed``, and ``kept_bytes`` for each row.

    Texts are compared as UTF-8. A byte is removed if it is part of a ``min_bytes``-byte substring that also starts
    earlier, either in a previous document or in the same one, even if the two occurrences overlap. Matches never cross
    document boundaries and are always evaluated against the original input. Null text is treated as empty, and long
    texts are not truncated. Rows with a null or duplicate ``doc_id`` are treated as separate documents, nulls first, so
    the second of two identical rows counts as a duplicate. Other columns are ignored. Empty input gives empty output.
    """
    return _with_repeated_spans(documents, min_bytes).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        total_length(col("spans")).alias("n_removed"),
        _remove_spans("text", whole_characters=False)
        .cast("binary")
        .alias("kept_bytes"),
    )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document, preserving all columns.

    Partially covered characters are removed entirely so the text stays valid UTF-8, and ``n_chars`` is recomputed if
    present. Rows left with no words after removal are dropped. Rows with no repeated spans are returned unchanged.
    """
    is_changed = size("spans") > 0
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    remaining_text = explode(
        array(when(is_changed, _remove_spans("row.text", whole_characters=True)))
    ).alias("rest")
    deduplicated = _with_repeated_spans(documents, min_bytes).select(
        "row", "spans", remaining_text
    )
    filtered = deduplicated.filter(~is_changed | col("rest").rlike(WORD_PATTERN))
    return filtered.withColumn(
        "row", when(is_changed, updated_row).otherwise(col("row"))
    ).select("row.*")


def _with_repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("min_bytes must be positive")
    rows = with_row_ids(documents)
    return with_spans(
        rows,
        run_in_workspace(
            lambda rows: merge_spans(_find_duplicate_windows(rows, width)), rows
        ),
    )


def _find_duplicate_windows(rows: DataFrame, width: int) -> DataFrame:
    """Return the spans of all runs of windows that have an earlier occurrence."""
    texts = (
        rows.selectExpr("row_id", "binary(text) AS content")
        .filter(F.length("content") >= width)
        .selectExpr(
            "*",
            f"explode(sequence(0, length(content) - {width}, {CHUNK_WINDOWS})) AS start",
        )
        .selectExpr(
            "row_id",
            "start",
            f"substring(content, start + 1, {CHUNK_WINDOWS + width - 1}) AS content",
        )
    )
    duplicate_spans = []
    for level, q in enumerate(
        chain([-(-width // 4), width - width // 8], repeat(width))
    ):
        refined = run_in_workspace(
            partial(_refine_level, width=width, q=q, level=level), texts
        )
        duplicate_spans.append(
            refined.filter("content IS NULL").select("row_id", "start", "end")
        )
        texts = refined.filter("content IS NOT NULL").select(
            "row_id", "start", "content"
        )
        if not texts.count():
            return reduce(DataFrame.unionByName, duplicate_spans)


def _find_candidate_runs(texts: DataFrame, width: int, q: int) -> DataFrame:
    """Collect each text's ``runs`` that share a bucket with another run, along with the bucket's part count.

    Both sides of the join are materialized so that Spark can split a skewed bucket across many tasks.
    """
    schema = "row_id bigint, start int, bucket bigint, skip int, n_windows int"
    runs = materialize(
        map_batches(texts, partial(_assign_initial_buckets, width, q), schema)
    )
    shared_buckets = materialize(
        runs.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    )
    runs_per_partition = (
        shared_buckets.agg(F.sum("n")).first()[0] or 0
    ) // get_shuffle_partitions(texts.sparkSession)
    runs_per_part = min(
        max(MIN_PART_RUNS, runs_per_partition // 4), max(4, PART_BYTES // (2 * width))
    )
    n_parts = ceil(col("n") / runs_per_part).alias("n_parts")
    return (
        runs.join(shared_buckets, "bucket")
        .repartition("row_id", "start")
        .groupBy("row_id", "start")
        .agg(collect_list(struct("bucket", "skip", "n_windows", n_parts)).alias("runs"))
    )


def _refine_level(texts: DataFrame, width: int, q: int, level: int) -> DataFrame:
    """Return duplicate spans (null ``content``) and unresolved spans that need another pass (with ``content``)."""
    candidates = run_in_workspace(
        partial(_find_candidate_runs, width=width, q=q), texts
    )
    runs = texts.join(candidates, ["row_id", "start"]).select(
        "row_id", "start", "content", inline("runs")
    )
    salted = runs.selectExpr(
        f"xxhash64(bucket, pmod(xxhash64({level}, row_id, start + skip), n_parts)) AS part",
        "n_parts > 1 AS is_partial",
        "row_id",
        "start + skip AS start",
        f"substring(content, skip + 1, n_windows + {width - 1}) AS content",
    )
    partitioned = salted.repartition(
        get_shuffle_partitions(texts.sparkSession), "part"
    ).sortWithinPartitions("part")
    return map_batches(
        partitioned,
        partial(_refine_parts, width),
        "row_id bigint, start int, end int, content binary",
    )


def _assign_initial_buckets(width: int, q: int, batches: Batches) -> Iterator[Columns]:
    """Emit one row per run of windows with the same minimizer. ``skip`` is the run's byte offset within its text."""
    for batch in split_batches(batches, "content", 64 * BATCH_BYTES):
        content, offsets = byte_view(batch["content"])
        chunk_runs = [
            _find_minimizer_runs(content, offsets[first : end + 1], width, q)
            for first, end in chunk_ranges(offsets, BATCH_BYTES)
        ]
        starts, n_windows, buckets = map(np.concatenate, zip(*chunk_runs))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        yield {
            "row_id": batch["row_id"].take(text_indices),
            "start": batch["start"].take(text_indices),
            "bucket": buckets.view(np.int64),
            "skip": starts - offsets[text_indices],
            "n_windows": n_windows,
        }


def _find_minimizer_runs(
    content: np.ndarray, offsets: np.ndarray, width: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and bucket of each run in the texts delimited by ``offsets``."""
    content = content[offsets[0] : offsets[-1]]
    hashes = mix(uint64_windows(content) & np.uint64(256 ** min(q, 8) - 1))
    for step in _doubling_steps(min(q, 8), q):
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * step)) + hashes[step:]

    # Pack the position into the low bits so the minimum also gives its location and ties go to the leftmost q-gram.
    position_mask = np.uint64(2**24 - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, width - q + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    window_starts = concat_ranges(
        offsets[:-1] - offsets[0], np.diff(offsets) - (width - 1)
    )
    run_offsets = find_group_offsets(minimizers[window_starts])
    starts = window_starts[run_offsets[:-1]]
    return (
        starts + offsets[0],
        np.diff(run_offsets),
        hashes[minimizers[starts] & position_mask],
    )


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    while step := min(length, target_length - length):
        yield step
        length += step


def _refine_parts(width: int, batches: Batches) -> Iterator[Columns]:
    for batch, part_offsets in rebatch_by_key(batches, "part"):
        content, offsets = byte_view(batch["content"])
        row_ids = batch["row_id"].to_numpy()
        starts = batch["start"].to_numpy()
        is_duplicate = np.zeros(len(content), bool)
        for first_part, end_part in chunk_ranges(offsets[part_offsets], BATCH_BYTES):
            first = part_offsets[first_part]
            end = part_offsets[end_part]
            duplicates = _find_duplicate_positions(
                content,
                offsets[first : end + 1],
                row_ids[first:end],
                starts[first:end],
                width,
            )
            is_duplicate[duplicates] = True
        in_split_bucket = np.zeros(len(content), bool)
        partial_runs = np.flatnonzero(
            batch["is_partial"].to_numpy(zero_copy_only=False)
        )
        in_split_bucket[
            concat_ranges(
                offsets[partial_runs], np.diff(offsets)[partial_runs] - (width - 1)
            )
        ] = True

        for mask, with_content in (
            (is_duplicate, False),
            (in_split_bucket & ~is_duplicate, True),
        ):
            span_starts, lengths = _mask_to_spans(mask, offsets, width)
            run_indices = np.searchsorted(offsets, span_starts, "right") - 1
            doc_offsets = starts[run_indices] + span_starts - offsets[run_indices]
            span_content = pa.nulls(len(run_indices))
            if with_content:
                span_content = to_binary_array(
                    content[concat_ranges(span_starts, lengths)],
                    lengths_to_offsets(lengths),
                )
            yield {
                "row_id": row_ids[run_indices],
                "start": doc_offsets,
                "end": doc_offsets + lengths,
                "content": span_content,
            }


def _find_duplicate_positions(
    content: np.ndarray,
    offsets: np.ndarray,
    row_ids: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the positions of windows that duplicate an earlier one, among the runs delimited by ``offsets``."""
    base, offsets = offsets[0], offsets - offsets[0]
    suffixes, buckets = find_shared_prefix_buckets(
        content[base : base + offsets[-1]], offsets, width
    )
    run_order_keys = (
        (np.unique(row_ids, return_inverse=True)[1] << 32) + starts - offsets[:-1]
    )
    order_keys = np.repeat(run_order_keys, np.diff(offsets))[suffixes] + suffixes
    bucket_offsets = find_group_offsets(buckets)
    earliest_keys = np.repeat(
        np.minimum.reduceat(order_keys, bucket_offsets[:-1]), np.diff(bucket_offsets)
    )
    return base + suffixes[order_keys > earliest_keys]


def _mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and byte length of each contiguous range of flagged windows, split at run boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    return starts, np.flatnonzero(mask & ~is_continuation[1:]) - starts + width


def _remove_spans(text: str, whole_characters: bool) -> Column:
    """Return the given text column with its ``spans`` removed."""

    def concat_gaps(content: Column) -> Column:
        def align_to_char(position: Column, direction: int) -> Column:
            if not whole_characters:
                return position
            candidates = array(
                *(position + direction * distance for distance in range(4))
            )
            return F.filter(
                candidates,
                lambda pos: ~substring(content, pos + 1, 1).between(b"\x80", b"\xbf"),
            )[0]

        def extract_gap(start: Column, end: Column) -> Column:
            return substring(
                content,
                align_to_char(start, 1) + 1,
                align_to_char(end, -1) - align_to_char(start, 1),
            ).cast("string")

        return concat_ws("", map_gaps(col("spans"), F.length(content), extract_gap))

    return bind_once(col(text).cast("binary"), concat_gaps)
