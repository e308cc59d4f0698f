"""Mixture-controlled sequence packing: every training window contains the sources in their target proportions.

Each source is a token queue with its documents in a seeded random order. Deficit round-robin interleaves the queues
into one stream, which is split into windows. Each queue is distributed across many tasks, so a large source is not a
bottleneck: a task only needs the schedules and its documents' positions within their queue.

There can be any number of sources without an explicit weight. They are merged hierarchically in small groups, each with
its own round-robin schedule. Every source therefore tracks its own deficit and only needs its *route*: the token counts
of its siblings at each level of the hierarchy.
"""

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    find_group_offsets,
    lists,
    concat_ranges,
)
from halfstar.llm.batches import Batches, Columns, map_batches, split_batches
from halfstar.llm.corpus import null_to_empty, source_key
from halfstar.llm.round_robin import TokenRuns, Schedule
from halfstar.llm.tokenizing import batch_tokenizer
from halfstar.llm.workspace import run_in_workspace
from halfstar.operators.ordering import add_row_numbers
from halfstar.sources.tables import create_local_table
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import get_shuffle_partitions

WINDOW = 2048
END_ID = 1
PAD_ID = 0

# Number of queues merged per group.
GROUP_QUEUES = 32

SHARD = ["source_key", "shard"]
SHARDS_PER_PARTITION = 4
BATCH_BYTES = 2**22

# Binary encoding of the token IDs in ``token_bytes``.
ID_TYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    weights: Mapping[str | None, float] | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of packed sequences. Only the last is shorter than ``window``.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and ``token_bytes``: token IDs as little-endian 32-bit integers.

    ``weights`` maps each source to its target share of tokens. Unlisted sources and the null source split the weight of
    the ``None`` key (zero by default) in proportion to their sizes. No tokens are dropped: when a source is exhausted
    the others take over its share, and zero-weight sources come last. Without weights, sources are therefore mixed in
    their corpus-wide proportions and none is exhausted early.

    Every row is packed regardless of length, including duplicates and rows with a null ID. ``end_id`` is appended to
    each document, so a null or empty text yields only that token. The result is independent of row order and
    partitioning. Other columns are ignored, and empty input produces no pieces.
    """
    weights = weights or {}
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    stored_type = np.min_scalar_type(max(batch_tokenizer(definition).n_ids - 1, end_id))
    texts = documents.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "source", "text").alias("draw"),
        null_to_empty("text").alias("text"),
    )
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, stored_type
    )
    schema = "doc_id bigint, source string, draw bigint, doc_tokens bigint, ids binary"
    tokens = run_in_workspace(lambda df: map_batches(df, tokenize, schema), texts)

    named_sources = sorted(name for name in weights if name is not None)
    sources = run_in_workspace(
        lambda df: _assign_source_routes(df, named_sources), tokens
    )
    queue_sizes = dict(sources.groupBy("queue").sum("total").collect())
    totals = [queue_sizes.get(queue, 0) for queue in range(len(named_sources) + 1)]
    schedule = Schedule.plan(
        totals, [weights.get(name, 0) for name in [None, *named_sources]], window
    )
    return map_batches(
        _assign_source_positions(tokens, sources),
        partial(_cut, schedule, window, stored_type),
        "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, token_bytes binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = PAD_ID
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets``, ``doc_ids`` and ``input_ids``.

    A short sequence is padded to ``window`` unless its length is a power of two. ``pieces`` must come from a single
    ``pack_documents`` run with the same window, so no piece is null, empty, duplicated or longer than the window. A
    null ``doc_id`` is preserved, other columns are ignored, and empty input produces no sequences.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_bytes"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return map_batches(
        sequences.select(
            "sequence_id",
            "n_tokens",
            "pieces.offset",
            "pieces.doc_id",
            "pieces.token_bytes",
        ),
        partial(_pad_sequences, window, pad_id),
        "sequence_id bigint, n_tokens bigint, piece_offsets array<bigint>, doc_ids array<bigint>, input_ids array<int>",
    )


def _tokenize(
    definition: Broadcast, end_id: int, stored_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    tokenizer = batch_tokenizer(definition.value)
    for batch in split_batches(batches, "text", BATCH_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        ids_with_eos = to_binary_array(
            np.insert(ids.astype(stored_type), offsets[1:], end_id),
            lengths_to_offsets(lengths),
        )
        yield {name: batch[name] for name in ("doc_id", "source", "draw")} | {
            "doc_tokens": lengths,
            "ids": ids_with_eos,
        }


def _assign_source_routes(tokens: DataFrame, named_sources: list[str]) -> DataFrame:
    """Return each ``source_key``'s token ``total``, its index ``line``, and the ``route`` to its top-level ``queue``.

    Named sources get their own top-level queues, numbered from 1. All other sources are merged into queue 0.
    """
    queues = create_local_table(
        tokens.sparkSession,
        list(enumerate(named_sources, 1)),
        "queue bigint, source string",
    )
    sizes = (
        tokens.groupBy("source")
        .agg(F.sum("doc_tokens").alias("total"))
        .join(queues, "source", "left")
    )
    sizes = materialize(
        sizes.select(source_key(), "total", expr("coalesce(queue, 0) AS queue"))
    )
    numbered = add_row_numbers(sizes, ["queue", desc("total"), "source_key"], "line")
    indexed_sources = materialize(numbered.withColumn("line", col("line") - 1))
    unnamed_sources = indexed_sources.filter("queue = 0")
    return indexed_sources.join(
        _build_routes(unnamed_sources, unnamed_sources.count()), "line", "left"
    )


def _build_routes(nodes: DataFrame, n_lines: int) -> DataFrame:
    """Build each zero-based ``line``'s ``route``: per level, its ``queue`` in its group and the group's ``totals``."""
    if n_lines <= 1:
        return nodes.selectExpr(
            "line",
            "cast(array() AS array<struct<queue int, totals array<bigint>>>) AS route",
        )
    totals = sort_array(collect_list(struct("line", "total")))["total"].alias("totals")
    groups = nodes.groupBy(expr(f"line div {GROUP_QUEUES} AS group")).agg(
        totals, F.sum("total").alias("total")
    )
    groups = materialize(groups.withColumnRenamed("group", "line"))
    parent_routes = groups.join(
        _build_routes(groups, math.ceil(n_lines / GROUP_QUEUES)), "line"
    )
    return parent_routes.selectExpr(
        "line", "route", "totals", "posexplode(totals) AS (queue, total)"
    ).selectExpr(
        f"line * {GROUP_QUEUES} + queue AS line",
        "array_prepend(route, struct(queue, totals)) AS route",
    )


def _assign_source_positions(tokens: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's source route and token ``position`` within its source. Shards are ranges of ``draw``."""
    shard_bits = (
        SHARDS_PER_PARTITION * get_shuffle_partitions(tokens.sparkSession)
    ).bit_length()
    sharded = tokens.select(
        "*", source_key(), shiftright("draw", 64 - shard_bits).alias("shard")
    )
    shard_sizes = sharded.groupBy(SHARD).agg(F.sum("doc_tokens").alias("n"))
    shard_start = F.sum("n").over(
        Window.partitionBy("source_key").orderBy("shard")
    ) - col("n")
    shard_window = (
        Window.partitionBy(SHARD)
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        col("shard_start") + F.sum("doc_tokens").over(shard_window) - col("doc_tokens")
    )
    joined = sharded.join(
        shard_sizes.withColumn("shard_start", shard_start).join(sources, "source_key"),
        SHARD,
        "left",
    )
    return joined.select(
        "doc_id", "source", "line", "route", "queue", position.alias("position"), "ids"
    )


def _cut(
    top: Schedule, window: int, stored_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    """Map each run of adjacent documents through its source's route, splitting at round-robin turn and window ends."""
    window_schedule = Schedule.plan([top.totals.sum()], [1], window)

    @lru_cache(maxsize=1024)
    def get_group_schedule(*totals: int) -> Schedule:
        """Return a group's schedule, with a round length equal to the group's share of a window."""
        return Schedule.plan(
            totals, totals, top.first_quantum(0) * sum(totals) / top.totals[0]
        )

    for batch in split_batches(batches, "ids", BATCH_BYTES):
        data, doc_offsets = byte_view(batch["ids"])
        ids = data.view(stored_type).astype(ID_TYPE)
        doc_offsets = doc_offsets // stored_type.itemsize
        positions = batch["position"].to_numpy()
        placed_runs = []
        for start, end in pairwise(
            find_group_offsets(batch["line"].to_numpy(), positions - doc_offsets[:-1])
        ):
            runs = TokenRuns(
                positions[start:end], np.diff(doc_offsets[start : end + 1])
            )
            for level in batch["route"][start].as_py() or []:
                runs = get_group_schedule(*level["totals"]).place(level["queue"], runs)
            placed_runs.append(
                window_schedule.place(0, top.place(batch["queue"][start].as_py(), runs))
            )

        stream_positions, lengths = np.concatenate(placed_runs, axis=1)
        piece_offsets = lengths_to_offsets(lengths)
        doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
        sequence_ids, sequence_offsets = np.divmod(stream_positions, window)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "source": batch["source"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "token_bytes": to_binary_array(ids, piece_offsets),
        }


def _pad_sequences(window: int, pad_id: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        offsets = lengths_to_offsets(np.where(lengths & (lengths - 1), window, lengths))
        padded = np.full(offsets[-1], pad_id, np.int32)
        padded[concat_ranges(offsets[:-1], lengths)] = byte_view(
            batch["token_bytes"].flatten()
        )[0].view(ID_TYPE)
        yield {
            "sequence_id": batch["sequence_id"],
            "n_tokens": lengths,
            "piece_offsets": batch["offset"],
            "doc_ids": batch["doc_id"],
            "input_ids": lists(padded, offsets),
        }
