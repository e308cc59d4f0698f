"""64-bit hash keys for word n-grams, and exact n-gram counts over a corpus.

A symbol is either a word (with ASCII letters lowercased) or the end-of-text marker. An n-gram's key is the XOR of its
symbols' fingerprints, each rotated by its distance from the end, so it can be extended on either side. An n-gram that
crosses a text boundary contains an end-of-text marker, which never occurs in a frequent context.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, shiftleft, shiftrightunsigned

from halfstar.llm.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from halfstar.llm.hashing import MIX_MULTIPLIER_1, word_fingerprints
from halfstar.llm.key_filter import KeyFilter
from halfstar.llm.key_index import KeyIndex
from halfstar.llm.packets import PacketCodec, deliver, argsort_by_shard
from halfstar.storage.sizes import get_shuffle_partitions

# The key of the empty context, and the end-of-text marker.
ROOT = 0
END_SYMBOL = int(MIX_MULTIPLIER_1.view(np.int64))

# Approximate maximum number of tokens per shard when aggregating counts.
SHARD_TOKENS = 2**21

# Number of most frequent contexts salted according to their own counts. All others reuse the last one's salt factor.
LISTED_CONTEXTS = 2**14

BATCH_BYTES = 2**22

COUNTS = "context bigint, symbol bigint, n bigint"
PARTIAL_COUNTS = PacketCodec({"context": "<i8", "symbol": "<i8", "n": "<u4"})


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the offsets delimiting each text."""
    fingerprints, offsets = word_fingerprints(texts)
    return np.insert(
        fingerprints.view(np.int64), offsets[1:], END_SYMBOL
    ), offsets + np.arange(len(offsets))


def lagged_windows(
    values: np.ndarray, end_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return ``length`` rows, where row ``i`` holds the values ``i`` steps before ``end_positions`` (with wraparound)."""
    padded = np.concatenate([values.take(np.arange(-length, 0), mode="wrap"), values])
    return np.array(
        [padded[length - lag :].take(end_positions) for lag in range(length)]
    )


def compute_suffix_keys(symbols: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams ending at each of the ``lagged_windows``, one row per length starting from 1."""
    keys = np.empty(symbols.shape, np.uint64)
    key = np.uint64(ROOT)
    for lag, symbol in enumerate(symbols.view(np.uint64)):
        keys[lag] = key = key ^ (symbol << lag + 1 | symbol >> 63 - lag)
    return keys.view(np.int64)


def extend_context_key(context: Column, symbol: Column) -> Column:
    """Return the key of ``context`` with ``symbol`` appended."""
    combined = context.bitwiseXOR(symbol)
    return shiftleft(combined, 1).bitwiseOR(shiftrightunsigned(combined, 63))


def distinct(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in order of first appearance, and each key's count or total weight."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, np.bincount(codes, weights).astype(np.int64)


def count_symbols(texts: DataFrame) -> DataFrame:
    """Return the unigram count ``n`` of each ``symbol``, with ``context`` set to the empty context."""
    return (
        map_batches(texts, _count_batch_symbols, COUNTS)
        .groupBy("context", "symbol")
        .agg(F.sum("n").alias("n"))
    )


def count_transitions(
    texts: DataFrame, n_tokens: int, contexts: DataFrame, depth: int, min_count: int
) -> DataFrame:
    """Return the count ``n`` of each ``symbol`` following a ``depth``-word ``context`` at least ``min_count`` times.

    ``contexts`` is a materialized table of the contexts to include, each with its count ``n``; the result may also
    contain others. Each context is aggregated in a single shard, except for hot contexts, which are salted by symbol.
    """
    spark = texts.sparkSession
    n_shards = max(get_shuffle_partitions(spark), n_tokens // SHARD_TOKENS + 1)
    top_contexts = (
        contexts.select("context", "n")
        .orderBy(desc("n"), "context")
        .limit(LISTED_CONTEXTS)
        .toArrow()
    )
    salt_factors = 1 + 4 * top_contexts["n"].to_numpy() // (n_tokens // n_shards + 1)
    known = spark.sparkContext.broadcast(
        (
            KeyFilter.of(contexts, "context"),
            top_contexts["context"].to_numpy(),
            salt_factors,
        )
    )
    packets = map_batches(
        texts,
        partial(_emit_partial_counts, known, n_shards, depth),
        PARTIAL_COUNTS.schema,
    )
    return map_batches(
        deliver(packets), partial(_merge_partial_counts, min_count), COUNTS
    )


def _order_by_key_prefix(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits to aid compression. Sorting packed values is much faster than ``np.argsort``."""
    index_mask = 2 ** len(keys).bit_length() - 1
    return np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask


def _count_batch_symbols(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", 2 * BATCH_BYTES):
        symbols, counts = np.unique(
            texts_to_symbols(batch["text"])[0], return_counts=True
        )
        yield {"context": np.full(len(symbols), ROOT), "symbol": symbols, "n": counts}


def _emit_partial_counts(
    known: Broadcast, n_shards: int, depth: int, batches: Batches
) -> Iterator[Columns]:
    context_filter, top_contexts, salt_factors = known.value
    top_contexts = KeyIndex(top_contexts)
    for batch in split_batches(batches, "text", BATCH_BYTES):
        symbols, _ = texts_to_symbols(batch["text"])
        contexts = np.roll(
            compute_suffix_keys(
                lagged_windows(symbols, np.arange(len(symbols)), depth)
            )[-1],
            1,
        )
        positions = np.flatnonzero(context_filter.may_hold(contexts))
        unique_indices, counts = distinct(contexts[positions] ^ symbols[positions])
        positions = positions[unique_indices]
        contexts = contexts[positions]
        symbols = symbols[positions]
        shards = (
            contexts % n_shards + symbols % salt_factors[top_contexts.find(contexts)]
        ) % n_shards
        shards = shards.astype(np.min_scalar_type(n_shards))
        context_order = _order_by_key_prefix(contexts)
        order = context_order[argsort_by_shard(shards[context_order])]
        fields = {
            "context": contexts.take(order),
            "symbol": symbols.take(order),
            "n": counts.take(order),
        }
        yield PARTIAL_COUNTS.pack(shards[order], **fields)


def _merge_partial_counts(min_count: int, batches: Batches) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_key(batches, "shard"):
        for start, end in pairwise(offsets):
            contexts, symbols, counts = PARTIAL_COUNTS.unpack(batch[start:end]).values()
            unique_indices, counts = distinct(contexts ^ symbols, counts)
            frequent = unique_indices[counts >= min_count]
            counts = counts[counts >= min_count]
            order = _order_by_key_prefix(contexts[frequent])
            yield {
                "context": contexts[frequent[order]],
                "symbol": symbols[frequent[order]],
                "n": counts[order],
            }
