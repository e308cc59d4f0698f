"""Per-text sums of n-gram terms, looked up in an arbitrarily large table.

The table must contain every suffix of its n-grams, so that it forms a trie traversed backwards from each token. The top
of the trie (the *resident* n-grams) is broadcast to every executor. A token's non-resident n-grams all lie in a single
subtree, and each subtree is assigned to one shard. A token therefore needs at most one lookup request regardless of
table size, and subtrees stay small because frequent n-grams are resident. Requests are deduplicated within each text.
To handle skew, a shard with too many requests for one task is replicated; the replicas are called *lanes*.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from operator import iadd

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from halfstar.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    changes,
    find_group_offsets,
    concat_ranges,
)
from halfstar.llm.batches import Batches, Columns, map_batches, split_batches
from halfstar.llm.hashing import mix
from halfstar.llm.key_index import KeyIndex
from halfstar.llm.ngrams import (
    ROOT,
    distinct,
    compute_suffix_keys,
    texts_to_symbols,
    lagged_windows,
)
from halfstar.llm.packets import PacketCodec, deliver, argsort_by_shard
from halfstar.storage.scratch import materialize

# Lookups are split by symbol into this many passes, so only one pass's shuffle data is on disk at a time.
N_PASSES = 2

# Minimum shards per pass, approximate maximum n-grams per shard, and target requests per lane.
MIN_SHARDS = 16
SHARD_NGRAMS = 2**20
LANE_REQUESTS = 2**23

BATCH_BYTES = 2**19

SUMS = ("n_known", "n_steps", "base_gain", "context_gain")
TEXT_SUMS = "row_id bigint, " + ", ".join(f"{name} double" for name in SUMS)
TOP_SUMS = f"{TEXT_SUMS}, doc_id bigint, n_tokens bigint, shard bigint"
NGRAMS = PacketCodec({"key": "<i8", "term": "<f8", "at_root": "?", "is_state": "?"})

# Requests dictionary-encode the most frequent symbols in two bytes. Code 0 escapes to the next literal in ``spelled``.
REQUESTS = PacketCodec({"row_id": "<i8", "n": "<u4", "codes": "<u2", "spelled": "<i8"})
N_CODES = 2**16


def sum_ngram_terms(
    texts: DataFrame, resident: DataFrame, non_resident: DataFrame, max_length: int
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the ``SUMS`` columns for each text produced by ``with_row_ids``.

    Each n-gram row has its last ``symbol``, the keys of its ``suffixes`` from shortest to full length, a count ``n``, a
    ``term``, and the flags ``at_root`` and ``is_state``. ``n_known`` and ``n_steps`` count occurrences of n-grams with
    the respective flag. ``base_gain`` sums the root terms and ``context_gain`` sums the rest. The caller must limit the
    number of ``resident`` n-grams, since they are broadcast.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    resident_table = resident.toArrow()
    symbols_by_count = (
        resident_table.filter(resident_table["at_root"])
        .sort_by([("n", "descending")])["symbol"]
        .to_numpy()
    )
    coded_symbols = broadcast(KeyIndex(np.append(ROOT, symbols_by_count)[:N_CODES]))
    n_shards = max(MIN_SHARDS, non_resident.count() // (N_PASSES * SHARD_NGRAMS) + 1)
    lookup = _ShardedLookup(
        broadcast(_Terms.of(_fields(resident_table))),
        coded_symbols,
        max_length,
        n_shards,
    )
    resident_sums = materialize(map_batches(texts, lookup.sum_top, TOP_SUMS))

    shard_loads = (
        resident_sums.where("shard IS NOT NULL")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
    )
    n_lanes = np.ones(N_PASSES * n_shards, np.int64)
    n_lanes[shard_loads["shard"].to_numpy()] += (
        shard_loads["n"].to_numpy() // LANE_REQUESTS
    )
    lookup = replace(lookup, lane_bounds=broadcast(lengths_to_offsets(n_lanes)))
    sum_aggs = [F.sum(name).alias(name) for name in SUMS]

    def run_lookup_pass(pass_index: int) -> DataFrame:
        ngrams = non_resident.where(pmod("symbol", N_PASSES) == pass_index).drop("n")
        ngram_packets = map_batches(
            ngrams, lookup.send_ngrams, NGRAMS.schema
        ).withColumn("asks", lit(0))
        request_packets = map_batches(
            texts.drop("doc_id"),
            partial(lookup.send_requests, pass_index),
            REQUESTS.schema,
        )
        packets = ngram_packets.unionByName(
            request_packets.withColumn("asks", lit(1)), allowMissingColumns=True
        )
        return materialize(
            map_batches(deliver(packets, "asks"), lookup.answer, TEXT_SUMS)
            .groupBy("row_id")
            .agg(*sum_aggs)
        )

    partial_sums = [
        resident_sums.where("shard IS NULL"),
        *map(run_lookup_pass, range(N_PASSES)),
    ]
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_sums
    ).groupBy("row_id")
    return grouped.agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *sum_aggs
    ).drop("row_id")


@dataclass(frozen=True)
class _Terms:
    """An in-memory lookup table of n-gram contributions to ``SUMS``. A trailing row of zeros handles missing keys."""

    index: KeyIndex
    addends: np.ndarray

    @classmethod
    def of(cls, ngrams: Columns) -> "_Terms":
        codes, keys = pd.factorize(ngrams["key"])
        at_root, terms = ngrams["at_root"], ngrams["term"]
        addends = at_root, ngrams["is_state"], terms * at_root, terms * ~at_root
        sums_by_key = [np.bincount(codes, addend, len(keys) + 1) for addend in addends]
        return cls(KeyIndex(keys), np.stack(sums_by_key, axis=1, dtype=float))

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each suffix key's row, or -1. Stops at a token's first miss, so only valid for the top of the trie."""
        rows = np.full(keys.shape, -1)
        active_tokens = np.arange(keys.shape[1])
        for level_keys, level_rows in zip(keys, rows):
            level_rows[active_tokens] = found = self.index.find(
                level_keys[active_tokens]
            )
            active_tokens = active_tokens[found >= 0]
        return rows

    def add_up(
        self, rows: np.ndarray, text_starts: np.ndarray, counts: np.ndarray | int = 1
    ) -> dict:
        token_sums = reduce(
            iadd, (self.addends.take(level_rows, axis=0) for level_rows in rows)
        )
        return dict(
            zip(SUMS, np.add.reduceat(token_sums.T * counts, text_starts, axis=1))
        )


@dataclass(frozen=True)
class _ShardedLookup:
    """Executor-side steps of the lookup. Consecutive ``lane_bounds`` offsets delimit each shard's lanes."""

    top: Broadcast
    coded_symbols: Broadcast
    max_length: int
    n_shards: int
    lane_bounds: Broadcast | None = None

    def sum_top(self, batches: Batches) -> Iterator[Columns]:
        """Yield a row per text with its resident sums, then a row per shard with the number of tokens routed to it."""
        resident = self.top.value
        shard_loads = np.zeros(N_PASSES * self.n_shards, np.int64)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            symbols, offsets = texts_to_symbols(batch["text"])
            keys = compute_suffix_keys(
                lagged_windows(symbols, np.arange(len(symbols)), self.max_length)
            )
            rows = resident.descend(keys)
            np.add.at(shard_loads, self._leaving(symbols, keys, rows)[1], 1)
            id_columns = {name: batch[name] for name in ("row_id", "doc_id")}
            yield resident.add_up(rows, offsets[:-1]) | id_columns | {
                "n_tokens": np.diff(offsets),
                "shard": [None] * len(batch),
            }
        active_shards = np.flatnonzero(shard_loads)
        null_columns = dict.fromkeys(
            ("row_id", "doc_id", *SUMS), [None] * len(active_shards)
        )
        yield null_columns | {
            "n_tokens": shard_loads[active_shards],
            "shard": active_shards,
        }

    def send_ngrams(self, batches: Batches) -> Iterator[Columns]:
        lane_bounds = self.lane_bounds.value
        for batch in filter(len, batches):
            keys = batch["suffixes"].flatten().to_numpy()
            starts = lengths_to_offsets(batch["suffixes"].value_lengths().to_numpy())[
                :-1
            ]
            n_resident = np.add.reduceat(
                self.top.value.index.find(keys) >= 0, starts, dtype=np.int64
            )
            shards = self._shards(batch["symbol"].to_numpy(), keys[starts + n_resident])
            n_lanes = lane_bounds[shards + 1] - lane_bounds[shards]
            lanes = concat_ranges(lane_bounds[shards], n_lanes)
            order = argsort_by_shard(lanes)
            replicated_rows = np.repeat(np.arange(len(batch)), n_lanes)[order]
            yield NGRAMS.pack(
                lanes[order],
                **{
                    name: values[replicated_rows]
                    for name, values in _fields(pa.table(batch)).items()
                },
            )

    def send_requests(self, pass_index: int, batches: Batches) -> Iterator[Columns]:
        lane_bounds = self.lane_bounds.value
        for batch in split_batches(batches, "text", N_PASSES * BATCH_BYTES):
            symbols, offsets = texts_to_symbols(batch["text"])
            positions = np.flatnonzero(symbols % N_PASSES == pass_index)
            row_ids = np.repeat(batch["row_id"].to_numpy(), np.diff(offsets))[positions]
            row_hashes = mix(row_ids.view(np.uint64)).view(np.int64)
            keys = compute_suffix_keys(
                lagged_windows(symbols, positions, self.max_length)
            )
            unresolved, shards = self._leaving(
                symbols[positions], keys, self.top.value.descend(keys)
            )
            unique_indices, counts = distinct((keys[-1] ^ row_hashes)[unresolved])
            request_tokens = unresolved[unique_indices]
            shards = shards[unique_indices]
            lanes = lane_bounds[shards] + row_hashes[request_tokens] % (
                lane_bounds[shards + 1] - lane_bounds[shards]
            )
            order = argsort_by_shard(lanes)
            request_tokens = request_tokens[order]
            lanes = lanes[order]

            codes = self.coded_symbols.value.find(symbols).clip(0).astype(np.uint16)
            codes = np.ascontiguousarray(
                lagged_windows(codes, positions[request_tokens], self.max_length).T
            )
            request_indices, lags = np.divmod(
                np.flatnonzero(codes == 0), self.max_length
            )
            literals = symbols.take(
                positions[request_tokens[request_indices]] - lags, mode="wrap"
            )
            packets = REQUESTS.pack(
                lanes, row_id=row_ids[request_tokens], n=counts[order], codes=codes
            )
            yield packets | {
                "spelled": to_binary_array(
                    literals,
                    np.searchsorted(request_indices, find_group_offsets(lanes)),
                )
            }

    def answer(self, batches: Batches) -> Iterator[Columns]:
        """Build a lookup table from each lane's n-grams, which sort first, then probe it with the lane's requests."""
        current_lane = None
        ngram_batches = []
        terms = None
        for batch in batches:
            lanes = batch["shard"].to_numpy()
            is_request = batch["asks"].to_numpy()
            for start, end in pairwise(find_group_offsets(lanes, is_request)):
                if lanes[start] != current_lane:
                    current_lane = lanes[start]
                    ngram_batches = []
                    terms = None
                if not is_request[start]:
                    ngram_batches.append(batch[start:end])
                elif ngram_batches:
                    terms = terms or _Terms.of(
                        NGRAMS.unpack(pa.concat_batches(ngram_batches))
                    )
                    yield from map(
                        partial(self._sum_requests, terms),
                        split_batches([batch[start:end]], "codes", BATCH_BYTES),
                    )

    def _sum_requests(self, terms: _Terms, packets: pa.RecordBatch) -> Columns:
        requests = REQUESTS.unpack(packets)
        symbols = self.coded_symbols.value.keys.take(requests["codes"])
        symbols[np.flatnonzero(requests["codes"] == 0)] = requests["spelled"]
        keys = compute_suffix_keys(symbols.reshape(-1, self.max_length).T)
        rows = terms.index.find(keys.ravel()).reshape(keys.shape)
        text_starts = np.flatnonzero(changes(requests["row_id"]))
        return terms.add_up(rows, text_starts, requests["n"]) | {
            "row_id": requests["row_id"][text_starts]
        }

    def _leaving(
        self, symbols: np.ndarray, keys: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens not fully resolved by the resident n-grams, and the shard of each token's subtree."""
        unresolved = np.flatnonzero(rows[-1] < 0)
        return unresolved, self._shards(
            symbols[unresolved], keys[(rows >= 0).sum(axis=0)[unresolved], unresolved]
        )

    def _shards(self, symbols: np.ndarray, subtree_keys: np.ndarray) -> np.ndarray:
        return symbols % N_PASSES * self.n_shards + (subtree_keys >> 8) % self.n_shards


def _fields(ngrams: pa.Table) -> Columns:
    suffixes = ngrams["suffixes"].combine_chunks()
    keys = suffixes.flatten().to_numpy()[
        np.cumsum(suffixes.value_lengths().to_numpy()) - 1
    ]
    return {
        name: keys if name == "key" else ngrams[name].to_numpy()
        for name in NGRAMS.types
    }
