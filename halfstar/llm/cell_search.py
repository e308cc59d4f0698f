"""Distributed T-occurrence search.

Each task builds an inverted index over the members of one cell (see ``cells``) and probes it with each member using
DivideSkip.

When computing connected components, a search skips members that are already in the query's component. A cell too large
for one task is searched in blocks, and the members still outside its largest component are then probed against all of
its blocks. No edge between two components is missed, yet a large cluster of near-duplicates needs only about one search
per member.
"""

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from halfstar.llm.cells import build_cell_members, assign_members
from halfstar.llm.components import connected_components, relabel
from halfstar.llm.divide_skip import InvertedIndex
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import get_shuffle_partitions

# A block holds a quarter of an average partition's shingles, clamped to these limits. Each document adds a fixed
# overhead to its shingle count, which also bounds the number of documents per block.
MIN_BLOCK_SHINGLES = 2**15
BLOCK_SHINGLES = 2**18
DOCUMENT_WEIGHT = 512

LINKS_AT_ONCE = 2**16


class CellSearch:
    """Similarity self-join that finds sets whose Jaccard similarity meets a threshold.

    ``profiles`` has each set's ``row_id``, its ``size``, and the ``shingles`` that it shares with other sets, in a
    global order that puts the rarest shingles first.
    """

    def __init__(self, profiles: DataFrame, threshold: Fraction) -> None:
        self._profiles = profiles
        self._threshold = threshold
        self._n_partitions = get_shuffle_partitions(profiles.sparkSession)
        members = build_cell_members(profiles, threshold)
        weight = col("size") + DOCUMENT_WEIGHT
        weight_per_partition = (
            members.agg(F.sum(weight)).first()[0] or 0
        ) // self._n_partitions
        self._load = weight / min(
            BLOCK_SHINGLES, max(MIN_BLOCK_SHINGLES, weight_per_partition // 4)
        )
        n_blocks = least(count("*"), F.ceil(F.sum(self._load))).alias("n_blocks")
        self._cells = materialize(
            members.groupBy("cell").agg(count("*").alias("n"), n_blocks).filter("n > 1")
        )
        self._members = members.join(self._cells.drop("n"), "cell").withColumn(
            "component", col("row_id")
        )

    def components(self) -> DataFrame:
        """Return ``row_id`` and ``component`` for each set that is transitively connected to an earlier one."""
        # Hashing with two seeds makes the blocks of a large cell overlap enough to connect dense clusters.
        blocks = explode(
            array_distinct(
                array(_assign_block(0, "n_blocks"), _assign_block(1, "n_blocks"))
            )
        )
        block_members = self._members.withColumn("block", blocks)
        tasks = block_members.selectExpr(
            "*", "xxhash64(cell, block) AS task", "row_id AS side"
        )
        labels = connected_components(self._search(tasks, skips_connected=True))
        if not self._cells.filter("n_blocks > 1").count():
            return labels

        probe_tasks = self._visits(
            relabel(self._members.filter("n_blocks > 1"), "component", labels)
        )
        if not (edges := self._search(probe_tasks, skips_connected=True)).count():
            return labels
        known_edges = labels.withColumnRenamed("component", "other_id")
        return connected_components(known_edges.unionByName(edges.drop("similarity")))

    def links(self) -> DataFrame:
        """Return each similar pair once, as ``row_id``, a smaller ``other_id`` and their ``similarity``."""
        edges = self._search(self._visits(self._members), skips_connected=False)
        ordered_ids = (
            "greatest(row_id, other_id) AS row_id",
            "least(row_id, other_id) AS other_id",
        )
        return edges.selectExpr(*ordered_ids, "similarity").distinct()

    def _visits(self, members: DataFrame) -> DataFrame:
        """Build a task for each block and probe group (``party``) of a cell. Single-block cells are self-joined."""
        assignments = assign_members(
            members.drop("n_blocks"), self._profiles, self._threshold, self._load
        )
        probes = assignments.filter("is_guest AND n_blocks > 1")
        sides = (
            (
                assignments,
                _assign_block(0, "n_blocks"),
                expr("explode(sequence(0L, n_parties - 1))"),
            ),
            (
                probes,
                expr("explode(sequence(0L, n_blocks - 1))"),
                _assign_block(0, "n_parties"),
            ),
        )
        block_side, probe_side = (
            df.select("*", block.alias("block"), probe_group.alias("party")).selectExpr(
                "*",
                "xxhash64(cell, block, party) AS task",
                f"if(n_blocks = 1, row_id, {side}) AS side",
            )
            for side, (df, block, probe_group) in enumerate(sides)
        )
        return block_side.unionByName(probe_side)

    def _search(self, tasks: DataFrame, skips_connected: bool) -> DataFrame:
        """Find similar pairs within each ``task`` whose members differ in both ``side`` and ``component``."""
        joined_df = tasks.select(
            "task", "row_id", "is_indexed", "component", "side"
        ).join(self._profiles, "row_id")
        sorted_df = joined_df.repartition(
            self._n_partitions, "task"
        ).sortWithinPartitions("task", "size", "row_id")
        search = partial(_search_blocks, self._threshold, skips_connected)
        return materialize(
            map_batches(
                sorted_df, search, "row_id bigint, other_id bigint, similarity double"
            )
        )


def _assign_block(seed: int, n_blocks_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "row_id"), col(n_blocks_col))


def _search_blocks(
    threshold: Fraction, skips_connected: bool, batches: Batches
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_key(batches, "task"):
        edges = {"row_id": [], "other_id": [], "similarity": []}
        for start, end in pairwise(offsets):
            for edge in _search_block(batch[start:end], threshold, skips_connected):
                for column, value in zip(edges.values(), edge):
                    column.append(value)
            if end == len(batch) or len(edges["row_id"]) >= LINKS_AT_ONCE:
                yield edges
                edges = {name: [] for name in edges}


def _search_block(
    block: pa.RecordBatch, threshold: Fraction, skips_connected: bool
) -> Iterator[tuple]:
    """Probe each member, in order of size, against the indexed members that precede it."""
    row_ids, sizes, sides = (
        block[name].to_numpy() for name in ("row_id", "size", "side")
    )
    components = block["component"].to_numpy().copy()
    is_indexed = block["is_indexed"].to_numpy(zero_copy_only=False)
    if not is_indexed.any():
        return
    shingles = block["shingles"].flatten().to_numpy()
    offsets = lengths_to_offsets(block["shingles"].value_lengths().to_numpy())
    members = np.repeat(np.arange(len(block)), np.diff(offsets))
    index = InvertedIndex(
        shingles[is_indexed[members]], members[is_indexed[members]], len(block)
    )
    overlap_ratio = threshold / (1 + threshold)

    def find_candidates(query: int) -> list[int]:
        is_large_enough = sizes >= ceil(threshold * int(sizes[query]))
        is_candidate = (
            is_indexed
            & is_large_enough
            & (components != components[query])
            & (sides != sides[query])
        )
        return [*np.flatnonzero(is_candidate[:query]).tolist(), len(block)]

    def next_candidate(member: int) -> int:
        return candidates[bisect_left(candidates, member)]

    for query in range(1, len(block)):
        candidates = find_candidates(query)
        if candidates[0] > query:
            continue
        min_overlap = ceil(overlap_ratio * int(sizes[query] + sizes[candidates[0]]))
        for candidate, overlap in index.search(
            shingles[offsets[query] : offsets[query + 1]], min_overlap, next_candidate
        ):
            total_size = int(sizes[query] + sizes[candidate])
            if overlap < overlap_ratio * total_size:
                continue
            yield row_ids[query], row_ids[candidate], overlap / (total_size - overlap)
            if skips_connected:
                components[components == components[query]] = components[candidate]
                candidates = find_candidates(query)
