"""Partition sets into *cells* so that every pair whose Jaccard similarity meets a threshold shares a cell.

This uses prefix filtering: two similar sets must share one of their rarest shingles, so each set is assigned to a cell
for each of those posting lists. In a cell that spans several tasks, every probe group (``party``) must be compared with
every *block* of members. Where that product is large, as with documents generated from one template, prefix filtering
is reapplied within the cell, splitting it into sub-cells by the shingles that are rare there. Splitting continues as
long as it reduces row replication, and never misses a similar pair.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from halfstar.storage.scratch import materialize

# Up to this many probe groups, searching a cell is cheaper than trying to split it. The limit is much higher for a cell
# dominated by one component, because near-duplicates also end up in the same sub-cells.
MAX_COMPONENTS = 2
MAX_COMPONENTS_AMONG_DUPLICATES = 16

MEMBER_KEY = ["cell", "row_id"]
ASSIGNMENT_COLUMNS = [
    *MEMBER_KEY,
    "is_indexed",
    "component",
    "is_guest",
    "n_blocks",
    "n_parties",
]


def meets_threshold(count: Column | str, ratio: Fraction, size: Column | str) -> Column:
    """Check whether ``count >= ratio * size``, using integer arithmetic."""
    count, size = (
        col(value) if isinstance(value, str) else value for value in (count, size)
    )
    return (
        count.cast("bigint") * ratio.denominator
        >= size.cast("bigint") * ratio.numerator
    )


def build_cell_members(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of each ``cell``. Posting lists with the same first member are merged into one cell."""
    postings = (
        profiles.filter(meets_threshold(F.size("shingles"), threshold, "size"))
        .selectExpr(
            "row_id",
            "size",
            "size(shingles) AS n_lists",
            "posexplode(shingles) AS (rank, shingle)",
        )
        .selectExpr("row_id", "size", "shingle", "n_lists - rank AS reach")
    )
    members = _filter_candidate_postings(postings, "shingle", threshold).groupBy(
        col("first").alias("cell"), "row_id", "size"
    )
    return materialize(members.agg(bool_or("is_indexed").alias("is_indexed")))


def assign_members(
    members: DataFrame, profiles: DataFrame, threshold: Fraction, load: Column
) -> DataFrame:
    """Return ``ASSIGNMENT_COLUMNS`` for each member of the cells or sub-cells that still have components to compare.

    ``is_guest`` marks probe members, those outside their cell's largest ``component``. ``load`` is the fraction of a
    block that a member occupies.
    """
    is_oversized = expr(
        f"n_parties > if(2 * n_parties > n_blocks, {MAX_COMPONENTS}, {MAX_COMPONENTS_AMONG_DUPLICATES})"
    )
    assignments = _add_assignment_columns(members.withColumn("matched", lit(0)), load)
    final_dfs = []
    merged_postings = None
    while True:
        final_dfs.append(assignments.filter(~is_oversized))
        oversized = assignments.filter(is_oversized)
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, (df.select(ASSIGNMENT_COLUMNS) for df in final_dfs)
            )
        postings = (
            _build_initial_postings(oversized, profiles)
            if merged_postings is None
            else _inherit_parent_postings(merged_postings, oversized)
        )
        merged_postings = _merge_tokens(materialize(postings))
        sub_cells = _add_assignment_columns(
            _build_sub_cell_members(oversized, merged_postings, threshold), load
        )

        n_replicas = expr("n_parties + if(is_guest, n_blocks, 0)")
        savings = oversized.select("cell", n_replicas.alias("saved")).union(
            sub_cells.select("parent", -n_replicas)
        )
        unsplit_cells = materialize(
            savings.groupBy("cell")
            .agg(F.sum("saved").alias("net"))
            .filter("net <= 0")
            .drop("net")
        )
        final_dfs.append(oversized.join(unsplit_cells, "cell", "left_semi"))
        assignments = materialize(
            sub_cells.join(unsplit_cells.toDF("parent"), "parent", "left_anti")
        )


def _filter_candidate_postings(
    postings: DataFrame, key: str, threshold: Fraction
) -> DataFrame:
    """Keep postings whose sets could match if this were their first shared list, and add the list's ``first`` member.

    The ``reach`` of either set is then an upper bound on their overlap. A match requires an overlap of ``t / (1 + t)``
    times the sum of the two sizes. ``is_indexed`` marks postings whose set can be the smaller one of a pair.
    """
    overlap_ratio = threshold / (1 + threshold)
    candidates = postings.filter(meets_threshold("reach", threshold, "size"))
    candidates = candidates.withColumn(
        "is_indexed", meets_threshold("reach", 2 * overlap_ratio, "size")
    )
    list_stats = (
        candidates.filter("is_indexed")
        .groupBy(key)
        .agg(F.min("row_id").alias("first"), F.min("size").alias("least"))
    )
    can_match = (col("size") >= col("least")) & meets_threshold(
        "reach", overlap_ratio, expr("size + least")
    )
    return candidates.join(materialize(list_stats), key).filter(can_match)


def _add_assignment_columns(members: DataFrame, load: Column) -> DataFrame:
    """Add ``is_guest``, ``n_blocks`` and ``n_parties``, and drop cells that contain only one component."""
    members = materialize(members)
    components = members.groupBy("cell", "component").agg(
        F.count("*").alias("n"), F.sum(load).alias("load")
    )
    cells = components.groupBy("cell").agg(
        F.sum("n").alias("n"),
        F.sum("load").alias("load"),
        F.max(struct("n", "component", "load")).alias("largest"),
    )
    cells = cells.filter("n > largest.n").selectExpr(
        *("cell", "largest.component AS hosting", "least(n, ceil(load)) AS n_blocks"),
        "least(n - largest.n, ceil(load - largest.load)) AS n_parties",
    )
    return materialize(
        members.join(materialize(cells), "cell").withColumn(
            "is_guest", expr("component <> hosting")
        )
    )


def _build_initial_postings(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build postings from each member's shingles, merging tokens once globally so that each cell gets few postings."""
    member_profiles = profiles.join(
        members.select("row_id").distinct().hint("shuffle_hash"), "row_id"
    )
    merged_postings = _merge_tokens(
        member_profiles.selectExpr(
            "0L AS cell", "row_id", "explode(shingles) AS token", "1L AS weight"
        )
    )
    return members.select(MEMBER_KEY).join(
        merged_postings.select("row_id", "token", "weight"), "row_id"
    )


def _inherit_parent_postings(
    merged_postings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each sub-cell member's postings in the parent cell that come after the token defining the sub-cell."""
    parent_postings = merged_postings.selectExpr(
        "cell AS parent", "row_id", "token", "weight", "rest"
    )
    return (
        members.join(parent_postings, ["parent", "row_id"])
        .filter("matched + rest <= reach")
        .select(*MEMBER_KEY, "token", "weight")
    )


def _merge_tokens(postings: DataFrame) -> DataFrame:
    """Merge tokens with identical posting lists within a cell into one ``token``, and drop single-member tokens.

    ``weight`` is a token's shingle count. ``rest`` is the total weight of that token and all later ones, ordered from
    rarest to most frequent.
    """
    list_aggs = bit_xor(xxhash64("row_id")).alias("bundle"), F.count("*").alias("n")
    list_stats = materialize(
        postings.groupBy("cell", "token").agg(*list_aggs).filter("n > 1")
    )
    shared_postings = postings.join(list_stats, ["token", "cell"])
    merged_postings = shared_postings.groupBy(*MEMBER_KEY, "n", "bundle").agg(
        F.sum("weight").alias("weight")
    )
    remaining_weight = F.sum("weight").over(
        Window.partitionBy(MEMBER_KEY).orderBy(desc("n"), "bundle")
    )
    return materialize(
        merged_postings.select(
            *MEMBER_KEY,
            col("bundle").alias("token"),
            "weight",
            remaining_weight.alias("rest"),
        )
    )


def _build_sub_cell_members(
    members: DataFrame, merged_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build a sub-cell for each token that could be a pair's next shared token, plus one for pairs that share no more.

    ``matched`` counts the shingles on the path to a cell, which all of its members share.
    """
    member_attrs = members.select(*MEMBER_KEY, "size", "component", "matched")
    sentinel_postings = member_attrs.selectExpr(
        "*", "bigint(NULL) AS token", "0L AS weight", "0L AS rest"
    )
    candidates = member_attrs.join(merged_postings, MEMBER_KEY).unionByName(
        sentinel_postings
    )
    candidates = candidates.selectExpr(
        *(
            "cell AS parent",
            "xxhash64(cell, token) AS cell",
            "row_id",
            "size",
            "component",
        ),
        *("matched + rest AS reach", "matched + weight AS matched"),
    )
    return _filter_candidate_postings(candidates, "cell", threshold)
