"""Suffix array and longest common prefix (LCP) construction by distributed prefix doubling (Manber and Myers, 1993).

Each round doubles the prefix length by which suffixes are ranked, pairing each suffix's rank with the rank of the
suffix that starts right after that prefix. Identical pairs are aggregated before sorting, so very frequent sequences
do not skew the sort. All joins are between materialized tables, which lets Spark split their hot keys.

A suffix is finalized once no later round can reorder it (discarding; Dementiev et al., 2008). So that its rank stays
valid, ranks are arrays: the first symbol, then one ``step`` per round it took part in. Only Spark built-ins are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    monotonically_increasing_id,
    struct,
    when,
)

from halfstar.operators.ordering import add_row_numbers
from halfstar.storage.scratch import materialize

SUFFIX_COLUMNS = ["row_id", "position", "length"]


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, with identical suffixes sharing one entry.

    ``suffixes`` maps each ``row_id`` and ``position`` to a ``rank``. ``entries`` has one row per rank, with its 1-based
    index ``place``, the ``length`` and count ``n`` of its suffixes, and their ``earliest`` occurrence. ``lcp`` and
    ``next_lcp`` are the lengths of the longest common prefix with the previous and next entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def assign_ordered_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Materialize ``df`` with increasing, non-consecutive IDs ordered by ``order_col``, which must be unique."""
    return materialize(
        df.orderBy(order_col).withColumn(id_col, monotonically_increasing_id())
    )


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from a table of ``row_id``, ``position``, ``symbol`` and suffix ``length``."""
    suffixes, steps = _sort_suffixes(symbols)
    distinct_suffixes = suffixes.groupBy("rank", "length").agg(
        count("*").alias("n"), F.min(struct("row_id", "position")).alias("earliest")
    )
    entries = materialize(add_row_numbers(distinct_suffixes, ["rank"], "place"))
    lcps = materialize(_compute_lcp(entries, steps))
    for neighbor_lcps in (
        lcps,
        lcps.selectExpr("place - 1 AS place", "lcp AS next_lcp"),
    ):
        entries = entries.join(neighbor_lcps, "place", "left")
    return SuffixArray(suffixes.drop("length"), materialize(entries.fillna(0)))


def _sort_suffixes(symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes with their ``rank``, and a table of the ``right`` half's rank per ``round`` and ``step``."""
    ranked = symbols.selectExpr(
        *SUFFIX_COLUMNS, "array(symbol) AS rank", "true AS is_open"
    )
    finalized, steps, n_open = [], [], None
    while True:
        prefix_length = 2 ** len(steps)
        round_number = len(steps) + 1
        paired = materialize(_pair_ranks(ranked, prefix_length))
        finalized.append(paired.filter(f"NOT is_open AND size(rank) = {round_number}"))
        pairs = paired.filter("is_open").selectExpr(
            *SUFFIX_COLUMNS, "struct(rank AS left, right) AS pair", "right_is_open"
        )
        may_split = expr(
            f"count(*) > 1 AND max(length) > {2 * prefix_length} AND bool_or(right_is_open) AS is_open"
        )
        groups = assign_ordered_ids(
            pairs.groupBy("pair").agg(may_split), "pair", "step"
        )
        steps.append(
            groups.selectExpr(f"{round_number} AS round", "step", "pair.right")
        )
        ranked = pairs.join(groups, "pair").selectExpr(
            *SUFFIX_COLUMNS, "array_append(pair.left, step) AS rank", "is_open"
        )
        # If a round splits no groups, the ranks have converged.
        prev_n_open, (n_groups, n_open) = (
            n_open,
            groups.agg(count("*"), count_if("is_open")).first(),
        )
        if n_groups == prev_n_open or not n_open:
            parts = [
                part.select(*SUFFIX_COLUMNS, "rank") for part in (*finalized, ranked)
            ]
            return materialize(reduce(DataFrame.union, parts)), materialize(
                reduce(DataFrame.union, steps)
            )
        ranked = ranked.union(
            paired.filter("NOT is_open AND is_needed").select(ranked.columns)
        )


def _pair_ranks(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Pair open suffixes with the rank ``prefix_length`` ahead. ``is_needed`` flags those a later round may look up."""
    position_window = Window.partitionBy("row_id").orderBy("position")
    has_right = col("is_open") & (col("length") > prefix_length)
    right, right_is_open = (
        first(name).over(position_window.rangeBetween(prefix_length, prefix_length))
        for name in ("rank", "is_open")
    )
    first_open_position = F.min(when(col("is_open"), col("position"))).over(
        position_window
    )
    return ranked.withColumns(
        {
            "right": when(has_right, right).otherwise(array()),
            "right_is_open": has_right & right_is_open,
            "is_needed": col("position") - first_open_position >= 2 * prefix_length,
        }
    )


def _compute_lcp(entries: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the ``lcp`` for each ``place`` whose entry starts with the same symbol as the previous entry.

    Two ranks that first differ in a given round share its left half, so their LCP is the length of that half plus the
    LCP of their right halves.
    """
    previous = entries.selectExpr("place + 1 AS place", "rank AS a")
    pairs = (
        entries.selectExpr("place", "rank AS b", "0 AS lcp")
        .join(previous, "place")
        .filter("a[0] = b[0]")
    )
    pairs, resolved = materialize(pairs), []
    while True:
        pairs = pairs.withColumn(
            "round",
            expr("int(array_position(zip_with(a, b, (x, y) -> x <=> y), false)) - 1"),
        )
        resolved.append(pairs.filter("round = 0").select("place", "lcp"))
        pairs = pairs.filter("round > 0")
        if pairs.isEmpty():
            return reduce(DataFrame.union, resolved)
        for side in "ab":
            right_ranks = steps.withColumnRenamed("right", side)
            pairs = (
                pairs.withColumn("step", get(side, col("round")))
                .drop(side)
                .join(right_ranks, ["step", "round"])
            )
        pairs = materialize(
            pairs.selectExpr("place", "a", "b", "lcp + shiftleft(1, round - 1) AS lcp")
        )
