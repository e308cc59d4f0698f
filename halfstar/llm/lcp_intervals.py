"""The nested intervals of a suffix array, and the maximal repeats among them (Abouelhoda, Kurtz and Ohlebusch, 2004).

An *interval* holds all the entries that begin with the same ``depth`` symbols, where these do not all go on alike. It
reaches from a common prefix of that length to the nearest shorter one on either side. Those *borders* are searched in
a tree of small blocks that know their least value, so neither a wide interval nor a deep nest of them falls to one
task or takes more steps. Only built-in functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from halfstar.llm.prefix_doubling import build_suffix_array
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_running_sums
from halfstar.storage.scratch import materialize

BLOCK_SIZE = 64


def find_maximal_repeats(symbols: DataFrame, min_depth: int = 1) -> DataFrame:
    """Every sequence of ``depth`` symbols with ``n_copies`` above one that would lose a copy if it grew at either end.

    ``row_id`` and ``position`` locate one of the copies. The stored ``symbols`` are those of ``build_suffix_array``.
    """
    array = build_suffix_array(symbols)
    # An entry's lead-in is the symbol before all its suffixes. An interval with one lead-in can grow to the left.
    previous = symbols.filter("length > 1").selectExpr(
        "row_id", "position + 1 AS position", "symbol"
    )
    lead_in = expr(
        "if(count(symbol) = count(*) AND min(symbol) = max(symbol), min(symbol), NULL) AS lead_in"
    )
    lead_ins = (
        array.suffixes.join(previous, ["row_id", "position"], "left")
        .groupBy("rank")
        .agg(lead_in)
    )
    entries = materialize(array.entries.join(lead_ins, "rank").drop("rank"))

    compared = entries.join(
        entries.selectExpr("place + 1 AS place", "lead_in AS other"), "place", "left"
    )
    counts = compared.selectExpr(
        "place",
        "n",
        "int(lead_in IS NULL) AS mixed",
        "if(lead_in = other, 0, 1) AS changed",
    )
    sums = {"n_through": col("n"), "changes_through": col("changed")}
    totals = materialize(add_running_sums(materialize(counts), ["place"], sums))
    opening = totals.selectExpr(
        "place AS first_place",
        "n_through - n AS n_before",
        "changes_through - mixed AS changes_before",
    )
    return (
        lcp_intervals(entries, min_depth)
        .join(opening, "first_place")
        .join(totals.selectExpr("place AS last_place", *sums), "last_place")
        .filter("changes_through > changes_before")
        .join(entries.select("place", "earliest"), "place")
        .selectExpr(
            "earliest.row_id",
            "earliest.position",
            "depth",
            "n_through - n_before AS n_copies",
        )
    )


def lcp_intervals(entries: DataFrame, min_depth: int = 1) -> DataFrame:
    """The ``first_place``, ``last_place`` and ``depth`` of every interval of a suffix array's stored ``entries``.

    An entry of several equal suffixes can be an interval by itself. Each interval also names one ``place`` within it,
    and no place is named more than twice.
    """
    # The mirrored entries follow the others, so that one backward search finds the borders on both sides.
    mirror = 2 * entries.count() + 1
    sides = f"stack(2, place, lcp, {mirror}L - place, next_lcp) AS (spot, value)"
    asked = (
        entries.filter(col("lcp") >= min_depth)
        .selectExpr("place", "lcp AS depth", sides)
        .drop("value")
    )
    borders = _find_previous_smaller(entries.selectExpr(sides), asked, mirror).groupBy(
        "place", "depth"
    )
    spans = borders.agg(
        F.min("border").alias("first_place"),
        (mirror - F.max("border")).alias("last_place"),
    )
    several = spans.groupBy("first_place", "last_place", "depth").agg(
        F.min("place").alias("place")
    )
    alone = entries.filter(
        f"n > 1 AND length > greatest(lcp, next_lcp, {min_depth - 1})"
    )
    return several.union(alone.select("place", "place", "length", "place"))


def _find_previous_smaller(values: DataFrame, asked: DataFrame, end: int) -> DataFrame:
    """Add the ``border``: the last ``spot``, up to the asked one, with a ``value`` below the ``depth``.

    No spot lies beyond ``end``. What a block cannot answer is asked of the blocks before it, once for each depth.
    """
    block = expr(f"spot div {BLOCK_SIZE} AS block")
    members = collect_list(struct("spot", "value")).alias("members")
    blocks = materialize(
        values.groupBy(block).agg(members, F.min("value").alias("least_value"))
    )
    border = "array_max(filter(members, member -> member.spot <= spot AND member.value < depth).spot)"
    near = (
        asked.select("*", block)
        .join(blocks, "block")
        .selectExpr(*asked.columns, "block", f"{border} AS border")
    )
    if end < BLOCK_SIZE:
        return near.drop("block")

    near = materialize(near)
    passed_on = (
        near.filter("border IS NULL")
        .selectExpr("block - 1 AS spot", "depth")
        .distinct()
    )
    above = _find_previous_smaller(
        blocks.selectExpr("block AS spot", "least_value AS value"),
        passed_on,
        end // BLOCK_SIZE,
    )
    reached = lookup_join(
        materialize(above.withColumnRenamed("border", "block")), block=blocks
    )
    far_border = (
        "array_max(filter(members, member -> member.value < depth).spot) AS far_border"
    )
    answered = near.join(
        reached.selectExpr("spot + 1 AS block", "depth", far_border),
        ["block", "depth"],
        "left",
    )
    return answered.selectExpr(*asked.columns, "coalesce(border, far_border) AS border")
