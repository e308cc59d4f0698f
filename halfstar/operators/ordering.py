"""Global running sums, row numbers, top-k and quantiles that avoid sorting a large table in a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
)

from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import fits_in_one_partition

# With at most this many distinct values (e.g. half-star ratings), quantiles are computed from counts on the driver.
FEW_VALUES = 1000


class Quantile(NamedTuple):
    value: float
    n_at_or_below: int


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: dict[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum of each expression in ``sums``, computed within each ``by`` group.

    ``order_by`` must have no ties and the ``by`` columns must be non-null. Rows are range-partitioned; each partition
    is summed in its own task and then offset by the totals of the preceding partitions.
    """
    addends = {f"_add_{name}": value for name, value in sums.items()}
    local_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = {name: F.sum(f"_add_{name}").over(local_window) for name in sums}
    if fits_in_one_partition(df):
        coalesced = df.coalesce(1).withColumns(
            {"_range": spark_partition_id(), **addends}
        )
        return coalesced.withColumns(partial_sums).select(*df.columns, *sums)

    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumns(addends)
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(f"_add_{name}").alias(name) for name in sums)
    )
    offsets = totals.select(
        *by,
        "_range",
        *(F.sum(name).over(offset_window).alias(f"_from_{name}") for name in sums),
    )
    return (
        partitioned.withColumns(partial_sums)
        .join(offsets, [*by, "_range"])
        .select(
            *df.columns,
            *(expr(f"{name} + coalesce(_from_{name}, 0)").alias(name) for name in sums),
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must have no ties."""
    return add_running_sums(df, order_by, {output_col: lit(1)})


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_with_ties(df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows plus ties, with ``place`` assigned as by SQL ``RANK()``."""
    df = materialize(df.filter(isnotnull(score_col)))
    top_scores = [
        row[0]
        for row in df.select(score_col).orderBy(desc(score_col)).limit(k).collect()
    ]
    n_higher = sum(
        ((col(score_col) < top_score).cast("int") for top_score in top_scores), lit(0)
    )
    return df.filter(col(score_col).isin(top_scores)).withColumn("place", n_higher + 1)


def compute_exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Quantile]:
    """Return quantiles interpolated at zero-based position ``p * (n - 1)``, or an empty list if there are no values."""
    counts = df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n"))
    local_counts = sorted(counts.limit(FEW_VALUES + 1).collect())
    if len(local_counts) <= FEW_VALUES:
        cdf_points = [
            Quantile(row[0], cum_count)
            for row, cum_count in zip(
                local_counts, accumulate(row.n for row in local_counts)
            )
        ]
    else:
        cdf_points = _find_quantile_bounds(materialize(counts), column, probabilities)
    return (
        [
            _interpolate(cdf_points, p * (cdf_points[-1].n_at_or_below - 1))
            for p in probabilities
        ]
        if cdf_points
        else []
    )


def _find_quantile_bounds(
    counts: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[Quantile]:
    """Return the maximum value and the one or two values that bound each quantile, with their cumulative counts."""
    last_position = counts.agg(F.sum("n")).first()[0] - 1
    positions = {last_position} | {
        round_fn(p * last_position)
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    predicate = " OR ".join(
        f"{position} BETWEEN through - n AND through - 1" for position in positions
    )
    cdf_points = (
        add_running_sums(counts, [column], {"through": col("n")})
        .filter(predicate)
        .select(column, "through")
    )
    return sorted(Quantile(*row) for row in cdf_points.collect())


def _interpolate(cdf_points: list[Quantile], position: Fraction) -> Quantile:
    lower = next(
        point for point in cdf_points if point.n_at_or_below > math.floor(position)
    )
    upper = next(
        point for point in cdf_points if point.n_at_or_below > math.ceil(position)
    )
    return Quantile(
        lower.value + float(position % 1) * (upper.value - lower.value),
        lower.n_at_or_below,
    )
