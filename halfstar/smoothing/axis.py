"""Helpers for the smoothers' input axis: points aggregated and ranked by ``x``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, isnull

from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_running_sums
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import fits_in_broadcast


def build_axis(df: DataFrame, at_points: bool = True) -> DataFrame:
    """Build an axis from the ``x`` and ``y`` columns.

    Rows with a non-null ``y`` are observations; the rest are query points to evaluate the smoother at. Observations
    are also evaluated unless ``at_points`` is false. Rows are aggregated by ``x``, so duplicate values add no
    smoothing cost. See ``order_axis`` for the output columns.
    """
    points = df.filter("x IS NOT NULL").selectExpr("double(x) AS x", "double(y) AS y")
    return order_axis(
        points.groupBy("x").agg(
            count("y").alias("weight"),
            expr("coalesce(sum(y), 0D) AS total"),
            bool_or(isnull("y") | at_points).alias("wanted"),
        )
    )


def order_axis(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Build an axis from rows with distinct ``x``, optionally one per ``partition_by`` group.

    Each input row has ``weight`` (the observation count, possibly zero), ``total`` (the sum of ``y``) and ``wanted``
    (whether to evaluate the smoother there). Adds ``rank``, the number of observations at or below ``x``, and
    ``position``, the number of distinct ``x`` values among them.
    """
    return add_running_sums(
        df,
        ["x"],
        {"rank": col("weight"), "position": expr("if(weight > 0, 1, 0)")},
        partition_by,
    )


def join_smoothed_values(df: DataFrame, smoothed: DataFrame) -> DataFrame:
    """Left-join smoothed values to a materialized table on ``x``.

    ``smoothed`` has at most one row per row of ``df``, so the size of ``df`` is an upper bound for the broadcast check.
    """
    if fits_in_broadcast(df):
        return df.join(broadcast(smoothed), "x", "left")
    return lookup_join(df, x=materialize(smoothed))
