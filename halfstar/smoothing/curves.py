"""Smoother comparisons and trend curves for plotting."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from halfstar.concurrency import run_concurrently
from halfstar.parameters import DEFAULT_NEIGHBOURS
from halfstar.smoothing.axis import build_axis
from halfstar.smoothing.linear import fit_line
from halfstar.smoothing.loess import DEFAULT_SPAN, fit_loess
from halfstar.smoothing.neighbours import compute_knn_means
from halfstar.storage.scratch import materialize

SMOOTHERS = ("linear", "loess", "knn")

# Trend curve defaults: the number of grid points and the fraction of the data used in each local fit.
TREND_POINTS = 80
TREND_SPAN = Fraction(3, 4)


def apply_smoothers(
    df: DataFrame, k: int = DEFAULT_NEIGHBOURS, span: Fraction = DEFAULT_SPAN
) -> DataFrame:
    """Evaluate all ``SMOOTHERS`` at each distinct ``x``, one column per smoother. See ``build_axis`` for the input."""
    axis = build_axis(df)
    linear_fit, loess_df = run_concurrently(
        df.sparkSession, lambda: fit_line(df), lambda: fit_loess(axis, span)
    )
    smoothed = loess_df.join(compute_knn_means(axis, k), "x")
    return smoothed.select("x", linear_fit.at("x").alias("linear"), "loess", "knn")


def fit_trend_curve(
    points: DataFrame, n: int = TREND_POINTS, span: Fraction = TREND_SPAN
) -> DataFrame:
    """Evaluate a LOESS ``trend`` at ``n`` evenly spaced points across the range of ``x``, indexed by ``step``."""
    points = materialize(
        points.filter("x IS NOT NULL AND y IS NOT NULL").select("x", "y")
    )
    grid = (
        points.selectExpr("double(min(x)) AS first_x", "double(max(x)) AS last_x")
        .withColumn("step", explode(sequence(lit(0), lit(n - 1))))
        .selectExpr(
            "step", f"first_x + step * (last_x - first_x) / {max(n - 1, 1)} AS x"
        )
    )
    axis = build_axis(
        points.unionByName(grid.select("x"), allowMissingColumns=True), at_points=False
    )
    return grid.join(fit_loess(axis, span), "x").selectExpr(
        "step", "x", "loess AS trend"
    )
