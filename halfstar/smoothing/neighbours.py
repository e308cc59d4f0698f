"""k-nearest-neighbour smoothing and tuning of ``k``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from halfstar.functions.measures import pooled_rmse
from halfstar.operators.sampling import bootstrap_resample
from halfstar.parameters import (
    NEIGHBOUR_CHOICES,
    DEFAULT_NEIGHBOURS,
    DEFAULT_RESAMPLES,
    SEED,
)
from halfstar.smoothing.axis import order_axis
from halfstar.sources.tables import create_local_table


def compute_knn_means(axis: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Compute ``knn``, the mean ``y`` of the ``k`` nearest points, at each ``wanted`` value of ``x``.

    Points tied with the ``k``-th nearest are included; ``n_neighbours`` is the number actually used.
    """
    neighbours = _find_candidate_neighbours(axis, k).filter(col("n_closer") < k)
    return neighbours.groupBy("x").agg(
        F.sum("weight").alias("n_neighbours"), expr("sum(total) / sum(weight) AS knn")
    )


def tune_neighbours(
    points: DataFrame,
    key: str,
    k_values: Sequence[int] = NEIGHBOUR_CHOICES,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each neighbour count ``k`` by its out-of-bag RMSE over bootstrap resamples.

    ``points`` must have ``x``, ``y`` and a unique key, and is read more than once. All resamples and ``k`` values are
    scored in one job. ``chosen`` flags the lowest mean ``oob_rmse``, or the smallest ``k`` if scores tie or are missing.
    """
    k_values = sorted(set(k_values))
    resample_stats = (
        bootstrap_resample(points.select(key, "x", "y"), key, resamples, seed)
        .withColumn("left_out", expr("if(times_drawn = 0, y, NULL)"))
        .groupBy("replicate", "x")
        .agg(
            expr("sum(times_drawn) AS weight"),
            expr("sum(times_drawn * y) AS total"),
            expr("count(left_out) > 0 AS wanted"),
            expr("count(left_out) AS n_test"),
            expr("sum(left_out) AS test_total"),
            expr("sum(left_out * left_out) AS test_squares"),
        )
    )
    oob_columns = ["n_test", "test_total", "test_squares"]
    predictions = (
        _find_candidate_neighbours(
            order_axis(resample_stats, ["replicate"]),
            max(k_values),
            ["replicate"],
            oob_columns,
        )
        .withColumn("k", explode(lit(k_values)))
        .filter("n_closer < k")
        .groupBy("replicate", "x", "k", *oob_columns)
        .agg(expr("sum(total) / sum(weight) AS knn"))
    )
    resample_rmse = predictions.groupBy("k", "replicate").agg(
        pooled_rmse(col("knn")).alias("rmse")
    )
    rmse_by_k = dict(resample_rmse.groupBy("k").agg(F.round(avg("rmse"), 12)).collect())
    best_k = min(k_values, key=lambda k: rmse_by_k.get(k, 0.0))
    n_points = points.count()
    return create_local_table(
        points.sparkSession,
        [(k, n_points, rmse_by_k.get(k), k == best_k) for k in k_values],
        "k int, n_points bigint, oob_rmse double, chosen boolean",
    )


def get_best_neighbour_count(trials: DataFrame) -> int:
    """Return the ``k`` selected by ``tune_neighbours``."""
    return next(trial.k for trial in trials.collect() if trial.chosen)


def _find_candidate_neighbours(
    axis: DataFrame,
    k: int,
    group_by: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each query point to the ``k`` nearest points on each side, a superset of its nearest neighbours.

    ``n_closer`` is the number of points strictly closer than the candidate.
    """
    points = axis.filter("weight > 0").selectExpr(
        *group_by, "position", "x AS point_x", "rank", "weight", "total"
    )
    positions_expr = (
        f"explode(sequence(position - {k - 1}, position + {k})) AS position"
    )
    query_points = axis.filter("wanted").selectExpr(
        *group_by, *extra_columns, "x", "rank AS own_rank", positions_expr
    )
    points_between = expr("if(point_x <= x, own_rank - rank, rank - weight - own_rank)")
    pairs = query_points.join(points, [*group_by, "position"]).filter(
        points_between < k
    )
    distance_window = Window.partitionBy(*group_by, "x").orderBy("distance")
    cumulative_weight = F.sum("weight").over(
        distance_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tied_weight = F.sum("weight").over(
        distance_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return pairs.withColumn("distance", expr("abs(point_x - x)")).withColumn(
        "n_closer", cumulative_weight - tied_weight
    )
