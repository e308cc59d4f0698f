"""Tuning of the regularization penalties for movie and user effects by test RMSE."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from halfstar.functions.measures import rmse_from_sse, sum_squared_error
from halfstar.models.sides import MovieSplitTotals, compute_user_split_totals
from halfstar.sources.tables import create_local_table

# Search grids from 0 to 10: steps of 0.1 for tuning one penalty at a time, and integers for tuning both jointly.
PENALTY_GRID = tuple(step / 10 for step in range(101))
JOINT_PENALTY_GRID = tuple(range(11))

# RMSEs within this tolerance differ only by floating-point summation order and are treated as ties.
RMSE_TOLERANCE = 1e-14

SCORE_SCHEMA = "n_scored bigint, rmse double, best boolean"


def movie_penalty_curve(
    movie_totals: MovieSplitTotals, grid: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return the test RMSE of ``mu + b_i`` for each penalty in an ascending grid; ``best`` flags the first minimum."""
    centered = movie_totals.totals.select(
        lit(0).alias("variant"),
        "n",
        (col("total") - col("n") * movie_totals.mu).alias("total"),
        "n_test",
        (col("test_total") - col("n_test") * movie_totals.mu).alias("test_total"),
        sum_squared_error(movie_totals.mu).alias("test_squares"),
    )
    rows = [
        (step, float(grid[step]), *score)
        for (_, step), score in _sweep_penalties(centered, 1, grid).items()
    ]
    return create_local_table(
        centered.sparkSession, rows, f"step int, penalty double, {SCORE_SCHEMA}"
    )


def user_penalty_curve(
    ratings: DataFrame,
    movie_totals: MovieSplitTotals,
    movie_penalty: float,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return the test RMSE of ``mu + b_i + b_u`` for each user penalty, with the movie penalty held fixed.

    Only test ratings of users in the train split are scored. ``best`` flags the first minimum.
    """
    scores = _sweep_penalties(
        _user_totals_by_movie_penalty(ratings, movie_totals, [movie_penalty]), 1, grid
    )
    return create_local_table(
        ratings.sparkSession,
        [
            (step, float(movie_penalty), float(grid[step]), *score)
            for (_, step), score in scores.items()
        ],
        f"step int, movie_penalty double, penalty double, {SCORE_SCHEMA}",
    )


def grid_search_penalties(
    ratings: DataFrame,
    movie_totals: MovieSplitTotals,
    grid: Sequence[int] = JOINT_PENALTY_GRID,
) -> DataFrame:
    """Return the test RMSE of ``mu + b_i + b_u`` for every pair of integer penalties, in one pass over the ratings."""
    scores = _sweep_penalties(
        _user_totals_by_movie_penalty(ratings, movie_totals, list(grid)),
        len(grid),
        grid,
    )
    return create_local_table(
        ratings.sparkSession,
        [
            (grid[variant], grid[step], *score)
            for (variant, step), score in scores.items()
        ],
        f"movie_penalty int, user_penalty int, {SCORE_SCHEMA}",
    )


def get_best_penalty(curve: DataFrame, default: float | None = None) -> float:
    """Return the penalty flagged as best. If nothing was scored, return ``default`` if given, else the smallest."""
    best_row = min(curve.collect(), key=lambda row: (not row.best, row.penalty))
    return best_row.penalty if best_row.best or default is None else default


def _user_totals_by_movie_penalty(
    ratings: DataFrame, movie_totals: MovieSplitTotals, movie_penalties: list[float]
) -> DataFrame:
    user_totals = compute_user_split_totals(ratings, movie_totals, movie_penalties)
    return user_totals.select(posexplode("sides").alias("variant", "side")).select(
        "variant", "side.*"
    )


def _sweep_penalties(
    split_totals: DataFrame, n_variants: int, grid: Sequence[float]
) -> dict[tuple[int, int], tuple]:
    """Return ``(n_scored, rmse, best)`` for each residual variant and grid step.

    A key's effect is ``total / (n + penalty)``, so keys with the same ``n`` can be pre-aggregated before the grid is
    applied. This reduces even the largest table to a few thousand rows.
    """
    coefficients = split_totals.groupBy("variant", "n").agg(
        F.sum("n_test").alias("n_test"),
        F.sum("test_squares").alias("constant"),
        expr("sum(total * test_total) AS linear"),
        expr("sum(total * total * n_test) AS quadratic"),
    )
    penalty_literals = ", ".join(f"{float(penalty)}D" for penalty in grid)
    sse = expr(
        "sum(constant - (2 * linear - quadratic / (n + penalty)) / (n + penalty))"
    )
    curve = (
        coefficients.selectExpr(
            "*", f"posexplode(array({penalty_literals})) AS (step, penalty)"
        )
        .groupBy("variant", "step")
        .agg(
            F.sum("n_test").alias("n_scored"),
            rmse_from_sse(sse, F.sum("n_test")).alias("rmse"),
        )
    )
    scores = {
        (row.variant, row.step): (row.n_scored, row.rmse) for row in curve.collect()
    }
    min_rmse = min((rmse for _, rmse in scores.values()), default=0.0)
    best_point = min(
        (
            point
            for point, (_, rmse) in scores.items()
            if rmse <= min_rmse + RMSE_TOLERANCE
        ),
        default=None,
    )
    grid_points = product(range(n_variants), range(len(grid)))
    return {
        point: (*scores.get(point, (0, None)), point == best_point)
        for point in grid_points
    }
