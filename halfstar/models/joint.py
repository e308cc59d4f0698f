"""Movie and user effects fitted together, by ridge regression or, without penalties, ordinary least squares."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.functions.measures import double, regularized_effect
from halfstar.models.effects import Baseline, fit_baseline, fit_user_effects
from halfstar.operators.blocks import Batches, block_reader
from halfstar.operators.joins import lookup_join
from halfstar.operators.layout import in_user_blocks
from halfstar.operators.totals import count_and_sum_by
from halfstar.parameters import MOVIE_PENALTY, USER_PENALTY
from halfstar.sources.tables import RATING_KEY_COLUMNS, drop_null_ratings
from halfstar.storage.scratch import (
    materialize,
    materialize_small,
    new_scratch_path,
    scratch_scope,
)
from halfstar.storage.stored import StoredTable

TOLERANCE = 5e-5

# In exact arithmetic the solver needs at most one iteration per movie. It is considered stalled once it exceeds that
# many iterations plus this margin without improving.
STALL_MARGIN = 20

USER_EFFECT_SUMS_SCHEMA = "movie_id bigint, b_u double"


@dataclass(frozen=True)
class JointFit:
    """The result of a joint fit. ``largest_gap`` is the maximum change from refitting any single effect on its own."""

    baseline: Baseline
    iterations: int
    largest_gap: float
    converged: bool

    def effects(self) -> DataFrame:
        """Return ``kind``, ``id``, ``n``, ``mu`` and ``effect`` for every movie and user."""
        movies = self.baseline.movies.selectExpr(
            "'movie' AS kind", "movie_id AS id", "n", "b_i AS effect"
        )
        users = self.baseline.users.selectExpr(
            "'user' AS kind", "user_id AS id", "n", "b_u AS effect"
        )
        return movies.unionByName(users).select(
            "kind", "id", "n", double(self.baseline.mu).alias("mu"), "effect"
        )


def fit_jointly(
    ratings: DataFrame,
    movie_penalty: float = MOVIE_PENALTY,
    user_penalty: float = USER_PENALTY,
    tolerance: float = TOLERANCE,
    max_iterations: int | None = None,
) -> JointFit:
    """Minimize the sum of squared residuals plus L2 penalties on the movie and user effects, with the mean held fixed.

    The optimal user effects have a closed form given the movie effects, which reduces the problem to a linear system
    in the movie effects. It is solved by conjugate gradient, warm-started from the one-pass baseline. Each iteration
    is one pass over the ratings, partitioned by user, and far fewer are needed than with alternating least squares.

    The solver runs until the tolerance is met. ``converged`` is false only if it reaches the caller's
    ``max_iterations`` or stalls because of rounding error.
    """
    initial = fit_baseline(ratings, movie_penalty, user_penalty)
    rating_keys = drop_null_ratings(ratings).select(RATING_KEY_COLUMNS)
    with in_user_blocks(rating_keys, initial.users) as layout:

        def add_user_effect_sums(
            movies: DataFrame, block_effects: DataFrame, active_users: DataFrame
        ) -> DataFrame:
            effects = block_effects.unionByName(
                lookup_join(layout.active, user_id=active_users).select(
                    "movie_id", "b_u"
                )
            )
            return movies.join(
                effects.groupBy("movie_id").agg(F.sum("b_u").alias("raters")),
                "movie_id",
            )

        def matvec(state: DataFrame) -> DataFrame:
            """Add ``change``, the decrease in each movie's residual after a step of ``direction`` and a user refit."""
            directions = state.select("movie_id", "direction")
            totals = count_and_sum_by(
                layout.active_with_movies(directions), "user_id", value="direction"
            )
            active_users = materialize_small(
                totals.select("user_id", regularized_effect(user_penalty).alias("b_u"))
            )
            block_effects = layout.blocks_with_movies(directions).applyInArrow(
                _make_user_adjustment_fn(user_penalty), USER_EFFECT_SUMS_SCHEMA
            )
            adjusted = add_user_effect_sums(state, block_effects, active_users)
            return adjusted.withColumn(
                "change", F.expr("diagonal * direction - raters")
            )

        initial_block_effects = layout.lists.selectExpr(
            "explode(movie_ids) AS movie_id", "b_u"
        )
        system = add_user_effect_sums(
            initial.movies, initial_block_effects, layout.active_users
        ).selectExpr(
            "movie_id",
            "n",
            "b_i AS solution",
            "-raters AS residual",
            f"n + {float(movie_penalty)}D AS diagonal",
        )
        final_state, iterations, max_residual = _solve_conjugate_gradient(
            system, matvec, tolerance, max_iterations
        )

    movie_effects = final_state.selectExpr("movie_id", "n", "solution AS b_i")
    user_effects = materialize(
        fit_user_effects(ratings, initial.mu, movie_effects, user_penalty)
    )
    return JointFit(
        Baseline(initial.mu, movie_effects, user_effects),
        iterations,
        max_residual,
        max_residual <= tolerance,
    )


def _make_user_adjustment_fn(user_penalty: float) -> Callable[[Batches], Batches]:
    """Build the Arrow UDF that fits a block's user effects to the movies' ``direction`` and sums them per movie."""
    read_block = block_reader()

    def sum_user_adjustments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = read_block(batches)
        movie_indices = pd.Index(block["movie_id"]).get_indexer(block.pop("movie_ids"))
        counts = block["n"]
        user_effects = np.add.reduceat(
            block["direction"][movie_indices], counts.cumsum() - counts
        ) / (counts + user_penalty)
        totals = np.bincount(movie_indices, user_effects.repeat(counts))
        yield pa.record_batch(
            {"movie_id": block["movie_id"].astype(np.int64), "b_u": totals}
        )

    return sum_user_adjustments


def _solve_conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int | None,
) -> tuple[DataFrame, int, float]:
    """Run Jacobi-preconditioned conjugate gradient until no ``abs(residual / diagonal)`` exceeds the tolerance.

    ``matvec`` adds the product of the system matrix and ``direction`` as ``change``. Return the final state with its
    ``solution``, the number of iterations and the largest such preconditioned residual.
    """

    def compute_residual_norms(state: DataFrame) -> tuple[float, float]:
        norm_sq, max_norm = state.selectExpr(
            "sum(residual * residual / diagonal)", "max(abs(residual / diagonal))"
        ).first()
        return norm_sq or 0.0, max_norm or 0.0

    spark = system.sparkSession
    state_table = StoredTable(spark, new_scratch_path(spark, "solver"))
    state = state_table.write(system).withColumn("direction", lit(0.0))
    norm_sq, max_residual = compute_residual_norms(state)
    iterations, beta = 0, 0.0
    best_norm_sq = norm_sq
    best_iteration = 0
    stall_limit = state.count() + STALL_MARGIN
    while (
        max_residual > tolerance
        and iterations != max_iterations
        and iterations - best_iteration <= stall_limit
    ):
        state = state.withColumn(
            "direction", F.expr(f"residual / diagonal + {beta}D * direction")
        )
        with scratch_scope(spark):
            state = state_table.write(matvec(state).select(*state.columns, "change"))
        state_table.release_superseded()

        curvature = state.selectExpr("sum(direction * change)").first()[0]
        if not (norm_sq > 0 and curvature > 0):
            break
        alpha = norm_sq / curvature
        updates = {
            "solution": f"solution + {alpha}D * direction",
            "residual": f"residual - {alpha}D * change",
        }
        state = state.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("change")
        previous_norm_sq = norm_sq
        norm_sq, max_residual = compute_residual_norms(state)
        iterations = iterations + 1
        beta = norm_sq / previous_norm_sq
        if norm_sq < best_norm_sq:
            best_norm_sq, best_iteration = norm_sq, iterations
    return state, iterations, max_residual
