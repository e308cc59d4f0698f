"""Evaluate unregularised and regularised baselines on test ratings, overall and for their top-ranked movies."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.concurrency import run_concurrently
from halfstar.functions.measures import pooled_rmse, regularized_effect, sum_or_zero
from halfstar.models.sides import MovieSplitTotals, compute_user_split_totals
from halfstar.operators.ordering import top_k_with_ties
from halfstar.operators.profiles import add_movie_details
from halfstar.parameters import MOVIE_PENALTY, USER_PENALTY
from halfstar.sources.tables import create_local_table

METHODS = (
    "mu",
    "mu+b_i",
    "mu+b_i+b_u",
    "mu+b_i_reg",
    "mu+b_i_reg+b_u",
    "mu+b_i_reg+b_u_reg",
)

# A movie counts as outstanding if it has more than one training rating and their mean exceeds this threshold.
HIGH_MEAN_THRESHOLD = 4.5
TOP_N_MOVIES = 5

# RMSEs are rounded to this many decimals for ranking. Ties follow the order of METHODS.
RANKING_DECIMALS = 9


class ModelScore(NamedTuple):
    """A model's RMSE over the ``n_scored`` rows, out of ``n_total``, for which all of its terms are available."""

    method: str
    n_total: int
    n_scored: int
    rmse: float | None


def baseline_scores(
    ratings: DataFrame,
    movie_totals: MovieSplitTotals,
    movie_penalty: float = MOVIE_PENALTY,
    user_penalty: float = USER_PENALTY,
) -> list[ModelScore]:
    """Return the test score of each of ``METHODS``, in that order.

    ``b_u`` is always fitted on the residuals of the unregularised ``b_i``.
    """
    movie_scores_df = movie_totals.totals.agg(
        sum_or_zero("n_test").alias("n_total"),
        pooled_rmse(movie_totals.mu).alias("mu"),
        pooled_rmse(movie_totals.shrunk_mean(0)).alias("mu+b_i"),
        pooled_rmse(movie_totals.shrunk_mean(movie_penalty)).alias("mu+b_i_reg"),
    )
    user_scores_df = (
        compute_user_split_totals(ratings, movie_totals, [0, movie_penalty])
        .selectExpr(
            "sides[0].total / sides[0].n AS b_u", "posexplode(sides) AS (shrunk, side)"
        )
        .select("b_u", "shrunk", "side.*")
        .groupBy("shrunk")
        .agg(
            F.sum("n_test").alias("n_scored"),
            pooled_rmse(col("b_u")).alias("b_u"),
            pooled_rmse(regularized_effect(user_penalty)).alias("b_u_reg"),
        )
    )
    movie_scores, user_scores = run_concurrently(
        ratings.sparkSession, movie_scores_df.first, user_scores_df.collect
    )

    results = {
        method: (movie_scores.n_total, movie_scores[method])
        for method in ("mu", "mu+b_i", "mu+b_i_reg")
    }
    for row in user_scores:
        base_model = "mu+b_i_reg" if row.shrunk else "mu+b_i"
        results |= {
            f"{base_model}+{term}": (row.n_scored, row[term])
            for term in ("b_u", "b_u_reg")
        }
    return [
        ModelScore(method, movie_scores.n_total, *results.get(method, (0, None)))
        for method in METHODS
    ]


def rank_baselines(ratings: DataFrame, movie_totals: MovieSplitTotals) -> DataFrame:
    """Return ``baseline_scores`` as a DataFrame with a rank column, ``place``, where 1 is the worst model."""
    worst_first = sorted(
        baseline_scores(ratings, movie_totals),
        key=lambda score: (
            score.rmse is None,
            -round(score.rmse or 0, RANKING_DECIMALS),
        ),
    )
    return create_local_table(
        ratings.sparkSession,
        [(*score, rank) for rank, score in enumerate(worst_first, 1)],
        "method string, n_total bigint, n_scored bigint, rmse double, place int",
    )


def outstanding_movies(
    movie_totals: MovieSplitTotals,
    movies: DataFrame,
    threshold: float = HIGH_MEAN_THRESHOLD,
) -> DataFrame:
    """Return movies with more than one training rating whose unregularised train mean exceeds ``threshold``.

    Their test means show how much of the high train mean is sampling noise.
    """
    high_mean_totals = movie_totals.totals.filter(
        (col("n") > 1) & (col("total") > col("n") * threshold)
    )
    return add_movie_details(high_mean_totals, movies).selectExpr(
        "movie_id",
        "title",
        "n AS n_train",
        "total / n AS train_mean",
        "test_total / n_test AS test_mean",
    )


def best_shrunk_movies(
    movie_totals: MovieSplitTotals,
    movies: DataFrame,
    penalty: float = MOVIE_PENALTY,
    k: int = TOP_N_MOVIES,
) -> DataFrame:
    """Return the top ``k`` movies by regularised train mean, including ties, with their test means."""
    top_movies = top_k_with_ties(
        movie_totals.totals.withColumn(
            "shrunk_mean", movie_totals.shrunk_mean(penalty)
        ),
        "shrunk_mean",
        k,
    )
    return add_movie_details(top_movies, movies).selectExpr(
        "movie_id",
        "title",
        "place",
        "n AS n_train",
        "shrunk_mean",
        "test_total / n_test AS test_mean",
    )
