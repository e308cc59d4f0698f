"""Movie and user effects, fitted sequentially, each in one pass on the residuals of the preceding terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from halfstar.functions.measures import double, regularized_effect
from halfstar.operators.joins import as_counted_table, lookup_join, streamed_lookup_join
from halfstar.operators.totals import global_mean_subquery, count_and_sum_by
from halfstar.parameters import MOVIE_PENALTY, USER_PENALTY
from halfstar.sources.tables import drop_null_ratings
from halfstar.storage.scratch import materialize


@dataclass(frozen=True)
class Baseline:
    """The three-term model: global mean ``mu``, regularized movie effect ``b_i`` and regularized user effect ``b_u``."""

    mu: float | None
    movies: DataFrame
    users: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``mu``, ``b_i`` and ``b_u``; an effect is null for a movie or user not seen in training.

        Skewed join keys are split using their training counts, which suits the training ratings and any split with a
        similar key distribution.
        """
        joined = lookup_join(
            df,
            movie_id=as_counted_table(self.movies),
            user_id=as_counted_table(self.users),
        )
        return joined.select(*df.columns, double(self.mu).alias("mu"), "b_i", "b_u")

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add the model terms and the ``residual`` of each rating."""
        return self.attach(drop_null_ratings(ratings)).withColumn(
            "residual", expr("rating - mu - b_i - b_u")
        )


def fit_baseline(
    ratings: DataFrame,
    movie_penalty: float = MOVIE_PENALTY,
    user_penalty: float = USER_PENALTY,
) -> Baseline:
    movie_totals = materialize(count_and_sum_by(ratings, "movie_id"))
    mu = movie_totals.selectExpr("sum(total) / sum(n)").first()[0]
    movie_effects = fit_movie_effects(movie_totals, mu, movie_penalty)
    return Baseline(
        mu,
        movie_effects,
        materialize(fit_user_effects(ratings, mu, movie_effects, user_penalty)),
    )


def fit_movie_effects(
    movie_totals: DataFrame, mu: float | None, penalty: float
) -> DataFrame:
    """Return ``n`` and ``b_i = sum(rating - mu) / (n + penalty)`` for each movie, computed from its totals."""
    return movie_totals.select(
        "movie_id", "n", regularized_effect(penalty, double(mu)).alias("b_i")
    )


def fit_user_effects(
    ratings: DataFrame, mu: float | None, movie_effects: DataFrame, penalty: float
) -> DataFrame:
    """Return ``n`` and ``b_u = sum(rating - mu - b_i) / (n + penalty)`` for each user."""
    joined = streamed_lookup_join(
        ratings,
        "movie_id",
        as_counted_table(movie_effects.select("movie_id", "n", "b_i")),
    )
    user_totals = count_and_sum_by(joined, "user_id", value=expr("rating - b_i"))
    return user_totals.select(
        "user_id", "n", regularized_effect(penalty, double(mu)).alias("b_u")
    )


def add_movie_effects(
    movie_totals: DataFrame, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Add ``b_i`` to the totals of all movies; both it and the global mean need only ``n`` and ``total``."""
    return movie_totals.withColumn(
        "b_i",
        regularized_effect(
            penalty, movie_totals.selectExpr("sum(total) / sum(n)").scalar()
        ),
    )


def compare_movie_effects(
    ratings: DataFrame, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Return each movie's unregularized effect ``b_i`` and regularized effect ``b_i_reg``."""
    mu = col("mu")
    movie_totals = count_and_sum_by(ratings, "movie_id")
    return movie_totals.withColumn("mu", global_mean_subquery(movie_totals)).select(
        "movie_id",
        "mu",
        "n",
        regularized_effect(0, mu).alias("b_i"),
        regularized_effect(penalty, mu).alias("b_i_reg"),
    )


def compare_user_effects(
    ratings: DataFrame,
    movie_penalty: float = MOVIE_PENALTY,
    user_penalty: float = USER_PENALTY,
) -> DataFrame:
    """Return each user's unregularized effect ``b_u`` and regularized effect ``b_u_reg``.

    ``b_u`` is fitted after the unregularized movie effects, and ``b_u_reg`` after the regularized ones.
    """
    movie_effects = materialize(compare_movie_effects(ratings, movie_penalty))
    movie_means = movie_effects.selectExpr(
        "movie_id", "n", "mu + b_i AS plain_mean", "mu + b_i_reg AS shrunk_mean"
    )
    return (
        lookup_join(drop_null_ratings(ratings), movie_id=as_counted_table(movie_means))
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            expr("avg(rating - plain_mean) AS b_u"),
            expr("sum(rating - shrunk_mean) AS total"),
        )
        .select(
            "user_id", "n", "b_u", regularized_effect(user_penalty).alias("b_u_reg")
        )
    )


def build_effect_series(ratings: DataFrame) -> DataFrame:
    """Return the unregularized movie and user effects and raw user means in long format: ``series`` and ``value``."""
    movie_effects = materialize(
        compare_movie_effects(ratings).selectExpr(
            "movie_id", "n", "b_i", "mu + b_i AS mean"
        )
    )
    user_series = (
        lookup_join(
            drop_null_ratings(ratings),
            movie_id=as_counted_table(movie_effects.drop("b_i")),
        )
        .groupBy("user_id")
        .agg(
            expr("avg(rating - mean) AS user_effect"), avg("rating").alias("user_mean")
        )
        .unpivot([], ["user_effect", "user_mean"], "series", "value")
    )
    return movie_effects.selectExpr(
        "'movie_effect' AS series", "b_i AS value"
    ).unionByName(user_series)
