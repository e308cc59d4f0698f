"""Queries that evaluate the baseline models (mean, movie and user effects) and tune their regularization."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.backtest import backtest_by_year
from halfstar.models.baselines import (
    METHODS,
    best_shrunk_movies,
    outstanding_movies,
    rank_baselines,
)
from halfstar.models.effects import fit_baseline
from halfstar.models.penalties import (
    get_best_penalty,
    movie_penalty_curve,
    grid_search_penalties,
    user_penalty_curve,
)
from halfstar.models.sides import movie_sides
from halfstar.models.uncertainty import bootstrap_rmse_interval
from halfstar.operators.splits import mark_test_rows, train_and_test_rows
from halfstar.queries import sql
from halfstar.sources.tables import read_movies, read_ratings, read_rating_values
from halfstar.storage.scratch import materialize


def baseline_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six models by test RMSE, worst first, from the global mean to regularized movie and user effects."""
    train_test_df = materialize(mark_test_rows(read_rating_values(spark, data_dir)))
    return rank_baselines(train_test_df, movie_sides(train_test_df))


BASELINE_SCORES_CTES = f"""
baseline_terms AS MATERIALIZED (
    SELECT rating, plain_movie.mu, plain_movie.b_i, plain_user.b_u,
           shrunk_movie.b_i AS b_i_reg, shrunk_user.b_u AS b_u_reg
    FROM test JOIN plain_movie USING (movie_id) JOIN shrunk_movie USING (movie_id)
    LEFT JOIN plain_user USING (user_id) LEFT JOIN shrunk_user USING (user_id)
),
baseline_scores AS ({sql.scores(METHODS, "baseline_terms")})"""

BASELINE_MODEL_SCORES_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.baseline("plain", "train", "0", "0")}, {sql.baseline("shrunk", "train")},
{BASELINE_SCORES_CTES}
SELECT * EXCLUDE (step), (row_number() OVER (ORDER BY round(rmse, 9) DESC NULLS LAST, step))::INTEGER AS place
FROM baseline_scores
"""


def tune_movie_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE for each movie penalty from 0 to 10, with the best one flagged."""
    return movie_penalty_curve(
        movie_sides(mark_test_rows(read_rating_values(spark, data_dir)))
    )


TUNE_MOVIE_LAMBDA_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.PENALTY_CURVES_CTES}
SELECT step, penalty, n_scored, rmse, n_scored > 0 AND penalty = movie_penalty AS best FROM movie_curve, best_movie
"""


def tune_user_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE for each user penalty given the best movie penalty, with the best one flagged."""
    train_test_df = materialize(mark_test_rows(read_rating_values(spark, data_dir)))
    movie_totals = movie_sides(train_test_df)
    return user_penalty_curve(
        train_test_df, movie_totals, get_best_penalty(movie_penalty_curve(movie_totals))
    )


TUNE_USER_LAMBDA_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.PENALTY_CURVES_CTES}
SELECT step, movie_penalty, penalty, n_scored, rmse, n_scored > 0 AND penalty = user_penalty AS best
FROM user_curve, best_movie, best_user
"""


def tune_lambdas_jointly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search both penalties by test RMSE, since tuning them sequentially can miss the best pair."""
    train_test_df = materialize(mark_test_rows(read_rating_values(spark, data_dir)))
    return grid_search_penalties(train_test_df, movie_sides(train_test_df))


TUNE_LAMBDAS_JOINTLY_SQL = f"""
WITH {sql.TRAIN_TEST_CTES},
movie_grid AS (SELECT range::INTEGER AS movie_penalty FROM range(11)),
user_grid AS (SELECT range::INTEGER AS user_penalty FROM range(11)),
movie_means AS MATERIALIZED (
    SELECT movie_penalty, movie_id, mu + sum(rating - mu) / (count(*) + movie_penalty) AS movie_mean
    FROM train, (SELECT avg(rating) AS mu FROM train), movie_grid GROUP BY movie_penalty, movie_id, mu
),
user_terms AS MATERIALIZED (
    SELECT movie_penalty, user_penalty, user_id, sum(rating - movie_mean) / (count(*) + user_penalty) AS b_u
    FROM train JOIN movie_means USING (movie_id), user_grid GROUP BY movie_penalty, user_penalty, user_id
),
surface AS (
    SELECT movie_penalty, user_penalty, count(rating) AS n_scored, {sql.rmse("rating - movie_mean - b_u")} AS rmse
    FROM movie_grid CROSS JOIN user_grid
    LEFT JOIN (test JOIN movie_means USING (movie_id) JOIN user_terms USING (movie_penalty, user_id))
        USING (movie_penalty, user_penalty)
    GROUP BY movie_penalty, user_penalty
)
SELECT *, n_scored > 0 AND row_number() OVER (ORDER BY round(rmse, 13), movie_penalty, user_penalty) = 1 AS best
FROM surface
"""


def overfit_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with a very high train mean alongside their test mean, to show why effects are regularized."""
    movie_totals = movie_sides(mark_test_rows(read_rating_values(spark, data_dir)))
    return outstanding_movies(movie_totals, read_movies(spark, data_dir))


OVERFIT_MOVIES_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}
SELECT movie_id, title, n_train, train_mean, test_mean
FROM (SELECT movie_id, count(*) AS n_train, avg(rating) AS train_mean FROM train GROUP BY movie_id)
JOIN (SELECT movie_id, avg(rating) AS test_mean FROM test GROUP BY movie_id) USING (movie_id)
LEFT JOIN movies USING (movie_id)
WHERE n_train > 1 AND train_mean > 4.5
"""


def top_regularized_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by regularized mean rating, alongside their test mean."""
    movie_totals = movie_sides(mark_test_rows(read_rating_values(spark, data_dir)))
    return best_shrunk_movies(movie_totals, read_movies(spark, data_dir))


TOP_REGULARIZED_MOVIES_SQL = f"""
WITH {sql.TRAIN_TEST_CTES},
shrunk AS (
    SELECT movie_id, count(*) AS n_train, mu + (sum(rating) - count(*) * mu) / (count(*) + 2.3) AS shrunk_mean
    FROM train, (SELECT avg(rating) AS mu FROM train) GROUP BY movie_id, mu
)
SELECT movie_id, title, (rank() OVER (ORDER BY shrunk_mean DESC))::INTEGER AS place, n_train, shrunk_mean, test_mean
FROM shrunk JOIN (SELECT movie_id, avg(rating) AS test_mean FROM test GROUP BY movie_id) USING (movie_id)
LEFT JOIN movies USING (movie_id)
QUALIFY place <= 5
"""


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's test RMSE with a 95% bootstrap confidence interval, to distinguish real gains from noise."""
    train_test_df = train_and_test_rows(read_rating_values(spark, data_dir))
    return bootstrap_rmse_interval(
        fit_baseline(train_test_df.filter("NOT is_test")).residuals(
            train_test_df.filter("is_test")
        )
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each year, fitting it on all earlier years."""
    return backtest_by_year(read_ratings(spark, data_dir))


YEARLY_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, year(rated_at)::INTEGER AS own_year FROM ratings WHERE rating + year(rated_at) IS NOT NULL),
past AS MATERIALIZED (
    SELECT * FROM dated JOIN (SELECT DISTINCT own_year AS rating_year FROM dated) ON own_year < rating_year
),
means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY rating_year),
movie_terms AS MATERIALIZED (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 2.3) AS b_i
    FROM past JOIN means USING (rating_year) GROUP BY rating_year, movie_id
),
user_terms AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 4.8) AS b_u
    FROM past JOIN means USING (rating_year) JOIN movie_terms USING (rating_year, movie_id)
    GROUP BY rating_year, user_id
)
SELECT rating_year, n_train, count(*) AS n_test, count(*) FILTER (b_i + b_u IS NULL) AS n_cold,
       {sql.rmse("rating - mu")} AS rmse_mean,
       {sql.rmse("rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)")} AS rmse_model
FROM (SELECT *, own_year AS rating_year FROM dated) JOIN means USING (rating_year)
LEFT JOIN movie_terms USING (rating_year, movie_id) LEFT JOIN user_terms USING (rating_year, user_id)
GROUP BY rating_year, n_train
"""
