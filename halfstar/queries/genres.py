"""Queries for genre statistics and genre effects on ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import genres as genre_models
from halfstar.models.additive import ModelFit
from halfstar.models.sides import movie_sides
from halfstar.operators.genres import (
    combination_error_bars,
    explode_genres,
    genre_counts,
    genre_error_bars,
)
from halfstar.operators.splits import mark_test_rows, train_and_test_rows
from halfstar.queries import sql
from halfstar.sources.tables import read_movies, read_ratings, read_rating_values

EXPLODED_GENRE_COLUMNS = "unnest(string_split(genres, '|')) AS genre, len(string_split(genres, '|')) AS genre_count"

ERROR_BAR_COLUMNS = """count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(n) AS std_error,
       mean_rating - 2 * std_error AS low, mean_rating + 2 * std_error AS high"""


def explode_rating_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ratings into long format, with one row per rating and genre."""
    return explode_genres(
        read_rating_values(spark, data_dir), read_movies(spark, data_dir)
    )


EXPLODE_RATING_GENRES_SQL = f"""
WITH {sql.RATED_CTE}, joined AS (SELECT *, string_split(genres, '|') AS pieces FROM rated LEFT JOIN movies USING (movie_id))
SELECT user_id, movie_id, generate_subscripts(pieces, 1)::INTEGER AS place, unnest(pieces) AS genre,
       len(pieces)::INTEGER AS genre_count, rating
FROM joined
UNION ALL SELECT user_id, movie_id, 0, NULL, 0, rating FROM joined WHERE genres IS NULL
"""


def genre_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated movies by their number of genres."""
    return genre_counts(
        read_rating_values(spark, data_dir), read_movies(spark, data_dir)
    )


GENRE_COUNT_DISTRIBUTION_SQL = f"""
WITH {sql.RATED_CTE}
SELECT len(string_split(genres, '|'))::INTEGER AS genre_count, count(DISTINCT movie_id) AS n_movies
FROM rated JOIN movies USING (movie_id) WHERE genres IS NOT NULL GROUP BY genre_count
"""


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations that meet the minimum support by ascending mean rating, with error bars."""
    return combination_error_bars(
        read_rating_values(spark, data_dir), read_movies(spark, data_dir)
    )


GENRE_COMBINATION_STATS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT genres, {ERROR_BAR_COLUMNS}, (row_number() OVER (ORDER BY avg(rating), genres))::INTEGER AS place
FROM rated JOIN movies USING (movie_id) WHERE genres IS NOT NULL GROUP BY genres HAVING n >= 1000
"""


def single_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres that meet the minimum support by ascending mean rating, with error bars."""
    return genre_error_bars(
        read_rating_values(spark, data_dir), read_movies(spark, data_dir)
    )


SINGLE_GENRE_STATS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT genre, {ERROR_BAR_COLUMNS}, (row_number() OVER (ORDER BY avg(rating), genre))::INTEGER AS place
FROM (SELECT rating, {EXPLODED_GENRE_COLUMNS} FROM rated JOIN movies USING (movie_id)) GROUP BY genre HAVING n >= 1000
"""


def genre_combination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE per genre combination, predicting the global mean plus the combination's effect."""
    split_stats = movie_sides(mark_test_rows(read_rating_values(spark, data_dir)))
    return genre_models.combination_scores(split_stats, read_movies(spark, data_dir))


GENRE_COMBINATION_MODEL_SQL = f"""
WITH {sql.TRAIN_TEST_CTES},
fitted AS (
    SELECT genres, mu, count(*) AS n_train, avg(rating - mu) AS b_g
    FROM train JOIN movies USING (movie_id), (SELECT avg(rating) AS mu FROM train)
    GROUP BY genres, mu HAVING n_train >= 1000
),
errors AS MATERIALIZED (
    SELECT *, rating - mu - b_g AS error FROM test JOIN movies USING (movie_id) JOIN fitted USING (genres)
)
SELECT genres, n_train, b_g, count(*) AS n_test, {sql.rmse("error")} AS rmse,
       (SELECT {sql.rmse("error")} FROM errors) AS overall_rmse
FROM errors GROUP BY genres, n_train, b_g
"""


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-genre effects, with each residual either duplicated or split evenly across the movie's genres."""
    return genre_models.fit_genre_effects_on_mean(
        read_rating_values(spark, data_dir), read_movies(spark, data_dir)
    )


GENRE_EFFECTS_SELECT = f"""
SELECT genre, count(*) AS n, avg(residual) AS duplicated_effect, avg(residual / genre_count) AS shared_effect
FROM (SELECT residual, {EXPLODED_GENRE_COLUMNS} FROM fit_leftover) GROUP BY genre"""

SINGLE_GENRE_EFFECTS_SQL = f"""
WITH {sql.RATED_CTE},
fit_leftover AS (
    SELECT genres, rating - (SELECT avg(rating) FROM rated) AS residual FROM rated JOIN movies USING (movie_id)
)
{GENRE_EFFECTS_SELECT}
"""


def single_genre_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of three methods of adding per-genre effects to the global mean."""
    split_stats = movie_sides(mark_test_rows(read_rating_values(spark, data_dir)))
    return genre_models.evaluate_genre_effects_on_mean(
        split_stats, read_movies(spark, data_dir)
    )


SINGLE_GENRE_SCORES_SQL = f"""
WITH {sql.TRAIN_TEST_CTES},
train_mean AS (SELECT avg(rating) AS mu FROM train),
fit_leftover AS (SELECT genres, rating - mu AS residual FROM train JOIN movies USING (movie_id), train_mean),
entries AS MATERIALIZED (
    FROM (SELECT *, rating - mu AS residual, {EXPLODED_GENRE_COLUMNS} FROM test JOIN movies USING (movie_id), train_mean)
    JOIN ({GENRE_EFFECTS_SELECT}) USING (genre)
),
cases AS (
    SELECT if(grouping(user_id) = 1, 'movie', 'rating') AS grain, arg_min(residual, user_id) AS residual,
           avg(duplicated_effect) AS duplicated_mean, avg(shared_effect) AS shared_mean,
           sum(shared_effect) AS shared_sum
    FROM entries GROUP BY GROUPING SETS ((movie_id, user_id), (movie_id))
),
methods(method) AS (VALUES ('duplicated_mean'), ('shared_mean'), ('shared_sum')),
grains(grain) AS (VALUES ('rating'), ('movie'))
SELECT method, grain, count(effect) AS n_scored, {sql.rmse("residual - effect")} AS rmse
FROM methods CROSS JOIN grains
LEFT JOIN (UNPIVOT cases ON duplicated_mean, shared_mean, shared_sum INTO NAME method VALUE effect)
    USING (method, grain)
GROUP BY method, grain
"""


def stacked_single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-genre effects on the residuals after the mean, movie, user, rate and week terms."""
    fit = ModelFit(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    return genre_models.fit_genre_effects_on_five_terms(fit).drop("duplicated_effect")


STACKED_SINGLE_GENRE_EFFECTS_SQL = f"""
WITH {sql.RATED_CTE}, {sql.additive_model("fit", "rated")}
SELECT genre, n, shared_effect FROM ({GENRE_EFFECTS_SELECT})
"""


def stacked_single_genre_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the five-term model plus summed per-genre effects."""
    split_df = train_and_test_rows(read_ratings(spark, data_dir))
    fit = ModelFit(split_df.filter("NOT is_test"), read_movies(spark, data_dir))
    return genre_models.evaluate_genre_effects_on_five_terms(
        split_df.filter("is_test"), fit
    )


STACKED_SINGLE_GENRE_SCORE_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.additive_model("fit", "train")}, {sql.model_terms("terms", "fit", "test")},
used AS MATERIALIZED (
    SELECT user_id, movie_id, rating, p, sum(shared_effect) AS s
    FROM (SELECT user_id, movie_id, rating, mu + b_i + b_u + b_r + b_d AS p, {EXPLODED_GENRE_COLUMNS} FROM terms WHERE p IS NOT NULL)
    LEFT JOIN ({GENRE_EFFECTS_SELECT}) USING (genre)
    GROUP BY user_id, movie_id, rating, p HAVING count(shared_effect) = count(*)
)
SELECT 'rating' AS grain, count(*) AS n_scored, {sql.rmse("rating - p - s")} AS rmse FROM used
UNION ALL SELECT 'movie', count(*), {sql.rmse("error")}
FROM (SELECT arg_min(rating, user_id) + sum(s) - avg(p) AS error FROM used GROUP BY movie_id)
"""
