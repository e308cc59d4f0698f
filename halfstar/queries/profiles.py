"""Data profiling queries for the ratings table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profiles, sketches
from halfstar.operators.histograms import compute_activity_histogram
from halfstar.operators.joins import join_movie_details
from halfstar.queries import sql
from halfstar.sources.tables import read_movies, read_ratings


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its movie's title, release year and genres."""
    return join_movie_details(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


ENRICH_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, title, release_year, genres FROM ratings LEFT JOIN movies USING (movie_id)
"""


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten ratings with their movie details."""
    return profiles.preview(read_ratings(spark, data_dir), read_movies(spark, data_dir))


PREVIEW_RATINGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY user_id, movie_id))::INTEGER AS place, * FROM ({ENRICH_RATINGS_SQL})
QUALIFY place <= 10
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating, user and movie counts, matrix density and value ranges."""
    return profiles.summarize_ratings(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


DATASET_SUMMARY_SQL = f"""
WITH {sql.RATED_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       n_ratings / nullif(n_users * n_movies, 0) AS density, avg(rating) AS mean_rating,
       min(release_year) AS min_year, max(release_year) AS max_year,
       min(len(string_split(genres, '|')))::INTEGER AS min_genres,
       max(len(string_split(genres, '|')))::INTEGER AS max_genres
FROM rated LEFT JOIN movies USING (movie_id)
"""


def check_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that each data quality issue excludes from at least one model term."""
    return profiles.count_unusable_ratings(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


CHECK_MODEL_INPUTS_SQL = """
WITH joined AS (
    SELECT *, count(rating) OVER (PARTITION BY genres) AS support
    FROM ratings LEFT JOIN (SELECT *, true AS listed FROM movies) USING (movie_id)
),
checks(check_name) AS (
    VALUES ('null_rating'), ('null_time'), ('unlisted_movie'), ('null_year'), ('no_age'), ('null_genres'),
           ('rare_genres')
)
SELECT check_name, count(movie_id) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM checks LEFT JOIN joined ON CASE check_name
    WHEN 'null_rating' THEN rating IS NULL
    WHEN 'null_time' THEN rated_at IS NULL
    WHEN 'unlisted_movie' THEN listed IS NULL
    WHEN 'null_year' THEN listed AND release_year IS NULL
    WHEN 'no_age' THEN release_year >= 2023
    WHEN 'null_genres' THEN listed AND genres IS NULL
    ELSE genres IS NOT NULL AND support < 1000 END
GROUP BY check_name
"""


def movie_rating_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's popularity (ratings per year since release) and mean rating."""
    return profiles.compute_movie_rates(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOVIE_RATING_RATE_SQL = f"""
WITH {sql.RATED_CTE}
SELECT movie_id, title, count(*) AS n, avg(rating) AS mean_rating, 2023 - release_year::BIGINT AS age_years,
       if(release_year < 2023, count(*) / (2023 - release_year), NULL) AS rate
FROM rated LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title, release_year
"""


def user_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and residual sum."""
    return profiles.compute_user_totals(read_ratings(spark, data_dir))


USER_RATING_TOTALS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, sum(rating - mu) AS residual_sum
FROM rated, (SELECT avg(rating) AS mu FROM rated) GROUP BY user_id
"""


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per week."""
    return profiles.weekly_means(read_ratings(spark, data_dir))


WEEKLY_MEAN_RATING_SQL = f"""
WITH {sql.RATED_CTE}
SELECT {sql.week("rated_at")} AS week, count(*) AS n, avg(rating) AS mean_rating, avg(rating - mu) AS mean_residual
FROM rated, (SELECT avg(rating) AS mu FROM rated) WHERE rated_at IS NOT NULL GROUP BY week
"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four movies by rating count, including ties."""
    return profiles.get_most_rated_movies(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


MOST_RATED_MOVIES_SQL = f"""
WITH {sql.RATED_CTE}
SELECT movie_id, title, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS place
FROM rated LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY place <= 4
"""


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating counts per movie and per user."""
    return compute_activity_histogram(read_ratings(spark, data_dir))


ACTIVITY_HISTOGRAMS_SQL = f"""
WITH {sql.RATED_CTE},
logs AS (
    SELECT 'movie' AS kind, log10(count(*)) AS v FROM rated GROUP BY movie_id
    UNION ALL SELECT 'user', log10(count(*)) FROM rated GROUP BY user_id
),
bins AS (
    SELECT kind, bin, w, lo + (bin - 0.5) * w AS left_edge, lo + (bin + 0.5) * w AS right_edge
    FROM (SELECT kind, min(v) AS lo, (max(v) - min(v)) / 24 AS w FROM logs GROUP BY kind), range(25) AS numbers(bin)
    WHERE bin = 0 OR w > 0
)
SELECT kind, bin::INTEGER AS bin, pow(10, left_edge) AS low, pow(10, right_edge) AS high,
       count(*) FILTER (w = 0 OR (v > left_edge + 1e-9 AND v <= right_edge + 1e-9)) AS n_ids
FROM bins JOIN logs USING (kind) GROUP BY kind, bin, left_edge, right_edge
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active users and movies per year and overall."""
    return sketches.estimate_distinct_counts_by_year(read_ratings(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per genre."""
    return sketches.estimate_genre_audiences(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per movie and per user."""
    return sketches.estimate_activity_quantiles(read_ratings(spark, data_dir))
