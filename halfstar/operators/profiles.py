"""Descriptive statistics and data profiling for ratings.

For movie-level results, ratings are aggregated per movie before being joined to the movies table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from halfstar.functions.dates import round_to_week
from halfstar.functions.genres import count_genres
from halfstar.functions.measures import movie_age, rating_rate, sum_or_zero
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import top_n_rows, top_k_with_ties
from halfstar.operators.totals import (
    aggregate_to_rows,
    global_mean_subquery,
    count_and_sum_by,
)
from halfstar.parameters import AS_OF_YEAR, MIN_GENRE_SUPPORT
from halfstar.sources.tables import RATING_KEY_COLUMNS, drop_null_ratings
from halfstar.storage.scratch import materialize, materialize_small

PREVIEW_ROWS = 10
TOP_MOVIES = 4


def summarize_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with counts, density, mean rating, and the rated movies' release year and genre count ranges."""
    n_users = drop_null_ratings(ratings).agg(count_distinct("user_id")).scalar()
    rated_movies = (
        count_and_sum_by(ratings, "movie_id")
        .join(movies, "movie_id", "left")
        .withColumn("genre_count", count_genres())
    )
    summary = rated_movies.agg(
        sum_or_zero("n").alias("n_ratings"),
        count("*").alias("n_movies"),
        expr("sum(total) / sum(n) AS mean_rating"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
        F.min("genre_count").alias("min_genres"),
        F.max("genre_count").alias("max_genres"),
    )
    return summary.withColumn("n_users", n_users).selectExpr(
        "n_ratings",
        "n_users",
        "n_movies",
        "try_divide(n_ratings, double(n_users) * n_movies) AS density",
        "mean_rating",
        "min_year",
        "max_year",
        "min_genres",
        "max_genres",
    )


def preview(ratings: DataFrame, movies: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` ratings ordered by user and movie, with movie details and a ``place`` row number."""
    first_ratings = materialize_small(top_n_rows(ratings, RATING_KEY_COLUMNS, n))
    return add_movie_details(first_ratings, movies).select(
        "place", *ratings.columns, "title", "release_year", "genres"
    )


def add_movie_details(small_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join movie details onto a small DataFrame. ``movies`` is filtered by a semi join first to avoid shuffling it."""
    matched_movies = movies.join(small_df.select("movie_id"), "movie_id", "left_semi")
    return small_df.join(matched_movies, "movie_id", "left")


def compute_movie_rates(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each rated movie's rating count, mean rating, age and ratings per year since release."""
    return (
        count_and_sum_by(ratings, "movie_id")
        .join(movies, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "n",
            expr("total / n AS mean_rating"),
            movie_age(as_of_year).alias("age_years"),
            rating_rate(as_of_year).alias("rate"),
        )
    )


def compute_user_totals(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, mean rating and sum of residuals from the global mean."""
    totals = count_and_sum_by(ratings, "user_id")
    with_mean = totals.withColumn("mu", global_mean_subquery(totals))
    return with_mean.selectExpr(
        "user_id", "n", "total / n AS mean_rating", "total - n * mu AS residual_sum"
    )


def weekly_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean rating and mean residual from the global mean for each week with ratings."""
    totals = count_and_sum_by(ratings, round_to_week("rated_at").alias("week"))
    # The global mean includes undated ratings. A filter on week alone would be pushed down and force a second scan.
    return (
        totals.filter("week IS NOT NULL OR n = 0")
        .withColumn("mu", global_mean_subquery(totals))
        .selectExpr(
            "week", "n", "total / n AS mean_rating", "total / n - mu AS mean_residual"
        )
    )


def get_most_rated_movies(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_MOVIES
) -> DataFrame:
    """Return the top ``k`` movies by rating count, including ties."""
    top_movies = top_k_with_ties(
        count_and_sum_by(ratings, "movie_id").drop("total"), "n", k
    )
    return add_movie_details(top_movies, movies).select(
        "movie_id", "title", "n", "place"
    )


def count_unusable_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    min_support: int = MIN_GENRE_SUPPORT,
) -> DataFrame:
    """Count the rows and movies failing each data quality check. A failing rating is unusable for some model term."""
    failure_count_exprs = {
        "null_rating": "n_rows - n",
        "null_time": "n_rows - n_dated",
        "unlisted_movie": "if(listed, 0, n_rows)",
        "null_year": "if(listed AND release_year IS NULL, n_rows, 0)",
        "no_age": f"if(release_year >= {as_of_year}, n_rows, 0)",
        "null_genres": "if(listed AND genres IS NULL, n_rows, 0)",
        "rare_genres": f"if(support < {min_support}, n_rows, 0)",
    }
    counts = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"),
        count("rating").alias("n"),
        count("rated_at").alias("n_dated"),
    )
    movie_details = movies.selectExpr(
        "movie_id", "release_year", "genres", "true AS listed"
    )
    per_movie = materialize(counts.join(movie_details, "movie_id", "left"))
    genre_support = per_movie.groupBy("genres").agg(F.sum("n").alias("support"))

    def build_check_metrics(check_name: str) -> dict[str, Column]:
        n_failed = expr(failure_count_exprs[check_name])
        return {
            "check_name": lit(check_name),
            "n_rows": sum_or_zero(n_failed),
            "n_movies": count_if(n_failed > 0),
            "share": F.sum(n_failed) / F.sum("n_rows"),
        }

    return aggregate_to_rows(
        lookup_join(per_movie, genres=genre_support),
        map(build_check_metrics, failure_count_exprs),
    )
