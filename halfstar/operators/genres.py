"""Rating aggregations by genre combination and by individual genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, posexplode_outer

from halfstar.functions.genres import count_genres, split_genres
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.parameters import MIN_GENRE_SUPPORT
from halfstar.sources.tables import RATING_KEY_COLUMNS, drop_null_ratings

# Half-width of an error bar, in standard errors.
ERROR_BAR_STD_ERRORS = 2


def join_genres(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``genres`` onto a table with one row per movie, dropping movies without genres."""
    return per_movie.join(
        movies.filter("genres IS NOT NULL").select("movie_id", "genres"), "movie_id"
    )


def explode_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode ratings to one row per rating and genre. A rating without genres keeps one row, with ``place`` 0."""
    return (
        lookup_join(
            drop_null_ratings(ratings),
            movie_id=movies.select("movie_id", split_genres().alias("pieces")),
        )
        .withColumn("genre_count", expr("coalesce(array_size(pieces), 0)"))
        .select(
            *RATING_KEY_COLUMNS,
            "rating",
            "genre_count",
            posexplode_outer("pieces").alias("index", "genre"),
        )
        .selectExpr(
            *RATING_KEY_COLUMNS,
            "coalesce(index + 1, 0) AS place",
            "genre",
            "genre_count",
            "rating",
        )
    )


def genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rated movies, grouped by their number of genres."""
    rated_movies = join_genres(
        drop_null_ratings(ratings).select("movie_id").distinct(), movies
    )
    return rated_movies.groupBy(count_genres().alias("genre_count")).agg(
        count("*").alias("n_movies")
    )


def combination_error_bars(
    ratings: DataFrame, movies: DataFrame, min_support: int = MIN_GENRE_SUPPORT
) -> DataFrame:
    """Return the mean rating and error bar per genre combination meeting ``min_support``, ranked by ascending mean."""
    return _compute_error_bars(
        _compute_combination_moments(ratings, movies), "genres", min_support
    )


def genre_error_bars(
    ratings: DataFrame, movies: DataFrame, min_support: int = MIN_GENRE_SUPPORT
) -> DataFrame:
    """Like ``combination_error_bars``, but per individual genre. Explodes only the aggregates, never the ratings."""
    genre_moments = _compute_combination_moments(ratings, movies).withColumn(
        "genre", explode(split_genres())
    )
    return _compute_error_bars(
        _sum_moments(genre_moments, "genre"), "genre", min_support
    )


def _compute_combination_moments(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    moments = drop_null_ratings(ratings).selectExpr(
        "movie_id", "1 AS n", "rating AS total", "rating * rating AS squares"
    )
    return _sum_moments(
        join_genres(_sum_moments(moments, "movie_id"), movies), "genres"
    )


def _sum_moments(moments: DataFrame, key: str) -> DataFrame:
    return moments.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _compute_error_bars(moments: DataFrame, key: str, min_support: int) -> DataFrame:
    variance = "try_divide(greatest(squares - total * total / n, 0), n - 1)"
    error_bars = (
        moments.filter(col("n") >= min_support)
        .selectExpr(
            key, "n", "total / n AS mean_rating", f"sqrt({variance} / n) AS std_error"
        )
        .withColumn("low", expr(f"mean_rating - {ERROR_BAR_STD_ERRORS} * std_error"))
        .withColumn("high", expr(f"mean_rating + {ERROR_BAR_STD_ERRORS} * std_error"))
    )
    return add_row_numbers(error_bars, ["mean_rating", key], "place").withColumn(
        "place", expr("int(place)")
    )
