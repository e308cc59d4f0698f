"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle every ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from halfstar.functions.genres import split_genres
from halfstar.functions.measures import sum_or_zero
from halfstar.operators.joins import lookup_join
from halfstar.operators.totals import count_ratings_per_movie_and_user
from halfstar.sources.tables import drop_null_ratings

# HyperLogLog sketches use 2^15 registers, giving a standard error of about 0.6%.
SKETCH_BITS = 15

ACTIVITY_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_distinct_counts_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per year, plus an ``all`` row computed by merging the yearly sketches."""
    yearly_sketches = (
        drop_null_ratings(ratings)
        .groupBy(year("rated_at").alias("year"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
        )
    )
    periods = yearly_sketches.selectExpr(
        "explode(array_compact(array(string(year), 'all'))) AS period",
        "n",
        "users",
        "movies",
    )
    total_placeholder = ratings.sparkSession.sql("SELECT 'all' AS period")
    return (
        periods.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            sum_or_zero("n").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
        )
    )


def estimate_genre_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user count for each individual genre."""
    movie_genres = movies.select(
        "movie_id", array_distinct(split_genres()).alias("pieces")
    )
    return (
        lookup_join(drop_null_ratings(ratings), movie_id=movie_genres)
        .select("user_id", explode("pieces").alias("genre"))
        .groupBy("genre")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the rating counts per movie and per user."""
    quantiles = percentile_approx(
        "n", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "counts"))
    return (
        count_ratings_per_movie_and_user(ratings)
        .groupBy("kind")
        .agg(count("*").alias("n_ids"), quantiles.alias("counts"))
        .select("kind", "n_ids", by_percentile.alias("percentile", "approx_count"))
        .select("kind", "percentile", "n_ids", "approx_count")
    )
