"""Queries that split and resample the ratings table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.sampling import bootstrap_resample
from halfstar.operators.splits import (
    compute_band_balance,
    set_sizes,
    split_holdout,
    split_train_test,
    split_holdout_by_hash,
)
from halfstar.queries import sql
from halfstar.sources.tables import RATING_KEY_COLUMNS, read_rating_values
from halfstar.storage.scratch import materialize


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 10% of ratings to a holdout set for final evaluation, stratified by rating band.

    Ratings whose user or movie is absent from the development set cannot be predicted, so they are moved back to it.
    """
    return split_holdout(read_rating_values(spark, data_dir))


HOLDOUT_SPLIT_SQL = f"WITH {sql.HOLDOUT_CTES} SELECT user_id, movie_id, rating, subset, moved_back FROM split"


def holdout_band_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout and development sets within each rating band."""
    return compute_band_balance(read_rating_values(spark, data_dir))


HOLDOUT_BAND_BALANCE_SQL = f"""
WITH {sql.HOLDOUT_CTES}
SELECT (row_number() OVER (ORDER BY high))::INTEGER AS band, low, high, count(*) AS n,
       count(*) FILTER (picked) AS n_picked, count(*) FILTER (moved_back) AS n_moved_back,
       count(*) FILTER (held) AS n_holdout,
       avg(rating) FILTER (NOT held) AS development_mean, avg(rating) FILTER (held) AS holdout_mean
FROM split GROUP BY low, high
"""


def approx_stable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of ratings by hash, so assignments stay stable as the dataset grows."""
    return split_holdout_by_hash(read_rating_values(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's ratings 80/20 into train and test sets."""
    split_df = split_train_test(read_rating_values(spark, data_dir))
    return split_df.selectExpr(
        *RATING_KEY_COLUMNS, "rating", "if(is_test, 'test', 'train') AS side", "kept"
    )


TRAIN_TEST_SPLIT_SQL = f"WITH {sql.TRAIN_TEST_CTES} SELECT user_id, movie_id, rating, side, kept FROM sided"


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, users and movies per subset after the holdout and train/test splits, including dropped rows."""
    return set_sizes(read_rating_values(spark, data_dir))


SPLIT_SIZES_SQL = f"""
WITH {sql.HOLDOUT_CTES}, {sql.train_test_split("development")}
SELECT subset, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM (
    SELECT user_id, movie_id, rating, if(kept, side, 'dropped_' || side) AS subset FROM sided
    UNION ALL SELECT user_id, movie_id, rating, 'holdout' FROM holdout
)
GROUP BY subset
"""


def bootstrap_movie_resamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 25 bootstrap resamples of the rated movies, flagging out-of-bag movies for validation."""
    movies = materialize(
        read_rating_values(spark, data_dir).select("movie_id").distinct()
    )
    return bootstrap_resample(movies, "movie_id").selectExpr(
        "*", "times_drawn = 0 AS out_of_bag"
    )
