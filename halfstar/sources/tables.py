"""Schemas and readers for the stored Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
MOVIES_SCHEMA = "movie_id bigint, title string, release_year int, genres string"
RATING_FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp_ntz"
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, movie_id bigint, score_at timestamp_ntz"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
MOVIE_COLUMNS = ["movie_id", "title", "release_year", "genres"]

# Composite key that identifies a rating.
RATING_KEY_COLUMNS = ["user_id", "movie_id"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_id``, ``movie_id`` and ``rating`` for all non-null ratings."""
    return drop_null_ratings(read_ratings(spark, data_dir)).select(
        *RATING_KEY_COLUMNS, "rating"
    )


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null (unparseable) rating, which are excluded from profiles, splits and models."""
    return ratings.filter("rating IS NOT NULL")


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or a summary, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
