"""Queries that represent the ratings table as a user-by-movie matrix."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.matrix import (
    BLOCK_WIDTH,
    crosstab_cells,
    select_crosstab_columns,
    crosstab_wide,
    sample_presence_grid,
    build_rating_blocks,
    build_rating_vectors,
)
from halfstar.queries import sql
from halfstar.queries.profiles import MOST_RATED_MOVIES_SQL
from halfstar.sources.tables import read_movies, read_ratings
from halfstar.storage.scratch import new_scratch_path
from halfstar.storage.stored import StoredTable


def top_movie_crosstab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a long-format crosstab of users and the most rated movies, with one row per cell.

    Also writes the wide format to ``crosstab_wide`` and its column headings to ``crosstab_headings``.
    """
    ratings = read_ratings(spark, data_dir)
    columns = select_crosstab_columns(ratings, read_movies(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "crosstab")
    StoredTable(spark, f"{output_dir}/crosstab_wide").write(
        crosstab_wide(ratings, columns)
    )
    StoredTable(spark, f"{output_dir}/crosstab_headings").write(columns)
    return crosstab_cells(ratings, columns)


TOP_MOVIE_CROSSTAB_SQL = f"""
WITH {sql.RATED_CTE},
top AS ({MOST_RATED_MOVIES_SQL})
SELECT user_id, movie_id, regexp_replace(title, ', The', '') AS heading, rating
FROM (SELECT DISTINCT user_id FROM rated JOIN top USING (movie_id)) CROSS JOIN top
LEFT JOIN rated USING (user_id, movie_id)
"""


def sparsity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random 100-by-100 submatrix to illustrate sparsity."""
    return sample_presence_grid(read_ratings(spark, data_dir))


SPARSITY_SAMPLE_SQL = f"""
WITH {sql.RATED_CTE},
sampled_users AS (
    SELECT user_id, (row_number() OVER (ORDER BY md5('2023:' || user_id)))::INTEGER AS user_place
    FROM rated GROUP BY user_id QUALIFY user_place <= 100
),
sampled_movies AS (
    SELECT movie_id, (row_number() OVER (ORDER BY md5('2023:' || movie_id)))::INTEGER AS movie_place
    FROM rated JOIN sampled_users USING (user_id) GROUP BY movie_id QUALIFY movie_place <= 100
)
SELECT user_id, movie_id, user_place, movie_place, rating IS NOT NULL AS rated
FROM sampled_users CROSS JOIN sampled_movies LEFT JOIN rated USING (user_id, movie_id)
"""


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full matrix as one sparse vector per user."""
    return build_rating_vectors(read_ratings(spark, data_dir))


USER_RATING_VECTORS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT user_id, count(*) AS n, list(movie_id ORDER BY movie_id) AS movie_ids, list(rating ORDER BY movie_id) AS stars
FROM rated GROUP BY user_id
"""


def user_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full matrix in bounded-size blocks, for when a user's entire vector may not fit in memory."""
    return build_rating_blocks(read_ratings(spark, data_dir))


USER_RATING_BLOCKS_SQL = f"""
WITH {sql.RATED_CTE}
SELECT user_id, (movie_id & -{BLOCK_WIDTH}) // {BLOCK_WIDTH} AS block, count(*) AS n,
       list(movie_id ORDER BY movie_id) AS movie_ids, list(rating ORDER BY movie_id) AS stars
FROM rated GROUP BY user_id, block
"""
