"""Queries that incrementally update the stored ratings and effects from the rating feed."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.merge import merge_feed
from halfstar.plans.refresh import refresh_effects
from halfstar.queries import sql
from halfstar.storage.scratch import new_scratch_path


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return each user-movie pair's current rating and outcome (inserted, updated or kept)."""
    return merge_feed(spark, data_dir, new_scratch_path(spark, "merged-ratings"))


MERGE_RATING_FEED_SQL = (
    f"WITH {sql.VALID_EVENTS_CTE}, {sql.merged_ratings('events')} SELECT * FROM merged"
)


def refresh_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's effect before and after applying the feed in monthly batches."""
    return refresh_effects(
        spark, data_dir, new_scratch_path(spark, "refreshed-effects")
    )


REFRESH_MOVIE_EFFECTS_SQL = f"""
WITH {sql.RATED_CTE}, refitted AS MATERIALIZED (FROM ({MERGE_RATING_FEED_SQL}) WHERE rating IS NOT NULL),
{sql.baseline("old", "rated")}, {sql.baseline("new", "refitted")}
SELECT movie_id, coalesce(old_movie.n_movie, 0) AS n_before, old_movie.b_i AS b_i_before,
       new_movie.n_movie AS n_after, new_movie.b_i AS b_i_after
FROM new_movie LEFT JOIN old_movie USING (movie_id)
"""
