"""Upsert new ratings and movies into stored copies of the source tables.

Each copy in the output directory is initialized from the table in the data directory, which is never modified.
Writes become visible only once complete, so an interrupted merge leaves the copy unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.operators.upserts import (
    UpsertLogTable,
    upsert_deduplicated_ratings,
    upsert_movies,
    upsert_ratings,
)
from halfstar.plans.ingest import (
    stage_accepted_movies,
    quarantine_lines,
    stage_validated_movie_lines,
)
from halfstar.sources.feed import invalid_events, filter_valid_events
from halfstar.sources.tables import (
    RATING_COLUMNS,
    RATINGS_SCHEMA,
    read_movies,
    read_ratings,
    read_table,
)
from halfstar.storage.log import CompactionPolicy
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable


def merged_ratings(
    spark: SparkSession, output_dir: str, upkeep: CompactionPolicy = CompactionPolicy()
) -> UpsertLogTable:
    """Return the table maintained by ``merge_feed``. Call its ``current()`` method to read the ratings."""
    return UpsertLogTable(
        spark,
        f"{output_dir}/merged_ratings",
        RATINGS_SCHEMA,
        ["rated_at", "rating"],
        upkeep,
    )


def merge_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    upkeep: CompactionPolicy = CompactionPolicy(),
) -> DataFrame:
    """Upsert the feed's valid events into the stored ratings and quarantine the invalid ones.

    The first run copies the ratings in full. After that, each merge writes only the inserted and updated rows.
    """
    feed = read_table(spark, data_dir, "rating_feed")
    target_table = merged_ratings(spark, output_dir, upkeep)
    existing_df = (
        target_table.current()
        if target_table.live_parts()
        else target_table.append(read_ratings(spark, data_dir), "archive")
    )

    def write_changes() -> DataFrame:
        changed_df = upsert_ratings(existing_df, filter_valid_events(feed)).filter(
            "outcome <> 'kept'"
        )
        return target_table.append(changed_df.select(RATING_COLUMNS), "changes")

    quarantine = StoredTable(spark, f"{output_dir}/invalid_events")
    with scratch_scope(spark):
        changes_df, _ = run_concurrently(
            spark, write_changes, lambda: quarantine.write(invalid_events(feed))
        )
    return upsert_deduplicated_ratings(existing_df, changes_df)


def merge_movies(
    spark: SparkSession, data_dir: str, movies_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the valid lines of the movie files into the stored catalogue and quarantine the invalid ones."""
    stages = Stages.for_inputs(spark, output_dir, movies_dir)
    catalogue = StoredTable(spark, f"{output_dir}/merged_movies")
    with scratch_scope(spark):
        existing_df = (
            catalogue.latest()
            if catalogue.newest_part()
            else read_movies(spark, data_dir)
        )
        movie_lines = stage_validated_movie_lines(stages, movies_dir)
        merged_df, _ = run_concurrently(
            spark,
            lambda: catalogue.write(
                upsert_movies(existing_df, stage_accepted_movies(stages, movie_lines))
            ),
            lambda: quarantine_lines(stages, movies=movie_lines),
        )
    return merged_df
