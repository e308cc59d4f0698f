"""Streaming jobs that maintain tables of individual ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import round_to_week
from halfstar.operators.joins import join_movie_details
from halfstar.operators.upserts import EVENT_ORDER, UpsertLogTable, get_latest_events
from halfstar.sources.tables import RATINGS_SCHEMA
from halfstar.storage.log import CompactionPolicy
from halfstar.streaming.feed import RatingEventJob


class EnrichedEvents(RatingEventJob):
    """Enriches each valid event with its week and movie details and appends it to a table."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        movies: DataFrame,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.movies = movies
        self.events = self.log(
            "enriched_events",
            f"event_id bigint, {RATINGS_SCHEMA}, week date, title string, release_year int, genres string",
        )

    def take(self, events: DataFrame, tag: str) -> None:
        events_with_week = events.drop("received_at").withColumn(
            "week", round_to_week("rated_at")
        )
        self.events.append_once(join_movie_details(events_with_week, self.movies), tag)

    def result(self) -> DataFrame:
        return self.events.read_all()


class LatestRatings(RatingEventJob):
    """Maintains the latest rating per user and movie; a late-arriving older rating never overwrites a newer one.

    Each batch appends only its own latest event per key, so upsert cost scales with batch size, not table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        schema = "user_id bigint, movie_id bigint, event_id bigint, rating double, rated_at timestamp_ntz"
        self.ratings = self.own(
            UpsertLogTable(
                spark,
                f"{output_dir}/latest_ratings",
                schema,
                EVENT_ORDER,
                compaction_policy,
            )
        )

    def take(self, events: DataFrame, tag: str) -> None:
        self.ratings.append_once(get_latest_events(events), tag)

    def result(self) -> DataFrame:
        return self.ratings.current()
