"""Deduplication and upsert logic for ratings and movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, struct, when

from halfstar.operators.joins import outer_join
from halfstar.sources.tables import RATING_KEY_COLUMNS
from halfstar.storage.log import LogTable, CompactionPolicy
from halfstar.storage.scratch import materialize

# Sort columns for deduplication: the event that sorts last is the current one for its (user, movie) key.
EVENT_ORDER = ["rated_at", "event_id", "rating"]


class UpsertLogTable(LogTable):
    """A merge-on-read upsert log. Keys are unique within a part, and the last row by ``order_by`` is current.

    ``order_by`` must list every column other than the (user, movie) key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        order_by: list[str],
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, folder, schema, compaction_policy)
        self.order = order_by

    def condense(self, df: DataFrame) -> DataFrame:
        return (
            _get_latest_per_key(df, self.order)
            .select(*RATING_KEY_COLUMNS, "greatest.*")
            .select(df.columns)
        )

    def current(self) -> DataFrame:
        """Return the latest row per key. The large base part (the oldest) is not shuffled if the others are small."""
        parts = self.live_parts()
        base_df = self.read(parts[-1:])
        if len(parts) < 2:
            return base_df
        changes_df = materialize(_get_latest_per_key(self.read(parts[:-1]), self.order))
        joined_df = outer_join(
            base_df.select(*RATING_KEY_COLUMNS, struct(*self.order).alias("stored")),
            changes_df,
            RATING_KEY_COLUMNS,
        )
        return (
            joined_df.withColumn("row", greatest("stored", "greatest"))
            .select(*RATING_KEY_COLUMNS, "row.*")
            .select(base_df.columns)
        )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate valid events per key, keeping the latest ``rated_at`` and breaking ties by highest ``event_id``.

    Duplicates and arrival order do not affect the result, which can be passed in again along with more events.
    """
    return _get_latest_per_key(events, EVENT_ORDER).select(
        *RATING_KEY_COLUMNS, "greatest.event_id", "greatest.rating", "greatest.rated_at"
    )


def upsert_ratings(target: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert valid events into ratings. An existing rating is replaced only if its ``rated_at`` is null or older."""
    return upsert_deduplicated_ratings(
        target, materialize(get_latest_events(events).drop("event_id"))
    )


def upsert_deduplicated_ratings(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Like ``upsert_ratings``, for updates that are already materialized and have one rating per key."""
    return _upsert(
        target,
        updates,
        RATING_KEY_COLUMNS,
        "rated_at IS NULL OR rated_at < new_rated_at",
    )


def upsert_movies(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert materialized movie updates into the catalogue. An update overwrites all of the movie's attributes."""
    update_condition = "NOT (title <=> new_title AND release_year <=> new_release_year AND genres <=> new_genres)"
    return _upsert(target, updates, ["movie_id"], update_condition)


def rating_changes(
    target: DataFrame, previous_events: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the valid events that become the current rating for their key, with the ``replaced_rating`` if any.

    Precedence matches ``upsert_ratings`` applied to all events at once, so it does not depend on batching.
    """
    existing_df = target.selectExpr(
        *RATING_KEY_COLUMNS,
        "struct(rated_at, true AS stored, 0L AS event_id, rating) AS old",
    )
    event_struct = "struct(rated_at, false AS stored, event_id, rating)"
    return (
        existing_df.unionByName(
            previous_events.selectExpr(*RATING_KEY_COLUMNS, f"{event_struct} AS old")
        )
        .join(
            events.select(RATING_KEY_COLUMNS).distinct(),
            RATING_KEY_COLUMNS,
            "left_semi",
        )
        .unionByName(
            events.selectExpr(*RATING_KEY_COLUMNS, f"{event_struct} AS new"),
            allowMissingColumns=True,
        )
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS NULL OR new > old")
        .selectExpr(
            *RATING_KEY_COLUMNS,
            "new.event_id",
            "new.rating",
            "new.rated_at",
            "old.rating AS replaced_rating",
        )
    )


def _get_latest_per_key(df: DataFrame, order_by: list[str]) -> DataFrame:
    return df.groupBy(*RATING_KEY_COLUMNS).agg(
        F.max(struct(*order_by)).alias("greatest")
    )


def _upsert(
    target: DataFrame, updates: DataFrame, keys: list[str], update_condition: str
) -> DataFrame:
    """Return one row per key with its ``outcome``: ``inserted``, ``updated`` (per ``update_condition``) or ``kept``."""
    value_columns = [name for name in updates.columns if name not in keys]
    joined_df = outer_join(
        target.selectExpr(*keys, *value_columns, "true AS is_stored"),
        updates.selectExpr(
            *keys,
            *(f"{name} AS new_{name}" for name in value_columns),
            "true AS is_incoming",
        ),
        keys,
    )
    outcome = when(isnull("is_stored"), "inserted").when(
        col("is_incoming") & expr(update_condition), "updated"
    )
    return joined_df.withColumn("outcome", outcome.otherwise("kept")).selectExpr(
        *keys,
        *(
            f"if(outcome = 'kept', {name}, new_{name}) AS {name}"
            for name in value_columns
        ),
        "outcome",
    )
