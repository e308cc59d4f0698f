"""Incrementally update movie effects from new or changed ratings, without refitting on the historical ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, md5, xxhash64

from halfstar.concurrency import run_concurrently
from halfstar.models.effects import add_movie_effects
from halfstar.operators.totals import add_up, count_and_sum_by
from halfstar.operators.upserts import EVENT_ORDER, UpsertLogTable, rating_changes
from halfstar.parameters import MOVIE_PENALTY
from halfstar.sources.feed import filter_valid_events
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    RATINGS_SCHEMA,
    read_ratings,
    read_table,
    table_path,
)
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable, parse_part_number, tag_of

CHANGE_LOG_SCHEMA = f"{RATINGS_SCHEMA}, event_id bigint, replaced_rating double"


class MovieEffectState:
    """Per-movie ``n``, ``total`` and ``b_i``, snapshotted after every batch and backed by a rating change log.

    The fingerprint of ``stages`` must identify the historical ratings. Each combination of fingerprint and penalty
    has its own subdirectory, so changing either starts from a fresh state.

    Each batch first appends its changes to the log. Events already reflected there have no effect, so applying a
    batch is idempotent. Each snapshot is tagged with the last log part it includes and with its batch ID, so a
    snapshot left stale by a crash catches up on the next batch.
    """

    def __init__(self, stages: Stages, penalty: float = MOVIE_PENALTY) -> None:
        state_dir = stages.location(stages.given(penalty=float(penalty)).fingerprint)
        self.penalty = penalty
        self._states = StoredTable(stages.spark, f"{state_dir}/movie_effects")
        self._changes = UpsertLogTable(
            stages.spark,
            f"{state_dir}/rating_changes",
            CHANGE_LOG_SCHEMA,
            [*EVENT_ORDER, "replaced_rating"],
        )

    def start(self, historical_ratings: DataFrame) -> DataFrame:
        """Return the initial state, fitting it on the historical ratings unless it is already stored."""
        return self._states.write_once(
            add_movie_effects(
                count_and_sum_by(historical_ratings, "movie_id"), self.penalty
            ),
            "0.archive",
        )

    def current(self) -> DataFrame:
        return self._states.latest()

    def finished_batches(self) -> set[str]:
        return {tag_of(part).partition(".")[2] for part in self._states.parts()}

    def apply(
        self, events: DataFrame, historical_ratings: DataFrame, batch_id: str = "batch"
    ) -> DataFrame:
        """Apply a batch of valid events and return the updated state. Call ``start`` first.

        ``historical_ratings`` only needs the rows for the (user, movie) keys in this batch.
        """
        self._catch_up()
        self._changes.append(
            rating_changes(historical_ratings, self._changes.read_all(), events),
            batch_id,
        )
        self._catch_up()
        return self.current()

    def _catch_up(self) -> None:
        last_applied_part = int(tag_of(self._states.newest_part()).partition(".")[0])
        if pending_parts := self._changes.batches_after(last_applied_part):
            deltas = self._changes.read(pending_parts).selectExpr(
                "movie_id",
                "bigint(replaced_rating IS NULL) AS n",
                "rating - coalesce(replaced_rating, 0) AS total",
            )
            totals = add_up(
                self.current().select(deltas.columns).unionByName(deltas), "movie_id"
            )
            tag = f"{parse_part_number(pending_parts[0])}.{tag_of(pending_parts[0])}"
            self._states.write(add_movie_effects(totals, self.penalty), tag)


def refresh_effects(
    spark: SparkSession, data_dir: str, output_dir: str, penalty: float = MOVIE_PENALTY
) -> DataFrame:
    """Apply the feed in monthly batches by ``received_at``; return each movie's count and effect before and after.

    Reruns skip months whose events are unchanged. The feed must be append-only: events are never retracted.
    """
    historical_ratings = read_ratings(spark, data_dir)
    events = filter_valid_events(read_table(spark, data_dir, "rating_feed"))
    state = MovieEffectState(
        Stages.for_inputs(spark, output_dir, table_path(data_dir, "ratings")), penalty
    )
    initial_effects, batch_filters = run_concurrently(
        spark,
        lambda: state.start(historical_ratings),
        lambda: _build_monthly_batch_filters(events),
    )
    if pending_batches := sorted(batch_filters.keys() - state.finished_batches()):
        with scratch_scope(spark):
            affected_keys = (
                events.filter(
                    " OR ".join(batch_filters[batch_id] for batch_id in pending_batches)
                )
                .select(RATING_KEY_COLUMNS)
                .distinct()
            )
            affected_ratings = materialize(
                historical_ratings.join(affected_keys, RATING_KEY_COLUMNS, "left_semi")
            )
            for batch_id in pending_batches:
                state.apply(
                    events.filter(batch_filters[batch_id]), affected_ratings, batch_id
                )
    return (
        state.current()
        .join(
            initial_effects.selectExpr(
                "movie_id", "n AS n_before", "b_i AS b_i_before"
            ),
            "movie_id",
            "left",
        )
        .selectExpr(
            "movie_id",
            "coalesce(n_before, 0) AS n_before",
            "b_i_before",
            "n AS n_after",
            "b_i AS b_i_after",
        )
    )


def _build_monthly_batch_filters(events: DataFrame) -> dict[str, str]:
    """Return a SQL predicate per ``received_at`` month, keyed by a batch ID that changes with the month's event IDs."""
    checksum_expr = md5(
        F.sum(xxhash64("event_id").cast("decimal(38, 0)")).cast("string")
    )
    monthly_checksums = (
        events.groupBy(expr("string(trunc(date(received_at), 'month'))"))
        .agg(checksum_expr)
        .collect()
    )
    filter_template = "(received_at >= TIMESTAMP_NTZ '{0}' AND received_at < TIMESTAMP_NTZ '{0}' + INTERVAL 1 MONTH)"
    return {
        f"{month}.{checksum}": filter_template.format(month)
        for month, checksum in monthly_checksums
    }
