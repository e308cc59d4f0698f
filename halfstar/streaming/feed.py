"""Base class for event feed jobs: deduplicates redelivered events and quarantines invalid ones."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.streaming import DataStreamReader

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import round_to_week
from halfstar.sources.feed import invalid_events, filter_valid_events
from halfstar.sources.tables import RATING_FEED_SCHEMA
from halfstar.storage.filesystem import list_names
from halfstar.storage.log import CompactionPolicy
from halfstar.storage.scratch import materialize
from halfstar.streaming.job import StreamJob, format_batch_tag


class RatingEventJob(StreamJob):
    """Streams rating events from Parquet files, processing each valid one exactly once despite late or duplicate data.

    Stateful deduplication would need either a watermark, which drops late events, or unbounded state. Processed
    event ids are therefore stored in a receipts table, partitioned by week received. A duplicate has the same
    ``received_at`` as the first delivery, so a batch only scans the time ranges covered by its own events.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.quarantine = self.log(
            "invalid_events", f"{RATING_FEED_SCHEMA}, reason string"
        )
        self._receipts = f"{output_dir}/receipts"

    @abstractmethod
    def take(self, events: DataFrame, tag: str) -> None:
        """Process a batch's valid, deduplicated events. The tag is stable across retries of the batch."""

    def read(self, reader: DataStreamReader) -> DataFrame:
        return (
            reader.schema(RATING_FEED_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = materialize(self._unseen(batch, batch_id))
        tag = format_batch_tag(batch_id)
        run_concurrently(
            self.spark,
            lambda: self.take(filter_valid_events(events), tag),
            lambda: self.quarantine.append_once(invalid_events(events), tag),
            lambda: self._record(events, batch_id),
        )

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Filter on batch_id so that receipts from a failed attempt at this batch do not mark its events as duplicates.
        partition_filters = self._stretches_to_check(batch)
        if not partition_filters:
            return batch.distinct()
        receipts = (
            self.spark.read.schema(
                "event_id bigint, received_at timestamp_ntz, batch_id bigint"
            )
            .parquet(
                *(f"{self._receipts}/{partition}" for partition in partition_filters)
            )
            .filter(" OR ".join(partition_filters.values()))
            .filter(col("batch_id") < batch_id)
        )
        return batch.distinct().join(receipts, "event_id", "left_anti")

    def _stretches_to_check(self, batch: DataFrame) -> dict[str, str]:
        """Map each receipts partition that may contain events from the batch to a ``received_at`` range predicate."""
        existing_partitions = set(list_names(self.spark, self._receipts))
        if not existing_partitions:
            return {}
        weekly_ranges = batch.groupBy(
            concat(lit("week="), round_to_week("received_at").cast("string"))
        ).agg(expr("string(min(received_at))"), expr("string(max(received_at))"))
        return {
            partition: f"received_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
            for partition, min_ts, max_ts in weekly_ranges.collect()
            if partition in existing_partitions
        }

    def _record(self, events: DataFrame, batch_id: int) -> None:
        receipts = events.selectExpr(
            "event_id", "received_at", f"{batch_id}L AS batch_id"
        )
        receipts.withColumn("week", round_to_week("received_at")).write.parquet(
            self._receipts, "append", "week"
        )
