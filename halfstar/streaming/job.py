"""Base class and helpers for streaming jobs: file source, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from halfstar.storage.log import LogTable, CompactionPolicy
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stored import StoredTable


class StreamJob(ABC):
    """Watches ``inbox`` for new files and incrementally updates tables in ``output_dir``.

    The checkpoint is stored alongside the tables. On restart, Spark replays the unfinished batch with the same files,
    and each table uses the batch tag to skip writes it has already committed, so no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output_dir = output_dir
        self.upkeep = compaction_policy
        self._tables: list[StoredTable] = []

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start with a trigger interval such as ``"1 minute"``; without one, process the available files and stop."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.read(reader)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    @abstractmethod
    def read(self, reader: DataStreamReader) -> DataFrame:
        """Read ``inbox`` as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch; it is empty until the first one completes."""

    def superseded(self) -> list[str]:
        """Return obsolete table directories. The job never deletes those from earlier runs; their owner may do so."""
        return [location for table in self._tables for location in table.superseded()]

    def table(self, name: str, schema: str) -> StoredTable:
        """Create and register a table that each batch overwrites."""
        return self.own(StoredTable(self.spark, f"{self.output_dir}/{name}", schema))

    def log(self, name: str, schema: str | None = None) -> LogTable:
        """Create and register a table that each batch appends to."""
        return self.own(
            LogTable(self.spark, f"{self.output_dir}/{name}", schema, self.upkeep)
        )

    def own[Table: StoredTable](self, table: Table) -> Table:
        self._tables.append(table)
        return table

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)


def format_batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"


def update(
    table: StoredTable, tag: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite a table with ``transform`` applied to its current rows, unless this batch tag is already committed."""
    if not table.newest_part(tag):
        table.write(transform(table.latest()), tag)
        table.release_superseded()
