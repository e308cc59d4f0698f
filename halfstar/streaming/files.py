"""Streaming ingestion of raw rating files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from halfstar.concurrency import run_concurrently
from halfstar.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA
from halfstar.sources.text_files import file_name, parse_rating_lines, read_lines
from halfstar.storage.log import CompactionPolicy
from halfstar.storage.scratch import materialize
from halfstar.streaming.job import StreamJob, format_batch_tag, update

FILE_AUDIT_SCHEMA = (
    "file_name string, n_lines bigint, n_accepted bigint, n_rejected bigint, rating_sum double,"
    " last_rated_at timestamp_ntz"
)


class RatingFileLoader(StreamJob):
    """Appends valid lines to a typed table, quarantines rejected lines, and maintains per-file audit statistics."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.ratings = self.log("ratings", RATINGS_SCHEMA)
        self.quarantine = self.log(
            "quarantine", "file_name string, line string, reason string"
        )
        self.accounts = self.table("file_accounts", FILE_AUDIT_SCHEMA)

    def read(self, reader: DataStreamReader) -> DataFrame:
        parsed = parse_rating_lines(read_lines(reader, self.inbox))
        return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        tag = format_batch_tag(batch_id)
        rejected = lines.filter("reason IS NOT NULL").select(
            file_name().alias("file_name"), "line", "reason"
        )
        audit_entries = lines.selectExpr(
            "path",
            "1L AS n_lines",
            "bigint(reason IS NULL) AS n_accepted",
            "bigint(reason IS NOT NULL) AS n_rejected",
            "if(reason IS NULL, rating, NULL) AS rating_sum",
            "if(reason IS NULL, rated_at, NULL) AS last_rated_at",
        )
        batch_audit = (
            _aggregate_audit_entries(audit_entries, "path")
            .withColumn("file_name", file_name())
            .drop("path")
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.append_once(
                lines.filter("reason IS NULL").select(RATING_COLUMNS), tag
            ),
            lambda: self.quarantine.append_once(rejected, tag),
            lambda: update(
                self.accounts,
                tag,
                lambda current: _aggregate_audit_entries(
                    current.unionByName(batch_audit), "file_name"
                ),
            ),
        )

    def result(self) -> DataFrame:
        return self.accounts.latest()


def _aggregate_audit_entries(entries: DataFrame, group_key: str) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("n_lines", "n_accepted", "n_rejected", "rating_sum")
    )
    return entries.groupBy(group_key).agg(
        *sum_exprs, F.max("last_rated_at").alias("last_rated_at")
    )
