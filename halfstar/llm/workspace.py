"""Workspaces for an operator's intermediate tables, each consisting of a scratch scope and a separate Spark session.

The caller's session is never modified, so other jobs can use it concurrently.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.scratch import read_written_table, new_scratch_path, scratch_scope
from halfstar.storage.sessions import rebind_to_session, get_session_with_settings

# Intermediate tables grow with the corpus, so automatic broadcast joins are disabled and skewed joins are always split.
# Their narrow rows compress so well that a 1 MB partition is too much work for one task. Each step reads only
# materialised tables, so its shuffle files can be cleaned up when it finishes. Small Arrow batches limit Python worker
# memory, and disabling artifact isolation lets all workspaces share those workers and the generated code.
WORKSPACE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(2**17),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    "spark.sql.artifact.isolation.enabled": "false",
}


def run_in_workspace(
    transform: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Apply ``transform`` to the tables in a workspace, write the result and read it back in the caller's session."""
    spark = tables[0].sparkSession
    result_path = new_scratch_path(spark, "result")
    with workspace(*tables) as inputs:
        result_df = transform(*inputs)
        result_df.write.parquet(result_path)
    return read_written_table(spark, result_path, result_df.schema)


@contextmanager
def workspace(*tables: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield the tables rebound to a session configured with ``WORKSPACE_SPARK_CONF``.

    Scratch data created inside the block is released on exit.
    """
    session = get_session_with_settings(tables[0].sparkSession, WORKSPACE_SPARK_CONF)
    with scratch_scope(session):
        yield [rebind_to_session(table, session) for table in tables]
