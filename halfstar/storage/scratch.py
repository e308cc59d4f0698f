"""Intermediate tables, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.storage.filesystem import SUCCESS_MARKER_OPTION, OwnedFolder
from halfstar.storage.sizes import fits_in_one_partition

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FEW_ROWS = 1000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_app_scratch_dirs: dict[tuple[str, str], str] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
    return read_written_table(spark, path, df.schema)


def materialize_small(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation, falling back to ``materialize`` above ``FEW_ROWS`` rows."""
    head = df.limit(FEW_ROWS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if len(head) <= FEW_ROWS
        else materialize(df)
    )


def read_written_table(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read back a newly written table, coalescing a small one to a single partition to avoid shuffles."""
    df = spark.read.schema(schema).parquet(folder)
    return df.coalesce(1) if fits_in_one_partition(df) else df


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_scope.get() or get_app_scratch_dir(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created inside the block on exit. Results must be persisted elsewhere first."""
    scope_dir = OwnedFolder(spark, new_scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.location)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the application-level scratch directory, which is deleted when the application exits."""
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _app_scratch_dirs:
        app_dir = OwnedFolder(spark, f"{root}/halfstar-{uuid4().hex}")
        app_dir.remove_at_exit()
        _app_scratch_dirs[key] = app_dir.location
    return _app_scratch_dirs[key]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
