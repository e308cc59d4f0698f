"""Helpers for running NumPy code on the Arrow record batches of a DataFrame."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import byte_view, find_group_offsets, chunk_ranges
from halfstar.storage.filesystem import write_file
from halfstar.storage.scratch import get_app_scratch_dir

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a mapping of column names to lists or arrays."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that consumes a partition's rows and yields new rows, all as dictionaries.

    Output is flushed whenever the function advances to another input batch, so buffering is bounded by the batch size.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results, should_flush = [], False

        def iter_rows() -> Iterator[dict]:
            nonlocal should_flush
            for batch in batches:
                yield from batch.to_pylist()
                should_flush = True

        for result in func(iter_rows()):
            results.append(result)
            if should_flush:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, should_flush = [], False
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in a string or binary column, or else a single row."""
    for batch in batches:
        _, offsets = byte_view(batch[column])
        for start, end in chunk_ranges(offsets, max_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yields each batch with its group offsets."""

    def concat_with_offsets(
        slices: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(slices)
        return combined, find_group_offsets(combined[key].to_numpy())

    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_group_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (
            pending_group and pending_group[0][key][0] != batch[key][0]
        ):
            yield concat_with_offsets(
                [*pending_group, batch.slice(0, last_group_start)]
            )
            pending_group = []
        pending_group.append(batch.slice(last_group_start))
    if pending_group:
        yield concat_with_offsets(pending_group)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    zip_path = f"{get_app_scratch_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    sc.addPyFile(write_file(spark, zip_path, zip_buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)
