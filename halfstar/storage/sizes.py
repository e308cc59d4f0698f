"""Size checks that guard optimizations that are only safe for small tables."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
)

# Maximum decoded size of a table that is broadcast or processed by a single task.
BROADCAST_LIMIT_BYTES = 128 * 2**20
SINGLE_TASK_LIMIT_BYTES = 32 * 2**20

# Above this on-disk size, a single table scan saturates a small cluster.
LARGE_TABLE_BYTES = 128 * 2**20

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)
BYTE_SIZE_PATTERN = re.compile(r"(?P<number>-?[0-9]+)(?P<unit>[kmgtp]?)b?")
BYTE_UNITS = ["", "k", "m", "g", "t", "p"]

SIZE_CACHE_MAX_ENTRIES = 1000
_size_cache: dict[tuple, int] = {}


def fits_in_broadcast(table: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a stored table is small enough to broadcast.

    Strings and arrays can compress 1000x on disk, so tables containing them are always measured. If broadcasting
    is disabled in the session, only local relations qualify.
    """
    threshold = get_setting_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    estimated_bytes = _estimate_plan_bytes(table)
    if estimated_bytes > max(threshold, limit):
        return False
    if _is_local_relation(table):
        return True
    if threshold < 0:
        return False
    fits_by_estimate = (
        estimated_bytes <= threshold * limit / BROADCAST_LIMIT_BYTES
        and _is_fixed_width(table)
    )
    return fits_by_estimate or _measure_decoded_bytes(table) <= limit


def estimate_broadcast_fraction(table: DataFrame) -> float:
    """Estimate the fraction of a stored table's rows that fits in a broadcast; 0 if broadcasting is disabled."""
    if (
        get_setting_bytes(table.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        < 0
    ):
        return 0.0
    return BROADCAST_LIMIT_BYTES / max(
        _measure_decoded_bytes(table), BROADCAST_LIMIT_BYTES
    )


def is_large(table: DataFrame) -> bool:
    """Return whether a stored table's estimated size exceeds ``LARGE_TABLE_BYTES``."""
    return _estimate_plan_bytes(table) > LARGE_TABLE_BYTES


def fits_in_one_partition(table: DataFrame) -> bool:
    """Return whether the table is small enough (1 MB by default) for AQE to coalesce its shuffles to one partition."""
    spark = table.sparkSession
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if any(spark.conf.get(flag).lower() != "true" for flag in aqe_flags):
        return False
    if _estimate_plan_bytes(table) > get_setting_bytes(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    ):
        return False
    return (
        _is_fixed_width(table)
        or _is_local_relation(table)
        or _measure_decoded_bytes(table) <= SINGLE_TASK_LIMIT_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses every core and caps partitions at roughly ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    size_match = BYTE_SIZE_PATTERN.fullmatch(spark.conf.get(key).strip().lower())
    return int(size_match["number"]) * 1024 ** BYTE_UNITS.index(size_match["unit"])


def _estimate_plan_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and assumes no rows are filtered out."""
    return int(_get_optimized_plan(table).stats().sizeInBytes())


def _is_local_relation(table: DataFrame) -> bool:
    return _get_optimized_plan(table).nodeName() == "LocalRelation"


def _get_optimized_plan(table: DataFrame):
    return table._jdf.queryExecution().optimizedPlan()


def _is_fixed_width(table: DataFrame) -> bool:
    return all(isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in table.schema)


def _measure_decoded_bytes(table: DataFrame) -> int:
    """Measure the table's decoded size, caching the result for identical plans over the same files."""
    cache_key = (table.semanticHash(), _estimate_plan_bytes(table), table.schema.json())
    size = _size_cache.get(cache_key)
    if size is None:
        row_size_sql = " + ".join(
            _build_value_size_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        )
        size = table.selectExpr(f"coalesce(sum(8L + {row_size_sql}), 0)").first()[0]
        if len(_size_cache) >= SIZE_CACHE_MAX_ENTRIES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def _build_value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, FIXED_WIDTH_TYPES):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, FIXED_WIDTH_TYPES
    ):
        return f"coalesce(24 + 8L * array_size({value}), 8)"
    if isinstance(data_type, ArrayType):
        element_size_sql = _build_value_size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (so_far, element) -> so_far + {element_size_sql}), 8)"
    content = value if isinstance(data_type, BinaryType) else f"string({value})"
    return f"16 + coalesce(octet_length({content}), 0)"
