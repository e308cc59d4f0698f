"""Helpers for document spans, represented as half-open ``[start, end)`` intervals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``row_id``."""
    window = Window.partitionBy("row_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", col("start") > max_previous_end)
        .withColumn("merged", count_if("follows_gap").over(window))
        .groupBy("row_id", "merged")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def with_spans(rows: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column, defaulting to an empty array. Uses a shuffle hash join to avoid sorting the texts."""
    joined = rows.join(merged_spans.hint("shuffle_hash"), "row_id", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to the gap before each span and to the gap between the last span and ``length``."""
    return zip_with(
        concat(array(lit(0)), spans["end"]), concat(spans["start"], array(length)), func
    )
