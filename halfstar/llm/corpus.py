"""Schemas, readers and shared conventions for the text tables.

Every row is a separate document, even if its ``doc_id`` is null or duplicated. Documents are ordered by ``doc_id``,
nulls first; ties are broken in an arbitrary but deterministic order. Null text is treated as an empty string.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from halfstar.sources.tables import table_path
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import fits_in_broadcast

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        table_path(data_dir, "embeddings")
    )


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def source_key() -> Column:
    """Return a non-null join key for ``source`` that keeps null and empty sources distinct."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimizer would otherwise inline it into every lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Return each document's ``row_id``, ``doc_id``, non-null ``text`` and full input ``row`` as a struct.

    ``row_id`` is unique and increases in document order. It equals ``doc_id`` if all ids are non-null and unique;
    otherwise the rows are sorted and materialized once to assign ids.
    """
    rows = documents.select(struct("*").alias("row"))
    invalid_ids = (
        documents.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    )
    if invalid_ids.count():
        sort_keys = ["row.doc_id", xxhash64(col("row").cast("string")), "origin"]
        sorted_rows = rows.withColumn("origin", spark_partition_id()).orderBy(
            *sort_keys
        )
        rows = materialize(
            sorted_rows.select("row", monotonically_increasing_id().alias("row_id"))
        )
    else:
        rows = rows.withColumn("row_id", col("row.doc_id").cast("bigint"))
    return rows.select(
        "row_id",
        expr("bigint(row.doc_id) AS doc_id"),
        null_to_empty("row.text").alias("text"),
        "row",
    )


def exclude_rows(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the original rows of a ``with_row_ids`` result, except those whose ``row_id`` is in ``excluded``.

    The ids are broadcast if they fit, which avoids shuffling the text. Otherwise a shuffle hash join at least avoids
    sorting it.
    """
    excluded_ids = materialize(excluded.select("row_id"))
    join_hint = "broadcast" if fits_in_broadcast(excluded_ids) else "shuffle_hash"
    return rows.join(excluded_ids.hint(join_hint), "row_id", "left_anti").select(
        "row.*"
    )
