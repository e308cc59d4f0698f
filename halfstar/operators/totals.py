"""Counts and sums per key. Partial aggregation runs before any shuffle, so hot keys do not cause skew."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, struct

from halfstar.sources.tables import drop_null_ratings
from halfstar.storage.sizes import choose_num_partitions

# Approximate number of input rows per task when aggregating by high-cardinality keys.
TARGET_ROWS_PER_TASK = 2**23


def coalesce_for_aggregation(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Coalesce stored data to about ``TARGET_ROWS_PER_TASK`` rows per task. Runs a count unless ``n_rows`` is given.

    Each task emits one partial aggregate per key, so small tasks barely reduce the shuffle when keys are numerous.
    """
    return df.coalesce(
        choose_num_partitions(
            df.sparkSession,
            df.count() if n_rows is None else n_rows,
            TARGET_ROWS_PER_TASK,
        )
    )


def count_and_sum_by(
    df: DataFrame, *keys: Column | str, value: Column | str = "rating"
) -> DataFrame:
    """Return the count ``n`` and sum ``total`` of non-null values per key, omitting keys that have none."""
    return (
        df.groupBy(*keys)
        .agg(count(value).alias("n"), F.sum(value).alias("total"))
        .filter("n > 0")
    )


def add_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial ``n`` and ``total`` aggregates into one row per key."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def aggregate_to_rows(
    df: DataFrame, aggregate_sets: Iterable[dict[str, Column]]
) -> DataFrame:
    """Compute one output row per set of named aggregates in a single pass, even if the input is empty."""
    structs = (
        struct(*(value.alias(name) for name, value in aggregates.items()))
        for aggregates in aggregate_sets
    )
    return df.agg(array(*structs).alias("results")).select(inline("results"))


def global_mean_subquery(totals: DataFrame) -> Column:
    """Return the global mean from ``n`` and ``total`` as a scalar subquery that reuses the shuffle of ``totals``."""
    return totals.selectExpr("sum(total) / sum(n)").scalar()


def count_ratings_per_movie_and_user(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` per movie and per user, distinguished by ``kind``."""
    movie_counts, user_counts = (
        drop_null_ratings(ratings)
        .groupBy(f"{kind}_id")
        .count()
        .selectExpr(f"'{kind}' AS kind", "count AS n")
        for kind in ("movie", "user")
    )
    return movie_counts.unionByName(user_counts)
