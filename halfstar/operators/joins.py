"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.functions.measures import sum_or_zero
from halfstar.operators.totals import TARGET_ROWS_PER_TASK
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import (
    estimate_broadcast_fraction,
    fits_in_broadcast,
    choose_num_partitions,
    get_shuffle_partitions,
)

# Hot keys are split into salt buckets of a quarter of an average partition each, subject to a minimum target size.
SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 100

# A user table has one row for every few ratings, so broadcasting it saves little and costs several times its size in
# driver memory for each query that uses it.
USER_BROADCAST_LIMIT_BYTES = 8 * 2**20

# Approximate maximum number of keys in a task's hash table, which cannot spill to disk.
HASHED_KEYS = 2**20

# Each key sets two bits in one Bloom filter word. Once the size is capped, more false positives reach the join.
KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2**21


class CountedTable(NamedTuple):
    """A table for ``lookup_join``, paired with the approximate left-side row count ``n`` per join key."""

    table: DataFrame
    counts: DataFrame


def as_counted_table(table: DataFrame, count_col: str = "n") -> CountedTable:
    """Build a ``CountedTable`` from a table with its own count column, which is excluded from the join."""
    return CountedTable(table.drop(count_col), table.withColumnRenamed(count_col, "n"))


def is_broadcast(table: DataFrame, key: str) -> bool:
    """Return whether ``lookup_join`` would broadcast the table, avoiding a shuffle of the left side."""
    return (
        fits_in_broadcast(table, USER_BROADCAST_LIMIT_BYTES)
        if key == "user_id"
        else fits_in_broadcast(table)
    )


def lookup_join(rows: DataFrame, **tables: DataFrame | CountedTable) -> DataFrame:
    """Left-join each table on the column named by its keyword, as in ``lookup_join(ratings, movie_id=movies)``.

    Each table must have unique keys and should be stored or materialized so that its size is known. Small tables are
    broadcast, which avoids shuffling ``rows``. Otherwise both sides are shuffled, and hot keys are salted in
    proportion to their row counts. Computing those counts takes an extra pass unless the table is a ``CountedTable``.
    """
    joined = rows
    for key, lookup in tables.items():
        table, counts = lookup if isinstance(lookup, CountedTable) else (lookup, None)
        if is_broadcast(table, key):
            joined = joined.join(broadcast(table), key, "left")
        else:
            salting = (
                Salting.of(rows, key)
                if counts is None
                else Salting.of_counts(counts, key)
            )
            joined = salting.join(salting.spread(joined), table, strategy="merge")
    return joined


def streamed_lookup_join(rows: DataFrame, key: str, lookup: CountedTable) -> DataFrame:
    """Variant of ``lookup_join`` for rows that feed an aggregation, which benefits from large tasks.

    If the table is not broadcast, a shuffle hash join streams the rows against a bounded part of it in each task. The
    rows are never sorted, so they do not spill regardless of task size. Except for user tables, the hottest keys are
    still broadcast so that their rows avoid the shuffle, at the cost of scanning ``rows`` twice.
    """
    if is_broadcast(lookup.table, key):
        return rows.join(broadcast(lookup.table), key, "left")
    hot_lookup = None if key == "user_id" else _get_broadcastable_hot_keys(lookup, key)
    if hot_lookup is None:
        return _salted_hash_join(rows, key, lookup)
    cold_rows = rows.join(broadcast(hot_lookup), key, "left_anti")
    return rows.join(broadcast(hot_lookup), key).unionByName(
        _salted_hash_join(cold_rows, key, lookup)
    )


def _get_broadcastable_hot_keys(lookup: CountedTable, key: str) -> DataFrame | None:
    # Halve the budget because the hot keys are broadcast twice: for the inner join and for the anti join.
    fraction = estimate_broadcast_fraction(lookup.table) / 2
    if not fraction:
        return None
    threshold = lookup.counts.agg(percentile_approx("n", 1 - fraction)).first()[0]
    hot_lookup = materialize(
        lookup.table.join(
            lookup.counts.filter(col("n") > threshold).hint("merge"), key, "left_semi"
        )
    )
    return hot_lookup if fits_in_broadcast(hot_lookup) else None


def _salted_hash_join(rows: DataFrame, key: str, lookup: CountedTable) -> DataFrame:
    spark, (table, counts) = rows.sparkSession, lookup
    n_keys, n_rows = counts.agg(count("*"), sum_or_zero("n")).first()
    n_partitions = max(
        choose_num_partitions(spark, n_rows, TARGET_ROWS_PER_TASK),
        choose_num_partitions(spark, n_keys, HASHED_KEYS),
    )
    salting = Salting.of_counts(counts, key)
    join_keys = [key, "_salt"]
    salted, replicated = (
        df.repartition(n_partitions, *join_keys)
        for df in (salting.spread(rows), salting.copies(table))
    )
    return salted.join(replicated.hint("shuffle_hash"), join_keys, "left").drop("_salt")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``lookup_join`` function for loops that join the same rows to a new table on each iteration.

    If the tables are too large to broadcast, the rows are salted, partitioned and sorted once, then cached until the
    context exits, so that only the tables are shuffled. Spark recomputes any cached partition that is lost.
    """
    with ExitStack() as cleanup:

        @cache
        def salt_and_persist() -> tuple[Salting, DataFrame]:
            salting = Salting.of(rows, key)
            salted = salting.spread(rows).repartition(
                get_shuffle_partitions(rows.sparkSession), key, "_salt"
            )
            cached = salted.sortWithinPartitions(key, "_salt").persist(
                StorageLevel.DISK_ONLY
            )
            cleanup.callback(cached.unpersist)
            return salting, cached

        def join_table(table: DataFrame) -> DataFrame:
            if is_broadcast(table, key):
                return rows.join(broadcast(table), key, "left")
            salting, cached = salt_and_persist()
            return salting.join(cached, table)

        yield join_table


def join_movie_details(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join movie details onto ratings. The details are null for movies missing from ``movies``."""
    detail_cols = [name for name in movies.columns if name != "movie_id"]
    return lookup_join(ratings, movie_id=movies).select(*ratings.columns, *detail_cols)


def outer_join(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join two tables with unique keys, without shuffling ``stored`` if ``incoming`` can be broadcast.

    Otherwise, only the stored rows that pass a Bloom filter of the incoming keys are shuffled.
    """
    if not fits_in_broadcast(incoming):
        return _prefiltered_outer_join(stored, incoming, keys)
    # The matched keys are a subset of the incoming keys, so the broadcast size check above covers them too.
    matched_keys = stored.select(keys).join(broadcast(incoming), keys, "left_semi")
    incoming_only = incoming.join(broadcast(matched_keys), keys, "left_anti")
    return stored.join(broadcast(incoming), keys, "left").unionByName(
        incoming_only, allowMissingColumns=True
    )


def _prefiltered_outer_join(
    stored: DataFrame, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    n_words = min(incoming.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bitmask = (
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom_cols = {
        "_word": pmod(shiftright("_hash", 12), lit(n_words)),
        "_bits": expr(bitmask),
    }
    probe_side, build_side = (
        df.withColumn("_hash", xxhash64(*keys)).withColumns(bloom_cols)
        for df in (stored, incoming)
    )
    bloom_filter = materialize(
        build_side.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    if stored.select(keys).dtypes != incoming.select(
        keys
    ).dtypes or not fits_in_broadcast(bloom_filter):
        return stored.join(incoming, keys, "full")
    probed = probe_side.join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("(coalesce(_set, 0) & _bits) = _bits")
    joined = (
        probed.filter(might_match).select(stored.columns).join(incoming, keys, "full")
    )
    return joined.unionByName(
        probed.filter(~might_match).select(stored.columns), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Salting:
    """Salting plan for a skewed join: splits hot keys across salts and replicates the matching lookup rows.

    ``hot`` holds ``_n_salts`` for each key that needs more than one salt, or is None if there are no such keys. Each
    hot key fills more than one salt bucket, so there are fewer than ``SALTS_PER_PARTITION`` hot keys per shuffle
    partition. The same bound applies to the number of rows that replication adds to a lookup table.
    """

    key: str
    hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Salting":
        return cls.of_counts(rows.groupBy(key).agg(count("*").alias("n")), key)

    @classmethod
    def of_counts(cls, counts: DataFrame, key: str) -> "Salting":
        """Build a salting plan from a table with the row count ``n`` per key."""
        spark = counts.sparkSession
        rows_per_salt = counts.agg(F.sum("n")).scalar() / (
            SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        )
        n_salts = ceil(col("n") / greatest(rows_per_salt, lit(MIN_ROWS_PER_SALT))).cast(
            "int"
        )
        candidates = counts.filter(col("n") > MIN_ROWS_PER_SALT).select(
            key, n_salts.alias("_n_salts")
        )
        hot_keys = candidates.filter("_n_salts > 1").toArrow()
        return cls(
            key,
            (
                spark.createDataFrame(hot_keys, candidates.schema)
                if len(hot_keys)
                else None
            ),
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column. Rows with a null key never match, so their salt is unbounded."""
        # The partition ID separates even duplicate rows. Unlike a random salt, this is stable across task retries.
        id_cols = [name for name in rows.columns if name.endswith("_id")]
        row_hash = spark_partition_id().cast("bigint") + F.hash(self.key, *id_cols)
        salt = when(isnull(self.key), row_hash).otherwise(pmod(row_hash, "_n_salts"))
        return self.with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))

    def copies(self, table: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``_salt`` value of its key."""
        salts = expr("explode(sequence(0L, _n_salts - 1)) AS _salt")
        return self.with_salt_count(table).select(*table.columns, salts)

    def join(
        self,
        salted: DataFrame,
        table: DataFrame,
        how: str = "left",
        strategy: str | None = None,
    ) -> DataFrame:
        """Join on key and salt. A ``strategy`` hint stops Spark broadcasting a table that is small only on disk."""
        replicated = self.copies(table)
        return salted.join(
            replicated.hint(strategy) if strategy else replicated,
            [self.key, "_salt"],
            how,
        ).drop("_salt")

    def with_salt_count(self, rows: DataFrame) -> DataFrame:
        """Add an ``_n_salts`` column, defaulting to 1 for keys that are not hot."""
        if self.hot is None:
            return rows.withColumn("_n_salts", lit(1))
        return rows.join(broadcast(self.hot), self.key, "left").fillna({"_n_salts": 1})
