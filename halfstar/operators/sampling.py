"""Deterministic sampling: exact stratified samples, distinct key samples and bootstrap resamples."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    sqrt,
    when,
)

from halfstar.functions.draws import seeded_randint, seeded_hash
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.parameters import DEFAULT_RESAMPLES, SEED
from halfstar.storage.scratch import materialize_small
from halfstar.storage.sizes import choose_num_partitions

# Groups with more rows than this are never fully sorted.
LARGE_GROUP_ROWS = 10_000

# Target rows per ranking task. With its hash, a row is ten times the size that Spark uses to size partitions.
RANKED_ROWS = 2**20

# Standard deviations by which a group's cutoff may differ from its expected value before a second pass is needed.
BRACKET_DEVIATIONS = 7.0

# Number of leading hex digits of the hash used to express the cutoff bounds.
BRACKET_DIGITS = 13


def mark_stratified_sample(
    df: DataFrame, group_col: str, row_hash: Column, share: Fraction
) -> DataFrame:
    """Add a ``picked`` flag, true for the ``ceil(share * n)`` rows with the lowest hashes in each group of ``n`` rows.

    ``row_hash`` is a ``seeded_hash`` of the row key. Small groups are ranked with a window function. Large groups
    avoid the shuffle by comparing each hash with the cutoff from ``find_sample_cutoffs``.
    """
    group_sizes = df.groupBy(group_col).agg(count("*").alias("group_size"))
    group_sizes = materialize_small(
        group_sizes.filter(col("group_size") > LARGE_GROUP_ROWS)
    )
    if group_sizes.isEmpty():
        return _sample_by_rank(df, group_col, row_hash, share)
    with_cutoffs = lookup_join(
        df,
        **{group_col: find_sample_cutoffs(df, group_col, group_sizes, row_hash, share)},
    )
    small_groups = with_cutoffs.filter("_cut IS NULL").select(df.columns)
    large_groups = with_cutoffs.filter("_cut IS NOT NULL").select(
        *df.columns, (row_hash <= col("_cut")).alias("picked")
    )
    return _sample_by_rank(small_groups, group_col, row_hash, share).unionByName(
        large_groups
    )


def find_sample_cutoffs(
    df: DataFrame,
    group_col: str,
    group_sizes: DataFrame,
    row_hash: Column,
    share: Fraction,
) -> DataFrame:
    """Return ``_cut``, the highest sampled hash, for each group with a ``group_size`` in ``group_sizes``.

    Hashes are uniform, so the cutoff lies within narrow bounds around ``share``. One pass counts the hashes below the
    lower bound and keeps those within the bounds, a few times the square root of the group size; only these are sorted.
    If any cutoff falls outside its bounds, the pass is retried with wider bounds.
    """
    n_groups = group_sizes.count()
    n_std_devs = BRACKET_DEVIATIONS
    while True:
        with_bounds = lookup_join(
            df,
            **{
                group_col: _compute_cutoff_bounds(
                    group_sizes, group_col, share, n_std_devs
                )
            },
        ).filter("_quota IS NOT NULL")
        # Using a generator (explode) stops the optimizer from recomputing the hash in the filter.
        candidates = with_bounds.withColumn("_draw", explode(array(row_hash))).filter(
            "_draw <= _high"
        )
        counts = candidates.groupBy(
            group_col, "_quota", expr("if(_draw < _low, NULL, _draw) AS _cut")
        ).count()
        ranked = counts.withColumn(
            "_rank", F.sum("count").over(Window.partitionBy(group_col).orderBy("_cut"))
        )
        reaches_quota = (
            "_cut IS NOT NULL AND _rank >= _quota AND _rank - count < _quota"
        )
        cutoffs = materialize_small(
            ranked.filter(reaches_quota).select(group_col, "_cut")
        )
        if cutoffs.count() == n_groups:
            return cutoffs
        n_std_devs *= 4


def sample_keys(df: DataFrame, key: str, n: int, seed: int = SEED) -> list:
    """Sample ``n`` distinct keys uniformly, regardless of their row counts, and return them in hash order."""
    sampled = (
        df.select(key)
        .distinct()
        .withColumn("draw", seeded_hash(seed, key))
        .orderBy("draw")
        .limit(n)
    )
    return [row[0] for row in sampled.collect()]


def bootstrap_resample(
    df: DataFrame, key: str, resamples: int = DEFAULT_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return each row once per ``replicate``, with its ``times_drawn`` in a full-size sample with replacement.

    ``df`` is scanned twice and must be unique on ``key``.
    """
    n = df.count()
    draws = df.sparkSession.range(n * resamples).select(
        (col("id") % resamples + 1).cast("int").alias("replicate"),
        (seeded_randint(max(n, 1), seed, "id") + 1).alias("_number"),
    )
    draw_counts = draws.groupBy("replicate", "_number").agg(
        count("*").alias("times_drawn")
    )
    replicates = explode(sequence(lit(1), lit(resamples)))
    population = add_row_numbers(df, [key], "_number").withColumn(
        "replicate", replicates
    )
    resampled = population.join(draw_counts, ["replicate", "_number"], "left").fillna(
        {"times_drawn": 0}
    )
    return resampled.select("replicate", *df.columns, "times_drawn")


def _quota(n: Column, share: Fraction) -> Column:
    return call_function(
        "div", n * share.numerator + (share.denominator - 1), lit(share.denominator)
    )


def _sample_by_rank(
    df: DataFrame, group_col: str, row_hash: Column, share: Fraction
) -> DataFrame:
    # Compute the hash after repartitioning to avoid shuffling an extra 32 characters per row.
    window = Window.partitionBy(group_col).orderBy("_draw")
    group_size = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_sampled = row_number().over(window) <= _quota(group_size, share)
    n_rows = df.count()
    n_partitions = choose_num_partitions(df.sparkSession, n_rows, RANKED_ROWS)
    partitioned = (
        df.repartition(n_partitions, group_col)
        if n_rows > RANKED_ROWS
        else df.repartition(group_col)
    )
    return partitioned.withColumn("_draw", row_hash).select(
        *df.columns, is_sampled.alias("picked")
    )


def _compute_cutoff_bounds(
    group_sizes: DataFrame, group_col: str, share: Fraction, n_std_devs: float
) -> DataFrame:
    def to_hash_prefix(fraction: Column) -> Column:
        digits = lower(
            lpad(
                F.hex((fraction * float(16**BRACKET_DIGITS)).try_cast("bigint")),
                BRACKET_DIGITS,
                "0",
            )
        )
        return when(fraction <= 0, "").when(fraction >= 1, "g").otherwise(digits)

    group_size = col("group_size")
    margin = (
        n_std_devs * sqrt(float(share * (1 - share)) / group_size)
        + n_std_devs**2 / group_size
    )
    low = to_hash_prefix(float(share) - margin)
    high = to_hash_prefix(float(share) + margin)
    return group_sizes.select(
        group_col,
        low.alias("_low"),
        high.alias("_high"),
        _quota(group_size, share).alias("_quota"),
    )
