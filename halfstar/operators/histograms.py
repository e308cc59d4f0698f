"""Histograms over multiple series. Bins are right-closed, and empty bins are included in the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from halfstar.operators.joins import lookup_join
from halfstar.operators.totals import count_ratings_per_movie_and_user
from halfstar.storage.scratch import materialize, materialize_small

ACTIVITY_BINS = 25

# Values within this tolerance of a bin edge are treated as on the edge, so rounding error cannot change their bin.
EDGE_TOLERANCE = 1e-9


def compute_activity_histogram(
    ratings: DataFrame, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Bin rating counts per movie and per user on a log scale, with the outer bins centred on the min and max."""
    if bins < 2:
        raise ValueError("a logarithmic histogram needs at least two bins")
    counts = count_ratings_per_movie_and_user(ratings).groupBy("kind", "n").count()
    values = materialize(
        counts.selectExpr("kind AS series", "log10(n) AS value", "count AS n_ids")
    )
    bin_specs = (
        _compute_series_ranges(values)
        .selectExpr("*", f"(highest - lowest) / {bins - 1} AS width")
        .selectExpr(
            "series",
            "lowest - width / 2 AS origin",
            "width",
            f"if(width = 0, 1, {bins}) AS bins",
        )
    )
    return _count_in_bins(values, bin_specs).selectExpr(
        "series AS kind",
        "bin - 1 AS bin",
        "pow(10, low) AS low",
        "pow(10, high) AS high",
        "n_ids",
    )


def compute_value_histogram(values: DataFrame) -> DataFrame:
    """Bin ``value`` per ``series`` into equal-width bins from min to max, using Sturges' rule for the bin count."""
    values = materialize(
        values.filter("value IS NOT NULL").select("series", "value")
    ).withColumn("n_ids", lit(1))
    # The bit length gives ceil(log2(n_ids)) without rounding error.
    sturges_bins = "length(bin(n_ids - 1)) + 1"
    bin_specs = (
        _compute_series_ranges(values)
        .selectExpr(
            "*", f"if(highest - lowest < {EDGE_TOLERANCE}, 1, {sturges_bins}) AS bins"
        )
        .selectExpr(
            "series", "lowest AS origin", "(highest - lowest) / bins AS width", "bins"
        )
    )
    return _count_in_bins(values, bin_specs)


def _compute_series_ranges(values: DataFrame) -> DataFrame:
    return values.groupBy("series").agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("n_ids").alias("n_ids"),
    )


def _count_in_bins(values: DataFrame, bin_specs: DataFrame) -> DataFrame:
    """Count values per bin, numbered from 1. ``bin_specs`` gives ``origin``, ``width`` and ``bins`` per series."""
    bin_index = f"int(least(bins, greatest(1, ceil(try_divide(value - {EDGE_TOLERANCE} - origin, width)))))"
    bin_specs = materialize_small(bin_specs)
    counts = (
        lookup_join(values, series=bin_specs)
        .groupBy("series", expr(bin_index).alias("bin"))
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    return (
        bin_specs.selectExpr("*", "explode(sequence(1, bins)) AS bin")
        .join(counts, ["series", "bin"], "left")
        .selectExpr(
            "series",
            "bin",
            "origin + (bin - 1) * width AS low",
            "origin + bin * width AS high",
            "coalesce(n_ids, 0) AS n_ids",
        )
    )
