"""Development/holdout and train/test splits of the ratings."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from halfstar.functions.draws import seeded_randint, seeded_hash
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import compute_exact_quantiles
from halfstar.operators.sampling import find_sample_cutoffs, mark_stratified_sample
from halfstar.operators.totals import coalesce_for_aggregation
from halfstar.parameters import SplitParameters
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    create_local_table,
    drop_null_ratings,
)
from halfstar.storage.scratch import materialize
from halfstar.storage.sizes import fits_in_broadcast

QUARTILES = [Fraction(i, 4) for i in range(5)]


class RatingBand(NamedTuple):
    """A bucket of ``n`` ratings in the range (``low``, ``high``]. The first band also includes ``low``."""

    band: int
    low: float
    high: float
    n: int


def compute_rating_bands(ratings: DataFrame) -> list[RatingBand]:
    """Return the non-empty bands between distinct rating quartiles, numbered in ascending order from 1."""
    boundaries = sorted(set(compute_exact_quantiles(ratings, "rating", QUARTILES)))
    bands, n_below = [], 0
    for low, high in zip(boundaries, boundaries[1:] or boundaries):
        if high.n_at_or_below > n_below:
            bands.append(
                RatingBand(
                    len(bands) + 1, low.value, high.value, high.n_at_or_below - n_below
                )
            )
        n_below = high.n_at_or_below
    return bands


def split_holdout(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Add a ``subset`` column that labels each rating as ``development`` or ``holdout``.

    The holdout is a stratified sample with an exact fraction of each rating band. A sampled rating whose user or
    movie has no unsampled rating could not be predicted (cold start), so it is reassigned to development and flagged
    as ``moved_back``.
    """
    return _split_stratified_by_band(
        drop_null_ratings(ratings), compute_rating_bands(ratings), parameters
    ).drop("band")


def subset(split_df: DataFrame, name: str) -> DataFrame:
    """Filter the output of ``split_holdout`` to the named subset, keeping only the original columns."""
    return split_df.filter(col("subset") == name).drop("subset", "moved_back")


def compute_band_balance(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Return the sampled, reassigned and holdout counts and the mean rating of each subset, per rating band."""
    bands = compute_rating_bands(ratings)
    split_df = _split_stratified_by_band(
        drop_null_ratings(ratings).select(*RATING_KEY_COLUMNS, "rating"),
        bands,
        parameters,
    )
    band_stats = split_df.groupBy("band").agg(
        expr("count_if(moved_back OR subset = 'holdout') AS n_picked"),
        expr("count_if(moved_back) AS n_moved_back"),
        expr("count_if(subset = 'holdout') AS n_holdout"),
        expr("avg(rating) FILTER (WHERE subset = 'development') AS development_mean"),
        expr("avg(rating) FILTER (WHERE subset = 'holdout') AS holdout_mean"),
    )
    return create_local_table(
        ratings.sparkSession, bands, "band int, low double, high double, n bigint"
    ).join(band_stats, "band")


def split_holdout_by_hash(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Split ratings by key hash. The holdout fraction is approximate, but assignments are stable as data changes."""
    fraction = parameters.holdout_share
    is_holdout = (
        seeded_randint(
            fraction.denominator, parameters.holdout_seed, *RATING_KEY_COLUMNS
        )
        < fraction.numerator
    )
    return drop_null_ratings(ratings).withColumn(
        "subset", when(is_holdout, "holdout").otherwise("development")
    )


def mark_test_rows(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Add an ``is_test`` flag that is true for an exact fraction of each user's ratings, rounded up."""
    sample_hash = seeded_hash(parameters.test_seed, *RATING_KEY_COLUMNS)
    flagged_df = mark_stratified_sample(
        drop_null_ratings(ratings), "user_id", sample_hash, parameters.test_share
    )
    return flagged_df.withColumnRenamed("picked", "is_test")


def split_train_test(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Add ``is_test`` and ``kept`` (the movie appears in both train and test). The result is cheap to re-read."""
    flagged_df = materialize(mark_test_rows(ratings, parameters))
    movie_flags = (
        coalesce_for_aggregation(flagged_df)
        .groupBy("movie_id")
        .agg(expr("bool_or(is_test) AND NOT bool_and(is_test) AS kept"))
    )
    excluded_movies = materialize(movie_flags.filter("NOT kept"))
    split_df = lookup_join(flagged_df, movie_id=excluded_movies).select(
        *flagged_df.columns, isnull("kept").alias("kept")
    )
    return split_df if fits_in_broadcast(excluded_movies) else materialize(split_df)


def train_and_test_rows(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Return the ratings used for training and testing, distinguished by ``is_test``."""
    return split_train_test(ratings, parameters).filter("kept").drop("kept")


def set_sizes(
    ratings: DataFrame, parameters: SplitParameters = SplitParameters()
) -> DataFrame:
    """Return the size and mean rating of holdout, train, test and the rows dropped from train and from test."""
    holdout_split = split_holdout(ratings, parameters)
    train_test_split = split_train_test(
        materialize(subset(holdout_split, "development")), parameters
    )
    label = expr("concat(if(kept, '', 'dropped_'), if(is_test, 'test', 'train'))")
    holdout = holdout_split.filter("subset = 'holdout'")
    return describe_subsets(
        train_test_split.withColumn("subset", label).unionByName(
            holdout, allowMissingColumns=True
        )
    )


def describe_subsets(labelled_df: DataFrame) -> DataFrame:
    """Return the rating, user and movie counts and the mean rating per ``subset``."""
    return labelled_df.groupBy("subset").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
    )


def _split_stratified_by_band(
    ratings: DataFrame, bands: list[RatingBand], parameters: SplitParameters
) -> DataFrame:
    """Split by band, using one pass to find the sampling cutoffs and another to find cold-start users and movies.

    The result scans the ratings without a shuffle. The sampled ratings are materialized and shuffled only if the
    cold-start users and movies are too many to broadcast.
    """
    band_number = sum(
        ((col("rating") > band.high).cast("int") for band in bands[:-1]), lit(1)
    )
    banded_df = ratings.withColumn("band", band_number)
    band_sizes = create_local_table(
        ratings.sparkSession,
        [(band.band, band.n) for band in bands],
        "band int, group_size bigint",
    )
    sample_hash = seeded_hash(parameters.holdout_seed, *RATING_KEY_COLUMNS)
    cutoffs = [
        cutoff
        for _, cutoff in sorted(
            find_sample_cutoffs(
                banded_df, "band", band_sizes, sample_hash, parameters.holdout_share
            ).collect()
        )
    ]
    marked_df = banded_df.withColumn(
        "picked",
        sample_hash <= get(lit(cutoffs).cast("array<string>"), col("band") - 1),
    )

    grouped = coalesce_for_aggregation(
        marked_df, sum(band.n for band in bands)
    ).groupingSets([["user_id"], ["movie_id"]], *RATING_KEY_COLUMNS)
    unseen_keys = materialize(
        grouped.agg(bool_and("picked").alias("unseen")).filter("unseen")
    )
    unseen_lookups = {
        key: unseen_keys.filter(isnotnull(key)).select(
            key, col("unseen").alias(f"unseen_{key}")
        )
        for key in RATING_KEY_COLUMNS
    }
    if all(map(fits_in_broadcast, unseen_lookups.values())):
        flagged_df = lookup_join(marked_df, **unseen_lookups)
    else:
        sampled_df = lookup_join(
            materialize(marked_df.filter("picked")), **unseen_lookups
        )
        flagged_df = sampled_df.unionByName(
            marked_df.filter("NOT picked"), allowMissingColumns=True
        )
    moved_back = expr("picked AND coalesce(unseen_user_id, unseen_movie_id, false)")
    subset_label = when(col("picked") & ~moved_back, "holdout").otherwise("development")
    return flagged_df.select(
        *banded_df.columns, subset_label.alias("subset"), moved_back.alias("moved_back")
    )
