"""Expanding-window backtest: score each year's ratings with a baseline trained only on earlier years."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    when,
)

from halfstar.functions.measures import (
    pooled_rmse,
    rmse_from_sse,
    regularized_effect,
    sum_squared_error,
)
from halfstar.models.sides import split_total_aggregates
from halfstar.operators.joins import CountedTable, as_counted_table, lookup_join
from halfstar.operators.totals import count_and_sum_by
from halfstar.parameters import MOVIE_PENALTY, USER_PENALTY
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    create_local_table,
    drop_null_ratings,
)
from halfstar.storage.scratch import materialize, materialize_small
from halfstar.storage.sizes import (
    BROADCAST_LIMIT_BYTES,
    fits_in_broadcast,
    choose_num_partitions,
)

FOLDS_SCHEMA = "fold int, rating_year int, n_train bigint, mu double, n_test bigint, test_total double, test_squares double"

# Target number of ratings per task in the per-user aggregation.
RATINGS_PER_TASK = 2**20

# Maximum combined size of the movie effects for a batch of folds that share one pass over the ratings.
RUN_LIMIT_BYTES = BROADCAST_LIMIT_BYTES // 2


class Fold(NamedTuple):
    """One test year: the count and mean of all earlier (training) ratings, and the totals of its own ratings."""

    fold: int
    rating_year: int
    n_train: int
    mu: float
    n_test: int
    test_total: float
    test_squares: float


def backtest_by_year(
    ratings: DataFrame,
    movie_penalty: float = MOVIE_PENALTY,
    user_penalty: float = USER_PENALTY,
) -> DataFrame:
    """Return one row per year after the first, with the RMSE of the mean and of the baseline fitted on earlier years.

    Cold-start movies and users (those without earlier ratings) have an effect of 0; ``n_cold`` counts the affected
    ratings. All folds are fitted together: each movie has one effect column per fold, and users are aggregated once
    per fold.
    """
    dated_ratings = (
        drop_null_ratings(ratings)
        .filter("rated_at IS NOT NULL")
        .withColumn("year", F.year("rated_at"))
    )
    folds = _build_folds(dated_ratings)
    years = [fold.rating_year for fold in folds]
    means = [fold.mu for fold in folds]

    effect_exprs = (
        f"sum(if(year < {year}, total - n * {mu}D, NULL)) / (sum(if(year < {year}, n, NULL)) + {float(movie_penalty)}D)"
        for year, mu in zip(years, means)
    )
    effect_cols = (
        expr(f"{effect} AS b_{fold}") for fold, effect in enumerate(effect_exprs)
    )
    movie_effects = materialize(
        count_and_sum_by(dated_ratings, "movie_id", "year")
        .groupBy("movie_id")
        .agg(F.sum("n").alias("n"), *effect_cols)
    )

    # A rating is test data for its own year's fold, and training data for later folds where its user has test ratings.
    own_fold = (
        array_position(lit(years).cast("array<int>"), col("year")).cast("int") - 1
    )
    fold_ratings = dated_ratings.select(
        *RATING_KEY_COLUMNS, "rating", own_fold.alias("own_fold")
    )
    user_folds = fold_ratings.groupBy("user_id").agg(
        collect_set("own_fold").alias("tested"), count("*").alias("n")
    )
    fold_ratings = lookup_join(
        fold_ratings, user_id=as_counted_table(materialize(user_folds))
    )
    fold_batches = _batch_folds_for_broadcast(movie_effects, len(folds))
    if len(fold_batches) == 1:
        scores = _score(
            fold_ratings, movie_effects, fold_batches[0], folds, user_penalty
        )
    else:
        fold_ratings = materialize(fold_ratings)
        batch_scores = (
            materialize_small(
                _score(fold_ratings, movie_effects, batch, folds, user_penalty)
            )
            for batch in fold_batches
        )
        scores = reduce(DataFrame.unionByName, batch_scores)
    rmse_mean = rmse_from_sse(sum_squared_error(col("mu")), col("n_test")).alias(
        "rmse_mean"
    )
    return scores.join(
        create_local_table(ratings.sparkSession, folds, FOLDS_SCHEMA), "fold"
    ).select("rating_year", "n_train", "n_test", "n_cold", rmse_mean, "rmse_model")


def _select_fold_effects(movie_effects: DataFrame, fold_batch: range) -> DataFrame:
    return movie_effects.select("movie_id", *(f"b_{fold}" for fold in fold_batch))


def _batch_folds_for_broadcast(movie_effects: DataFrame, n_folds: int) -> list[range]:
    """Split the folds into batches whose movie effects can be broadcast, or one batch if even one fold is too large."""
    batch_size = n_folds
    while batch_size > 1 and not fits_in_broadcast(
        _select_fold_effects(movie_effects, range(batch_size)), RUN_LIMIT_BYTES
    ):
        batch_size -= batch_size // 2
    if batch_size == n_folds or not fits_in_broadcast(
        _select_fold_effects(movie_effects, range(batch_size))
    ):
        return [range(n_folds)]
    return [
        range(start, min(start + batch_size, n_folds))
        for start in range(0, n_folds, batch_size)
    ]


def _score(
    ratings: DataFrame,
    movie_effects: DataFrame,
    fold_batch: range,
    folds: list[Fold],
    user_penalty: float,
) -> DataFrame:
    """Return ``n_cold`` and ``rmse_model`` for each ``fold`` in the batch."""
    batch_effects = _select_fold_effects(movie_effects, fold_batch)
    mu = get(lit([fold.mu for fold in folds]).cast("array<double>"), "fold")
    b_i = get(
        array(*batch_effects.columns[1:]).cast("array<double>"),
        col("fold") - fold_batch.start,
    )
    fold_filter = (
        f"fold >= greatest(own_fold, {fold_batch.start}) AND fold < {fold_batch.stop}"
    )
    residuals = (
        lookup_join(ratings, movie_id=CountedTable(batch_effects, movie_effects))
        .withColumn("fold", explode("tested"))
        .filter(fold_filter)
        .withColumns({"mu": mu, "b_i": b_i, "is_test": expr("fold = own_fold")})
        .withColumn("residual", expr("rating - mu - coalesce(b_i, 0)"))
        .selectExpr(
            "user_id",
            "fold",
            "is_test",
            "is_test AND b_i IS NULL AS is_new_movie",
            "residual",
        )
    )
    if not fits_in_broadcast(batch_effects):
        # The shuffle join spreads each user's ratings across partitions, so partial aggregates would be larger than
        # these narrow rows. Repartition before aggregating.
        n_partitions = choose_num_partitions(
            ratings.sparkSession, sum(fold.n_test for fold in folds), RATINGS_PER_TASK
        )
        residuals = residuals.repartition(n_partitions, "user_id", "fold")
    return (
        residuals.groupBy("user_id", "fold")
        .agg(
            *split_total_aggregates("residual"),
            count_if("is_new_movie").alias("n_new_movies"),
        )
        .filter("n_test > 0")
        .groupBy("fold")
        .agg(
            expr("sum(if(n = 0, n_test, n_new_movies)) AS n_cold"),
            pooled_rmse(
                when(col("n") > 0, regularized_effect(user_penalty)).otherwise(0.0)
            ).alias("rmse_model"),
        )
    )


def _build_folds(dated_ratings: DataFrame) -> list[Fold]:
    yearly_totals = dated_ratings.groupBy("year").agg(
        count("*"), F.sum("rating"), expr("sum(rating * rating)")
    )
    folds, n_train, train_total = [], 0, 0.0
    for year, n, total, sum_squares in sorted(yearly_totals.collect()):
        if n_train:
            folds.append(
                Fold(
                    len(folds),
                    year,
                    n_train,
                    train_total / n_train,
                    n,
                    total,
                    sum_squares,
                )
            )
        n_train = n_train + n
        train_total = train_total + total
    return folds
