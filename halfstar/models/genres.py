"""Genre effect models, fitted per genre combination or per single genre.

Ratings are aggregated by combination before genres are exploded, so rating rows are never duplicated per genre.

Scores are reported at two grains. ``rating`` scores every test rating, like all other scores in this package.
``movie`` scores each movie once, against the rating of its lowest user id, and multiplies a summed effect by the
movie's number of test ratings. Its errors grow with movie popularity, so the two grains are not comparable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from halfstar.functions.genres import count_genres, split_genres
from halfstar.functions.measures import (
    pooled_rmse,
    rmse,
    rmse_from_sse,
    sum_squared_error,
    sum_or_zero,
)
from halfstar.models.additive import ModelFit
from halfstar.models.scoring import Scorer
from halfstar.models.sides import (
    SPLIT_TOTAL_COLUMNS,
    MovieSplitTotals,
    split_total_aggregates,
)
from halfstar.operators.genres import join_genres
from halfstar.operators.joins import lookup_join
from halfstar.operators.totals import (
    add_up,
    aggregate_to_rows,
    global_mean_subquery,
    count_and_sum_by,
)
from halfstar.parameters import MIN_GENRE_SUPPORT
from halfstar.storage.scratch import materialize


def combination_scores(
    split_totals: MovieSplitTotals,
    movies: DataFrame,
    min_support: int = MIN_GENRE_SUPPORT,
) -> DataFrame:
    """Return the effect ``b_g`` and the test RMSE of ``mu + b_g`` for each combination with enough train ratings."""
    totals = (
        join_genres(split_totals.totals, movies)
        .groupBy("genres")
        .agg(*(F.sum(name).alias(name) for name in SPLIT_TOTAL_COLUMNS))
    )
    supported = materialize(totals.filter(col("n") >= min_support))
    train_mean = expr("total / n")
    return supported.select(
        "genres",
        col("n").alias("n_train"),
        (train_mean - split_totals.mu).alias("b_g"),
        "n_test",
        rmse_from_sse(sum_squared_error(train_mean), col("n_test")).alias("rmse"),
        supported.agg(pooled_rmse(train_mean)).scalar().alias("overall_rmse"),
    )


def fit_genre_effects_on_mean(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit single-genre effects on ``rating - mu``.

    ``duplicated_effect`` assigns a rating's full residual to each of its genres; ``shared_effect`` splits it evenly.
    """
    totals = materialize(count_and_sum_by(ratings, "movie_id"))
    return _fit_single_genre_effects(
        join_genres(totals, movies), global_mean_subquery(totals)
    )


def fit_genre_effects_on_five_terms(fit: ModelFit) -> DataFrame:
    """Fit the duplicated and shared single-genre effects on the training residuals of the first five terms."""
    return _fit_single_genre_effects(fit.genre_residuals, lit(0.0))


def evaluate_genre_effects_on_mean(
    split_totals: MovieSplitTotals, movies: DataFrame
) -> DataFrame:
    """Return the test RMSE, at both grains, of ``mu`` plus the mean or sum of a movie's single-genre effects."""
    totals = materialize(join_genres(split_totals.totals, movies))
    effects = _combine_genre_effects(
        totals, _fit_single_genre_effects(totals, split_totals.mu)
    )
    aggregates = []
    for method in ("duplicated_mean", "shared_mean", "shared_sum"):
        movie_effect = expr(f"n_test * {method}" if method == "shared_sum" else method)
        movie_error = col("first_test_rating") - split_totals.mu - movie_effect
        aggregates += _score_aggregates_by_grain(
            split_totals.mu + col(method), movie_error, method=lit(method)
        )
    return aggregate_to_rows(lookup_join(totals, genres=effects), aggregates)


def evaluate_genre_effects_on_five_terms(test: DataFrame, fit: ModelFit) -> DataFrame:
    """Return the test RMSE, at both grains, of the first five fitted terms plus the summed single-genre effects.

    At movie grain the summed effect is added to the rating rather than to the prediction.
    """
    test_totals = (
        Scorer(fit.model, fit.movies)
        .attach(test)
        .withColumns(
            {"five_terms": expr("mu + b_i + b_u + b_r + b_d"), "is_test": lit(True)}
        )
        .filter("five_terms IS NOT NULL AND genres IS NOT NULL")
        .groupBy("movie_id", "genres")
        .agg(
            *split_total_aggregates("rating - five_terms"),
            expr("min_by(rating, user_id) - avg(five_terms) AS first_error"),
        )
    )
    test_totals = materialize(test_totals)
    effects = _combine_genre_effects(test_totals, fit_genre_effects_on_five_terms(fit))
    aggregates = _score_aggregates_by_grain(
        col("shared_sum"), expr("first_error + n_test * shared_sum")
    )
    return aggregate_to_rows(
        lookup_join(test_totals, genres=effects).filter("shared_sum IS NOT NULL"),
        aggregates,
    )


def _fit_single_genre_effects(totals: DataFrame, offset: Column) -> DataFrame:
    """Fit single-genre effects on values minus ``offset``, from rows of ``genres``, ``n`` and ``total``."""
    return (
        add_up(totals, "genres")
        .withColumns(
            {
                "residual": col("total") - col("n") * offset,
                "genre_count": count_genres(),
            }
        )
        .withColumn("genre", explode(split_genres()))
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(residual) / sum(n) AS duplicated_effect"),
            expr("sum(residual / genre_count) / sum(n) AS shared_effect"),
        )
    )


def _combine_genre_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Average and sum the single-genre effects of each combination in ``df``, dropping those with a missing effect."""
    exploded = (
        df.select("genres").distinct().withColumn("genre", explode(split_genres()))
    )
    combined = (
        lookup_join(exploded, genre=materialize(effects))
        .groupBy("genres")
        .agg(
            expr("count(shared_effect) = count(*) AS all_known"),
            avg("duplicated_effect").alias("duplicated_mean"),
            avg("shared_effect").alias("shared_mean"),
            F.sum("shared_effect").alias("shared_sum"),
        )
    )
    return materialize(combined.filter("all_known"))


def _score_aggregates_by_grain(
    prediction: Column, movie_error: Column, **labels: Column
) -> list[dict[str, Column]]:
    """Build the aggregate expressions that score a prediction at each grain. They expect one row per movie."""
    return [
        labels
        | {
            "grain": lit("rating"),
            "n_scored": sum_or_zero("n_test"),
            "rmse": pooled_rmse(prediction),
        },
        labels
        | {"grain": lit("movie"), "n_scored": count("*"), "rmse": rmse(movie_error)},
    ]
