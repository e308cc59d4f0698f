"""Evaluation of the six-term model on held-out ratings. The inputs come from a ``Scorer``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from halfstar.functions.measures import format_percent, rmse, rmse_from_sse, sum_or_zero
from halfstar.models.scoring import EFFECT_COLUMNS
from halfstar.operators.totals import aggregate_to_rows

# Maps each effect to the coverage label for rows where it is the first missing effect.
MISSING_TERM_LABELS = {
    "b_i": "no_movie",
    "b_u": "no_user",
    "b_r": "no_rate",
    "b_d": "no_week",
    "b_g": "no_genres",
}

SUPPORT_LEVELS = (1, 10, 100, 1000, 10_000)


def compute_cumulative_scores(terms: DataFrame) -> DataFrame:
    """Return the RMSE of the model up to and including each ``last_term``, over rows that have all of those terms."""

    def score_aggregates(effects: Sequence[str]) -> dict[str, Column]:
        return {
            "last_term": lit(effects[-1]),
            "n_total": count("*"),
            "n_scored": count(_residual_expr(effects)),
            "rmse": rmse(_residual_expr(effects)),
        }

    return aggregate_to_rows(
        terms,
        (
            score_aggregates(EFFECT_COLUMNS[: index + 1])
            for index in range(len(EFFECT_COLUMNS))
        ),
    )


def compute_term_gains(predictions: DataFrame) -> DataFrame:
    """Measure each term's contribution to the RMSE, always on the same rows: those with a non-null prediction.

    ``rmse_before`` uses only the preceding terms and ``rmse_after`` adds this one. ``rmse_without`` is an ablation:
    the full model with only this term removed, without refitting.
    """

    def gain_aggregates(index: int) -> dict[str, Column]:
        return {
            "term": lit(EFFECT_COLUMNS[index]),
            "n_scored": count("*"),
            "rmse_before": rmse(_residual_expr(EFFECT_COLUMNS[:index])),
            "rmse_after": rmse(_residual_expr(EFFECT_COLUMNS[: index + 1])),
            "rmse_without": rmse(
                _residual_expr(EFFECT_COLUMNS[:index] + EFFECT_COLUMNS[index + 1 :])
            ),
        }

    return aggregate_to_rows(
        predictions.filter("prediction IS NOT NULL"),
        map(gain_aggregates, range(len(EFFECT_COLUMNS))),
    )


def coverage(terms: DataFrame) -> DataFrame:
    """Return a single row counting the rows that have all terms, and the other rows by their first missing term."""
    when_clauses = " ".join(
        f"WHEN {effect} IS NULL THEN '{label}'"
        for effect, label in MISSING_TERM_LABELS.items()
    )
    counts = terms.selectExpr(f"CASE {when_clauses} END AS gap").selectExpr(
        "count(*) AS n_holdout",
        *(
            f"count_if(gap = '{label}') AS {label}"
            for label in MISSING_TERM_LABELS.values()
        ),
        "count_if(gap IS NULL) AS n_scored",
    )
    return counts.withColumns(
        {
            "coverage": try_divide("n_scored", "n_holdout"),
            "coverage_label": format_percent("n_scored", "n_holdout"),
        }
    )


def compute_error_slices(predictions: DataFrame) -> DataFrame:
    """Return bias and RMSE by genre combination, by year, and by order of magnitude of movie and user support."""
    bucket_exprs = {
        "genres": "genres",
        "year": "string(year(rated_at))",
        "movie_support": "rpad('1', length(string(movie_support)), '0')",
        "user_support": "rpad('1', length(string(user_support)), '0')",
    }
    return (
        predictions.filter("prediction IS NOT NULL")
        .selectExpr(
            "rating - prediction AS error",
            *(f"{expr} AS {name}" for name, expr in bucket_exprs.items()),
        )
        .unpivot("error", list(bucket_exprs), "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(
            count("*").alias("n"),
            avg("error").alias("mean_error"),
            rmse(col("error")).alias("rmse"),
        )
    )


def sweep_genre_support(
    terms: DataFrame,
    genre_effects: DataFrame,
    thresholds: Sequence[int] = SUPPORT_LEVELS,
) -> DataFrame:
    """Return coverage and RMSE for each minimum-support threshold on genre combinations.

    The genre term is fitted last and is not regularized, so one model fitted with a minimum of 1 serves all
    thresholds. ``rmse_scored`` covers rows whose combination meets the threshold; ``rmse_eligible`` also includes the
    other rows, scored without a genre effect.
    """
    full_residual = _residual_expr(EFFECT_COLUMNS)
    no_genre_residual = _residual_expr(EFFECT_COLUMNS[:-1])
    errors = terms.groupBy("genres").agg(
        count(no_genre_residual).alias("n_rows"),
        F.sum(no_genre_residual * no_genre_residual).alias("squares_without"),
        F.sum(full_residual * full_residual).alias("squares_with"),
    )

    def threshold_aggregates(min_support: int) -> dict[str, Column]:
        is_supported = col("n") >= min_support
        n_scored = sum_or_zero(when(is_supported, col("n_rows")))
        sse = when(is_supported, col("squares_with"))
        return {
            "min_support": lit(min_support),
            "n_combinations": count_if(is_supported),
            "n_scored": n_scored,
            "rmse_scored": rmse_from_sse(F.sum(sse), n_scored),
            "n_eligible": sum_or_zero("n_rows"),
            "rmse_eligible": rmse_from_sse(
                F.sum(sse.otherwise(col("squares_without"))), F.sum("n_rows")
            ),
        }

    return aggregate_to_rows(
        errors.join(genre_effects.select("genres", "n"), "genres", "full"),
        map(threshold_aggregates, thresholds),
    )


def _residual_expr(effects: Sequence[str]) -> Column:
    return F.expr(" - ".join(["rating", "mu", *effects]))
