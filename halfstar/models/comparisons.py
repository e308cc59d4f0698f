"""Compare linear, local and nearest-neighbour smoothers for the rating-rate and time effects by test RMSE.

The ``ratings`` passed to these functions come from ``train_and_test_rows``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import date_to_epoch_seconds, round_to_week
from halfstar.functions.measures import double, pooled_rmse, rating_rate, sum_or_zero
from halfstar.models.additive import ModelFit
from halfstar.models.effects import Baseline
from halfstar.models.sides import TEST_TOTAL_COLUMNS, split_total_aggregates
from halfstar.parameters import AS_OF_YEAR
from halfstar.smoothing.curves import SMOOTHERS, apply_smoothers
from halfstar.storage.scratch import materialize


def score_rate_smoothers(
    ratings: DataFrame,
    movies: DataFrame,
    baseline: Baseline,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Score each smoother's rate effect on top of the global mean, and of the baseline fitted on the training set."""

    def score_residuals(base_model: str, residuals: DataFrame) -> DataFrame:
        totals = (
            residuals.filter("residual IS NOT NULL")
            .groupBy("movie_id")
            .agg(*split_total_aggregates("residual"))
        )
        return _score_smoothers(
            base_model,
            totals.join(movies, "movie_id").withColumn("x", rating_rate(as_of_year)),
            ratings,
        )

    mean_only_scores, baseline_scores = run_concurrently(
        ratings.sparkSession,
        lambda: score_residuals("mu", _with_mean_residual(ratings, baseline.mu)),
        lambda: score_residuals("mu+b_i+b_u", baseline.residuals(ratings)),
    )
    return mean_only_scores.unionByName(baseline_scores)


def score_week_smoothers(ratings: DataFrame, fit: ModelFit) -> DataFrame:
    """Score each smoother's week effect on top of the global mean, and of four terms fitted on the training set."""

    def score_residuals(base_model: str, residuals: DataFrame) -> DataFrame:
        by_week = residuals.filter("residual IS NOT NULL").groupBy(
            round_to_week("rated_at").alias("week")
        )
        totals = by_week.agg(*split_total_aggregates("residual"))
        return _score_smoothers(
            base_model, totals.withColumn("x", date_to_epoch_seconds("week")), ratings
        )

    mean_only_scores, four_term_scores = run_concurrently(
        ratings.sparkSession,
        lambda: score_residuals("mu", _with_mean_residual(ratings, fit.mu)),
        lambda: score_residuals("mu+b_i+b_u+b_r", fit.four_term_residuals(ratings)),
    )
    return mean_only_scores.unionByName(four_term_scores)


def _with_mean_residual(ratings: DataFrame, mu: float | None) -> DataFrame:
    return ratings.withColumn("residual", col("rating") - double(mu))


def _score_smoothers(
    base_model: str, totals: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Fit each smoother to the unweighted train means in ``totals`` against ``x``, and score it on the test split."""
    totals = materialize(
        totals.filter("x IS NOT NULL").selectExpr(
            "x", "try_divide(total, n) AS y", *TEST_TOTAL_COLUMNS
        )
    )
    test_totals = (
        totals.filter("n_test > 0")
        .groupBy("x")
        .agg(*(F.sum(name).alias(name) for name in TEST_TOTAL_COLUMNS))
    )
    scores = test_totals.join(apply_smoothers(totals), "x", "left").agg(
        sum_or_zero("n_test").alias("n_scored"),
        *(
            pooled_rmse(col(smoother)).alias(f"rmse_{smoother}")
            for smoother in SMOOTHERS
        ),
    )
    return scores.select(
        lit(base_model).alias("base"),
        ratings.agg(count_if("is_test")).scalar().alias("n_total"),
        "*",
        least(*(f"rmse_{smoother}" for smoother in SMOOTHERS)).alias("rmse_best"),
    )
