"""Data points and trend curves for the two smoothed terms: movie means by rating rate, and weekly means over time."""

from pyspark.sql import DataFrame

from halfstar.functions.dates import date_to_epoch_seconds
from halfstar.operators.profiles import compute_movie_rates, weekly_means
from halfstar.operators.totals import global_mean_subquery, count_and_sum_by
from halfstar.parameters import AS_OF_YEAR
from halfstar.smoothing.axis import join_smoothed_values
from halfstar.smoothing.curves import apply_smoothers, fit_trend_curve
from halfstar.storage.scratch import materialize


def build_rate_points(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Materialize one point per movie with a non-null rate: ``x`` is the rate and ``y`` the mean of ``rating - mu``."""
    # The join implies this filter. Applying it up front lets the global mean reuse the shuffle for the rates.
    ratings = ratings.filter("movie_id IS NOT NULL")
    mu = global_mean_subquery(count_and_sum_by(ratings, "movie_id"))
    rates = (
        compute_movie_rates(ratings, movies, as_of_year)
        .filter("rate IS NOT NULL")
        .withColumn("mu", mu)
    )
    return materialize(
        rates.selectExpr("movie_id", "rate AS x", "mean_rating - mu AS y")
    )


def build_week_points(ratings: DataFrame) -> DataFrame:
    """Materialize one point per week with ratings: ``x`` is its epoch seconds and ``y`` the mean of ``rating - mu``."""
    weeks = weekly_means(ratings).withColumn("x", date_to_epoch_seconds("week"))
    return materialize(weeks.selectExpr("week", "x", "mean_residual AS y"))


def fill_weeks(weekly: DataFrame) -> DataFrame:
    """Fill gaps in the ``week`` series and set ``x`` to epoch seconds; other columns are null in the added rows."""
    week_range = weekly.selectExpr(
        "sequence(min(week), max(week), INTERVAL 7 DAYS) AS weeks"
    )
    all_weeks = week_range.selectExpr("explode(weeks) AS week")
    return all_weeks.join(weekly, "week", "left").withColumn(
        "x", date_to_epoch_seconds("week")
    )


def rate_trend(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Fit the trend of a movie's mean rating against its ratings per year."""
    points = compute_movie_rates(ratings, movies, as_of_year).selectExpr(
        "rate AS x", "mean_rating AS y"
    )
    return fit_trend_curve(points).withColumnRenamed("x", "rate")


def weekly_trend(ratings: DataFrame) -> DataFrame:
    """Fit the long-term trend of the weekly mean rating."""
    points = (
        weekly_means(ratings)
        .withColumn("x", date_to_epoch_seconds("week"))
        .selectExpr("x", "mean_rating AS y")
    )
    return fit_trend_curve(points).withColumnRenamed("x", "epoch_seconds")


def smooth_week_effects(ratings: DataFrame) -> DataFrame:
    """Return each smoother's week effect on ``rating - mu`` for every week in range, including those with no ratings."""
    weeks = materialize(fill_weeks(build_week_points(ratings)))
    return join_smoothed_values(weeks, apply_smoothers(weeks)).selectExpr(
        "week",
        "y AS mean_residual",
        "linear AS b_d_linear",
        "loess AS b_d_loess",
        "knn AS b_d_knn",
    )
