"""Queries that estimate smoothed effects of movie popularity and time on ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.measures import double
from halfstar.models.additive import ModelFit
from halfstar.models.comparisons import score_rate_smoothers, score_week_smoothers
from halfstar.models.effects import fit_baseline
from halfstar.models.trends import (
    build_rate_points,
    rate_trend,
    smooth_week_effects,
    build_week_points,
    weekly_trend,
)
from halfstar.operators.splits import train_and_test_rows
from halfstar.plans.models import tune_and_refit
from halfstar.queries import sql
from halfstar.queries.profiles import MOVIE_RATING_RATE_SQL, WEEKLY_MEAN_RATING_SQL
from halfstar.smoothing.axis import join_smoothed_values, build_axis
from halfstar.smoothing.linear import fit_line
from halfstar.smoothing.loess import fit_loess
from halfstar.smoothing.neighbours import compute_knn_means
from halfstar.sources.tables import read_movies, read_ratings, read_rating_values
from halfstar.storage.scratch import new_scratch_path

RATE_POINT_COLUMNS = ("movie_id", "x AS rate", "y AS mean_residual")

RATE_POINTS_CTE = f"""
points AS MATERIALIZED (
    SELECT movie_id, rate AS x, mean_rating - (SELECT avg(rating) FROM ratings) AS y
    FROM ({MOVIE_RATING_RATE_SQL}) WHERE rate IS NOT NULL
)"""


def rate_effect_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate effect by linear regression of each movie's mean residual on its ratings per year."""
    points = build_rate_points(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    linear_fit = fit_line(points)
    return points.selectExpr(*RATE_POINT_COLUMNS).withColumns(
        {
            "slope": double(linear_fit.slope),
            "intercept": double(linear_fit.intercept),
            "b_r": linear_fit.at("rate"),
        }
    )


RATE_EFFECT_LINEAR_SQL = f"""
WITH {RATE_POINTS_CTE}, {sql.line("fit", "points")}
SELECT movie_id, x AS rate, y AS mean_residual, slope, intercept, intercept + slope * x AS b_r FROM points, fit
"""


def rate_effect_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate effect by local linear regression (LOESS) with a span of 0.5."""
    points = build_rate_points(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    smoothed = join_smoothed_values(points, fit_loess(build_axis(points)))
    return smoothed.selectExpr(*RATE_POINT_COLUMNS, "loess AS b_r")


RATE_EFFECT_LOESS_SQL = f"""
WITH {RATE_POINTS_CTE}, {sql.loess_fits("fits", "points", "points")}
SELECT movie_id, x AS rate, y AS mean_residual, loess AS b_r FROM points JOIN fits USING (x)
"""


def rate_effect_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate effect by kNN regression over the nine movies nearest in rate."""
    points = build_rate_points(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    smoothed = join_smoothed_values(points, compute_knn_means(build_axis(points)))
    return smoothed.selectExpr(*RATE_POINT_COLUMNS, "n_neighbours", "knn AS b_r")


RATE_EFFECT_KNN_SQL = f"""
WITH {RATE_POINTS_CTE}, {sql.neighbour_means("means", "points", "points")}
SELECT movie_id, x AS rate, y AS mean_residual, n_neighbours, knn AS b_r FROM points JOIN means USING (x)
"""


def week_effect_smoothers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the weekly mean residuals with all three smoothers, including weeks with no ratings."""
    return smooth_week_effects(read_ratings(spark, data_dir))


WEEK_EFFECT_SMOOTHERS_SQL = f"""
WITH points AS MATERIALIZED (SELECT week, epoch(week) AS x, mean_residual AS y FROM ({WEEKLY_MEAN_RATING_SQL})),
sundays AS MATERIALIZED (
    SELECT sunday::DATE AS week, epoch(sunday) AS x
    FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS)) AS sunday FROM points)
),
{sql.line("fit", "points")}, {sql.loess_fits("fits", "points", "sundays")},
{sql.neighbour_means("means", "points", "sundays")}
SELECT sundays.week, y AS mean_residual, intercept + slope * x AS b_d_linear, loess AS b_d_loess, knn AS b_d_knn
FROM sundays JOIN fits USING (x) JOIN means USING (x) LEFT JOIN points USING (x), fit
"""


def rate_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trend curve of mean rating against ratings per year, for plotting."""
    return rate_trend(read_ratings(spark, data_dir), read_movies(spark, data_dir))


TREND_CTES = f"""
grid AS MATERIALIZED (
    SELECT step::INTEGER AS step, lo + step * (hi - lo) / 79 AS x
    FROM (SELECT min(x) AS lo, max(x) AS hi FROM points), range(80) AS steps(step)
),
{sql.loess_fits("fits", "points", "grid", span="0.75")}"""

RATE_TREND_CURVE_SQL = f"""
WITH points AS MATERIALIZED (SELECT rate AS x, mean_rating AS y FROM ({MOVIE_RATING_RATE_SQL}) WHERE rate IS NOT NULL),
{TREND_CTES}
SELECT step, x AS rate, loess AS trend FROM grid JOIN fits USING (x)
"""


def weekly_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trend curve of the weekly mean rating over time, for plotting."""
    return weekly_trend(read_ratings(spark, data_dir))


WEEKLY_TREND_CURVE_SQL = f"""
WITH points AS MATERIALIZED (SELECT epoch(week) AS x, mean_rating AS y FROM ({WEEKLY_MEAN_RATING_SQL})),
{TREND_CTES}
SELECT step, x AS epoch_seconds, loess AS trend FROM grid JOIN fits USING (x)
"""


def tune_rate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours (5, 7 or 9) used to smooth the rate effect."""
    points = build_rate_points(
        read_ratings(spark, data_dir), read_movies(spark, data_dir)
    )
    return tune_and_refit(
        points, "movie_id", new_scratch_path(spark, "rate-neighbours")
    )


def tune_week_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours (5, 7 or 9) used to smooth the week effect."""
    points = build_week_points(
        read_ratings(spark, data_dir).filter("rated_at IS NOT NULL")
    )
    return tune_and_refit(points, "week", new_scratch_path(spark, "week-neighbours"))


def compare_rate_smoothers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rate effect smoothers by test RMSE, with and without movie and user effects."""
    split_df = train_and_test_rows(read_rating_values(spark, data_dir))
    return score_rate_smoothers(
        split_df,
        read_movies(spark, data_dir),
        fit_baseline(split_df.filter("NOT is_test")),
    )


COMPARE_RATE_SMOOTHERS_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.baseline("fit", "train")},
terms AS MATERIALIZED (
    SELECT side, rating, mu, b_i, b_u, movie_id AS point, n_movie / (2023 - release_year) AS x
    FROM sided JOIN fit_movie USING (movie_id) JOIN movies USING (movie_id) LEFT JOIN fit_user USING (user_id)
    WHERE release_year < 2023
),
{sql.smoother_scores("alone", "mu", "terms")}, {sql.smoother_scores("stacked", "mu+b_i+b_u", "terms")}
FROM alone UNION ALL FROM stacked
"""


def compare_week_smoothers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare week effect smoothers by test RMSE, with and without movie, user and rate effects."""
    split_df = train_and_test_rows(read_ratings(spark, data_dir))
    return score_week_smoothers(
        split_df, ModelFit(split_df.filter("NOT is_test"), read_movies(spark, data_dir))
    )


COMPARE_WEEK_SMOOTHERS_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.additive_model("fit", "train")},
terms AS MATERIALIZED (
    SELECT side, rating, mu, b_i, b_u, b_r, {sql.week("rated_at")} AS point, epoch(point) AS x
    FROM sided JOIN fit_movie USING (movie_id) LEFT JOIN fit_user USING (user_id) LEFT JOIN fit_rate USING (movie_id)
    WHERE rated_at IS NOT NULL
),
{sql.smoother_scores("alone", "mu", "terms")}, {sql.smoother_scores("stacked", "mu+b_i+b_u+b_r", "terms")}
FROM alone UNION ALL FROM stacked
"""
