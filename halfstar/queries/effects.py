"""Queries for movie and user effects fitted on the full ratings table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import (
    build_effect_series,
    fit_baseline,
    compare_movie_effects,
    compare_user_effects,
)
from halfstar.operators.histograms import compute_value_histogram
from halfstar.plans.models import fit_joint_effects
from halfstar.queries import sql
from halfstar.sources.tables import read_rating_values
from halfstar.storage.scratch import new_scratch_path

# The unregularized fit has converged when every movie's and user's mean residual is within this tolerance of zero.
LEAST_SQUARES_TOLERANCE = 5e-4


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's deviation from the global mean rating, with and without regularization."""
    return compare_movie_effects(read_rating_values(spark, data_dir))


BASELINE_VARIANTS_CTES = f"{sql.RATED_CTE}, {sql.baseline('plain', 'rated', '0', '0')}, {sql.baseline('shrunk', 'rated')}"

MOVIE_EFFECTS_SQL = f"""
WITH {BASELINE_VARIANTS_CTES}
SELECT movie_id, plain.mu, plain.n_movie AS n, plain.b_i, shrunk.b_i AS b_i_reg
FROM plain_movie AS plain JOIN shrunk_movie AS shrunk USING (movie_id)
"""


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after controlling for movie effects, with and without regularization."""
    return compare_user_effects(read_rating_values(spark, data_dir))


USER_EFFECTS_SQL = f"""
WITH {BASELINE_VARIANTS_CTES}
SELECT user_id, plain.n_user AS n, plain.b_u, shrunk.b_u AS b_u_reg
FROM plain_user AS plain JOIN shrunk_user AS shrunk USING (user_id)
"""


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each rating into the global mean, movie effect, user effect and residual."""
    ratings = read_rating_values(spark, data_dir)
    return fit_baseline(ratings).residuals(ratings)


RATING_RESIDUALS_SQL = f"""
WITH {sql.RATED_CTE}, {sql.baseline("fit", "rated")}
SELECT user_id, movie_id, rating, mu, b_i, b_u, rating - mu - b_i - b_u AS residual
FROM {sql.join_baseline("rated", "fit")}
"""


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of movie effects, user effects and user mean ratings."""
    return compute_value_histogram(
        build_effect_series(read_rating_values(spark, data_dir))
    )


EFFECT_HISTOGRAMS_SQL = f"""
WITH {sql.RATED_CTE}, {sql.baseline("plain", "rated", "0", "0")},
points AS (
    SELECT 'movie_effect' AS series, b_i AS v FROM plain_movie
    UNION ALL SELECT 'user_effect', b_u FROM plain_user
    UNION ALL SELECT 'user_mean', avg(rating) FROM rated GROUP BY user_id
),
extents AS (
    SELECT series, min(v) AS lo, max(v) AS hi, if(hi - lo < 1e-9, 1, ceil(log2(count(*))) + 1) AS n_bins
    FROM points GROUP BY series
),
bins AS (
    SELECT series, bin, lo + (bin - 1) * (hi - lo) / n_bins AS low, lo + bin * (hi - lo) / n_bins AS high
    FROM extents, range(1, 66) AS numbers(bin) WHERE bin <= n_bins
)
SELECT series, bin::INTEGER AS bin, low, high,
       count(*) FILTER ((bin = 1 OR v > low + 1e-9) AND v <= high + 1e-9) AS n_ids
FROM bins JOIN points USING (series) GROUP BY series, bin, low, high
"""


def joint_regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized movie and user effects jointly rather than sequentially."""
    return fit_joint_effects(spark, data_dir, new_scratch_path(spark, "joint-effects"))


def least_squares_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one effect per movie and per user by ordinary least squares."""
    output_dir = new_scratch_path(spark, "least-squares")
    return fit_joint_effects(
        spark,
        data_dir,
        output_dir,
        movie_penalty=0,
        user_penalty=0,
        tolerance=LEAST_SQUARES_TOLERANCE,
    )
