"""Queries that fit, select, score and evaluate the six-term model. Job outputs are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.evaluation import (
    compute_error_slices,
    sweep_genre_support,
    compute_term_gains,
)
from halfstar.models.scoring import EFFECT_COLUMNS
from halfstar.parameters import ModelParameters
from halfstar.plans.drill import restart_drill
from halfstar.plans.holdout import compare_refit_coverage, score_tables, tune_and_score
from halfstar.plans.leaderboard import select_model
from halfstar.plans.models import fit_and_save, score_requests
from halfstar.plans.publish import retrain_and_publish
from halfstar.plans.study import Study, WeeklyStudy
from halfstar.queries import sql
from halfstar.queries.baselines import BASELINE_SCORES_CTES
from halfstar.sources.tables import RATING_KEY_COLUMNS
from halfstar.storage.scratch import new_scratch_path

RETRAINING_CUTOFF = "2022-12-01 00:00:00"

FINAL_MODEL_CTES = f"""{sql.HOLDOUT_CTES}, {sql.additive_model("final", "development")},
{sql.model_terms("predicted", "final", "holdout")}"""


def fit_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six-term model on all ratings and return its effects."""
    return fit_and_save(spark, data_dir, new_scratch_path(spark, "model"))


FINAL_EFFECTS_SELECT = """
SELECT 'mu' AS term, '' AS term_key, sum(n_movie)::BIGINT AS n, mu AS effect FROM final_movie GROUP BY mu
UNION ALL SELECT 'movie', movie_id::VARCHAR, n_movie, b_i FROM final_movie
UNION ALL SELECT 'user', user_id::VARCHAR, n_user, b_u FROM final_user
UNION ALL SELECT 'rate', movie_id::VARCHAR, n_rate, b_r FROM final_rate
UNION ALL SELECT 'week', week::VARCHAR, n_week, b_d FROM final_week
UNION ALL SELECT 'genres', genres, n_genres, b_g FROM final_genres"""

FIT_ADDITIVE_MODEL_SQL = f"WITH {sql.RATED_CTE}, {sql.additive_model('final', 'rated')} {FINAL_EFFECTS_SELECT}"


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then score every request with the saved copy."""
    output_dir = new_scratch_path(spark, "scoring")
    fit_and_save(spark, data_dir, f"{output_dir}/model")
    return score_requests(spark, data_dir, f"{output_dir}/model", output_dir)


SCORE_WITH_SAVED_MODEL_SQL = f"""
WITH {sql.RATED_CTE}, {sql.additive_model("fit", "rated")}, {sql.model_terms("terms", "fit", "score_requests", "score_at")}
SELECT request_id, b_i, b_u, b_r, b_d, b_g, {sql.ZERO_FILLED_PREDICTION} AS prediction,
       terms.prediction IS NOT NULL AS complete
FROM terms
"""


def final_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary evaluation metric: the six-term model's RMSE on the holdout set."""
    return score_tables(spark, data_dir, new_scratch_path(spark, "holdout-score"))


FINAL_HOLDOUT_SCORE_SQL = f"""
WITH {FINAL_MODEL_CTES}
SELECT (SELECT count(*) FROM development) AS n_development, count(*) AS n_holdout, count(prediction) AS n_scored,
       (SELECT mu FROM final_mu) AS mu, {sql.rmse("rating - prediction")} AS rmse
FROM predicted
"""


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout rating with its six model terms and their sum, the prediction."""
    predictions = Study.of_tables(spark, data_dir).holdout_predictions
    return predictions.select(
        *RATING_KEY_COLUMNS, "rating", "mu", *EFFECT_COLUMNS, "prediction"
    )


HOLDOUT_PREDICTIONS_SQL = f"""
WITH {FINAL_MODEL_CTES} SELECT user_id, movie_id, rating, mu, b_i, b_u, b_r, b_d, b_g, prediction FROM predicted
"""


def holdout_term_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each term's impact on RMSE. Unlike the leaderboard steps, all terms are scored on the same holdout rows."""
    return compute_term_gains(Study.of_tables(spark, data_dir).holdout_predictions)


HOLDOUT_TERM_GAINS_SQL = f"""
WITH {FINAL_MODEL_CTES},
terms(nth, term) AS (VALUES (1, 'b_i'), (2, 'b_u'), (3, 'b_r'), (4, 'b_d'), (5, 'b_g')),
scored AS (SELECT rating, prediction, [mu, b_i, b_u, b_r, b_d, b_g] AS parts FROM predicted)
SELECT term, count(rating) AS n_scored, {sql.rmse("rating - list_sum(parts[:nth])")} AS rmse_before,
       {sql.rmse("rating - list_sum(parts[:nth + 1])")} AS rmse_after,
       {sql.rmse("rating - prediction + parts[nth + 1]")} AS rmse_without
FROM terms LEFT JOIN scored ON prediction IS NOT NULL GROUP BY term
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of ten models, from the global mean baseline to the final model evaluated on the holdout set."""
    return select_model(spark, data_dir, new_scratch_path(spark, "leaderboard"))


TUNED_PENALTIES = ("(FROM best_movie)", "(FROM best_user)")
CHOSEN_PENALTIES = (
    "(SELECT movie_penalty FROM chosen)",
    "(SELECT user_penalty FROM chosen)",
)
EXTENDED_METHODS = [
    f"mu+b_i_reg+b_u_reg+{terms}" for terms in ("b_r", "b_r+b_d", "b_r+b_d+b_g")
]

MODEL_LEADERBOARD_SQL = f"""
WITH {FINAL_MODEL_CTES}, {sql.train_test_split("development")}, {sql.PENALTY_CURVES_CTES},
{sql.baseline("plain", "train", "0", "0")}, {sql.additive_model("shrunk", "train", penalties=TUNED_PENALTIES)},
{sql.model_terms("terms", "shrunk", "test")}, {BASELINE_SCORES_CTES},
extended_terms AS (SELECT * RENAME (b_i AS b_i_reg, b_u AS b_u_reg) FROM terms),
board AS (
    FROM baseline_scores
    UNION ALL {sql.scores(EXTENDED_METHODS, "extended_terms", first_step=7)}
    UNION ALL SELECT 10, 'final model on the holdout', count(*), count(prediction), {sql.rmse("rating - prediction")}
    FROM predicted
)
SELECT step, method, CASE step WHEN 4 THEN movie_penalty WHEN 6 THEN user_penalty END AS penalty,
       n_total, n_scored, rmse
FROM board, best_movie, best_user
"""


def tuned_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the six-term model with penalties tuned on the train/test split."""
    return tune_and_score(spark, data_dir, new_scratch_path(spark, "tuned-score"))


TUNED_HOLDOUT_SCORE_SQL = f"""
WITH {sql.HOLDOUT_CTES}, {sql.train_test_split("development")}, {sql.PENALTY_CURVES_CTES},
chosen AS MATERIALIZED (
    SELECT if((SELECT max(n_scored) FROM movie_curve) > 0, movie_penalty, 2.3) AS movie_penalty,
           if((SELECT max(n_scored) FROM user_curve) > 0, user_penalty, 4.8) AS user_penalty
    FROM best_movie, best_user
),
{sql.additive_model("fit", "development", penalties=CHOSEN_PENALTIES)},
{sql.model_terms("predicted", "fit", "holdout")},
score AS (
    SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
           (SELECT count(*) FROM development) AS n_development, count(*) AS n_holdout, count(prediction) AS n_scored,
           (SELECT mu FROM fit_mu) AS mu, {sql.rmse("rating - prediction")} AS rmse
    FROM predicted
)
FROM chosen, score
"""


def retrain_and_publish_model(
    spark: SparkSession, data_dir: str, cutoff: str = RETRAINING_CUTOFF
) -> DataFrame:
    """Retrain with feed events before the cutoff, publish if RMSE on later events improves, and return the comparison."""
    return retrain_and_publish(
        spark, data_dir, new_scratch_path(spark, "served-model"), cutoff
    )


RETRAIN_AND_PUBLISH_MODEL_SQL = f"""
WITH {sql.RATED_CTE}, {sql.VALID_EVENTS_CTE},
early AS (FROM events WHERE received_at < '{RETRAINING_CUTOFF}'), {sql.merged_ratings("early")},
refitted AS (FROM merged WHERE rating IS NOT NULL),
trial AS (FROM events ANTI JOIN merged USING (user_id, movie_id) WHERE received_at >= '{RETRAINING_CUTOFF}'),
{sql.additive_model("old", "rated")}, {sql.model_terms("old_terms", "old", "trial")},
{sql.additive_model("new", "refitted")}, {sql.model_terms("new_terms", "new", "trial")},
models(model, n_fitted) AS (SELECT 'current', count(*) FROM rated UNION ALL SELECT 'candidate', count(*) FROM refitted),
terms AS (SELECT 'current' AS model, * FROM old_terms UNION ALL SELECT 'candidate', * FROM new_terms),
trials AS (
    SELECT model, n_fitted, count(event_id) AS n_trial, count(prediction) AS n_complete,
           {sql.rmse(f"rating - ({sql.ZERO_FILLED_PREDICTION})")} AS rmse
    FROM models LEFT JOIN terms USING (model) GROUP BY model, n_fitted
)
SELECT trials.*, (trials.model = 'candidate') = coalesce(round(new.rmse, 9) < round(old.rmse, 9), false) AS published
FROM trials, trials AS old, trials AS new WHERE old.model = 'current' AND new.model = 'candidate'
"""


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the holdout coverage gained by refitting the final model on the full development set."""
    return compare_refit_coverage(WeeklyStudy.of_tables(spark, data_dir))


HOLDOUT_COVERAGE_SQL = f"""
WITH {FINAL_MODEL_CTES}, {sql.train_test_split("development")}, {sql.additive_model("early", "train")},
{sql.model_terms("attempted", "early", "holdout")},
gaps AS (
    SELECT fitted_on,
           list_position([b_i IS NULL, b_u IS NULL, b_r IS NULL, b_d IS NULL, b_g IS NULL, true], true) AS gap
    FROM (SELECT 'train' AS fitted_on, * FROM attempted UNION ALL SELECT 'development', * FROM predicted)
),
fits(fitted_on) AS (VALUES ('train'), ('development'))
SELECT fitted_on, count(gap) AS n_holdout, count(*) FILTER (gap = 1) AS no_movie, count(*) FILTER (gap = 2) AS no_user,
       count(*) FILTER (gap = 3) AS no_rate, count(*) FILTER (gap = 4) AS no_week,
       count(*) FILTER (gap = 5) AS no_genres, count(*) FILTER (gap = 6) AS n_scored,
       n_scored / nullif(n_holdout, 0) AS coverage,
       floor(100 * n_scored / nullif(n_holdout, 0) + 0.5)::INTEGER || '%' AS coverage_label
FROM fits LEFT JOIN gaps USING (fitted_on) GROUP BY fitted_on
"""


def holdout_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's bias and RMSE by genre combination, year, movie support and user support."""
    return compute_error_slices(Study.of_tables(spark, data_dir).holdout_predictions)


HOLDOUT_ERROR_SLICES_SQL = f"""
WITH {FINAL_MODEL_CTES}
SELECT dimension, bucket, count(*) AS n, avg(error) AS mean_error, {sql.rmse("error")} AS rmse
FROM (
    SELECT rating - prediction AS error, unnest(['genres', 'year', 'movie_support', 'user_support']) AS dimension,
           unnest([genres, year(rated_at)::VARCHAR, pow(10, floor(log10(n_movie + 0.5)))::BIGINT::VARCHAR,
                   pow(10, floor(log10(n_user + 0.5)))::BIGINT::VARCHAR]) AS bucket
    FROM predicted WHERE prediction IS NOT NULL
)
GROUP BY dimension, bucket
"""


def genre_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy/coverage trade-off of raising the minimum rating count per genre combination."""
    study = Study.of_tables(
        spark, data_dir, parameters=ModelParameters(min_genre_support=1)
    )
    return sweep_genre_support(
        study.holdout_predictions, study.final_model.tables["genres"]
    )


GENRE_SUPPORT_SWEEP_SQL = f"""
WITH {sql.HOLDOUT_CTES}, {sql.additive_model("fit", "development", min_support=1)},
{sql.model_terms("terms", "fit", "holdout")},
levels(min_support) AS (VALUES (1), (10), (100), (1000), (10000)),
errors AS (
    SELECT min_support, rating - (mu + b_i + b_u + b_r + b_d) AS error, if(n_genres >= min_support, b_g, NULL) AS effect
    FROM levels LEFT JOIN terms ON true
)
SELECT min_support, (SELECT count(*) FROM fit_genres WHERE n_genres >= min_support) AS n_combinations,
       count(error - effect) AS n_scored, {sql.rmse("error - effect")} AS rmse_scored,
       count(error) AS n_eligible, {sql.rmse("error - coalesce(effect, 0)")} AS rmse_eligible
FROM errors GROUP BY min_support
"""


def resume_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build interrupted at the rate term, and return each stage's reuse flag and summary metrics."""
    return restart_drill(spark, data_dir, new_scratch_path(spark, "restart-drill"))


RESUME_MODEL_BUILD_SQL = f"""
WITH {FINAL_MODEL_CTES},
stages(term, reused) AS (
    VALUES ('mu', true), ('movie', true), ('user', true), ('rate', false), ('week', false), ('genres', false)
)
SELECT term AS stage, reused, count(effect) AS n_rows, {sql.rmse("effect")} AS figure
FROM stages LEFT JOIN ({FINAL_EFFECTS_SELECT}) USING (term) GROUP BY term, reused
UNION ALL SELECT 'split', true, count(*), NULL FROM holdout
UNION ALL SELECT 'score', false, count(prediction), {sql.rmse("rating - prediction")} FROM predicted
"""
