"""Model selection: add one term at a time and measure its effect on the RMSE."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.models.baselines import ModelScore, baseline_scores
from halfstar.models.evaluation import compute_cumulative_scores
from halfstar.parameters import ModelParameters, SplitParameters
from halfstar.plans.study import Study
from halfstar.sources.tables import create_local_table
from halfstar.storage.scratch import scratch_scope

# Terms added to the best baseline, in order.
LATER_TERMS = ("b_r", "b_d", "b_g")


def select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    parameters: ModelParameters = ModelParameters(),
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Tune both penalties on the stored ratings, then write their curves and the leaderboard of all ten models."""
    with scratch_scope(spark):
        study = Study.of_tables(spark, data_dir, output_dir, parameters, splits)
        return study.results.table("leaderboard", lambda: leaderboard(study))


def leaderboard(study: Study) -> DataFrame:
    """Return the test scores of nine models fitted on train, followed by the final model's holdout score.

    ``penalty`` is set only for the two steps that tune one. The final model uses the study's own parameters.
    """

    def score_baselines() -> list[ModelScore]:
        return baseline_scores(
            study.train_and_test,
            study.movie_sides,
            study.movie_penalty,
            study.user_penalty,
        )

    def score_extended_models() -> dict:
        return {
            row.last_term: row
            for row in compute_cumulative_scores(
                study.tuned_scorer.attach(study.test)
            ).collect()
        }

    scores, scores_by_term, _ = run_concurrently(
        study.spark, score_baselines, score_extended_models, lambda: study.final_scorer
    )
    for term in LATER_TERMS:
        row = scores_by_term[term]
        scores.append(
            ModelScore(
                f"{scores[-1].method}+{term}", row.n_total, row.n_scored, row.rmse
            )
        )
    final_score = study.holdout_score.first()
    scores.append(
        ModelScore(
            "final model on the holdout",
            final_score.n_holdout,
            final_score.n_scored,
            final_score.rmse,
        )
    )

    penalty_by_method = {
        "mu+b_i_reg": study.movie_penalty,
        "mu+b_i_reg+b_u_reg": study.user_penalty,
    }
    return create_local_table(
        study.spark,
        [
            (step, method, penalty_by_method.get(method), *metrics)
            for step, (method, *metrics) in enumerate(scores, 1)
        ],
        "step int, method string, penalty double, n_total bigint, n_scored bigint, rmse double",
    )
