"""Production job: split off a holdout set, fit the six-term model on the rest, and evaluate it on the holdout."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.concurrency import run_concurrently
from halfstar.functions.measures import sum_or_zero
from halfstar.models.additive import ModelFit
from halfstar.models.evaluation import coverage
from halfstar.models.penalties import get_best_penalty
from halfstar.models.scoring import Scorer
from halfstar.parameters import NEIGHBOUR_CHOICES, ModelParameters, SplitParameters
from halfstar.plans.ingest import ingest
from halfstar.plans.study import PenaltyStudy, Study
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages

NEIGHBOUR_TUNING_PARAMETERS = ModelParameters(
    rate_neighbours=NEIGHBOUR_CHOICES, week_neighbours=NEIGHBOUR_CHOICES
)


def score_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    parameters: ModelParameters = ModelParameters(),
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Split the stored ratings and write the split, the model, the holdout predictions and the score."""
    with scratch_scope(spark):
        return Study.of_tables(
            spark, data_dir, output_dir, parameters, splits
        ).holdout_score


def tune_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    parameters: ModelParameters = ModelParameters(),
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Tune both penalties on the train/test split, refit on the full development set, and score the holdout.

    Writes both penalty curves, the model, the holdout predictions and the ``tuned_score`` table. The penalties in
    ``parameters`` are only a fallback for when a search has no ratings to score.
    """
    with scratch_scope(spark):
        return tuned_score(
            PenaltyStudy.of_tables(spark, data_dir, output_dir, parameters, splits)
        )


def tuned_score(study: Study) -> DataFrame:
    tuned_parameters = replace(
        study.parameters,
        movie_penalty=get_best_penalty(
            study.movie_penalty_curve, float(study.parameters.movie_penalty)
        ),
        user_penalty=get_best_penalty(
            study.user_penalty_curve, float(study.parameters.user_penalty)
        ),
    )
    score = study.with_parameters(tuned_parameters).holdout_score

    def build_summary() -> DataFrame:
        n_train, n_test = study.movie_sides.totals.agg(
            sum_or_zero("n"), sum_or_zero("n_test")
        ).first()
        penalty_exprs = (
            f"{tuned_parameters.movie_penalty}D AS movie_penalty",
            f"{tuned_parameters.user_penalty}D AS user_penalty",
        )
        return score.selectExpr(
            *penalty_exprs, f"{n_train}L AS n_train", f"{n_test}L AS n_test", "*"
        )

    return study.results.table("tuned_score", build_summary)


def score_files(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    parameters: ModelParameters = NEIGHBOUR_TUNING_PARAMETERS,
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Run the full pipeline from raw files to the holdout score, including tuning of the neighbour counts."""
    stages = Stages.for_inputs(spark, output_dir, ratings_dir, movies_dir)
    with scratch_scope(spark):
        delivery = ingest(stages, ratings_dir, movies_dir)
        study = Study(delivery.ratings, delivery.movies, stages, parameters, splits)
        score = study.holdout_score
        best_parameters = study.final_model.parameters
    summary = score.select(
        delivery.reconciliation.select("n_lines").scalar().alias("n_lines"),
        delivery.reconciliation.select("n_ratings").scalar().alias("n_ratings"),
        *score.drop("rmse").columns,
        lit(best_parameters.rate_neighbours[0]).alias("k_rate"),
        lit(best_parameters.week_neighbours[0]).alias("k_week"),
        "rmse",
    )
    return study.results.table("summary", lambda: summary)


def compare_refit_coverage(study: Study, tuned: bool = False) -> DataFrame:
    """Compare the holdout coverage of a model fitted on train only with that of the final model.

    Penalties do not affect coverage, so a study that already fits a tuned model can set ``tuned`` to reuse it.
    """

    def build_train_scorer() -> Scorer:
        fit = (
            study.tuned_fit
            if tuned
            else ModelFit(study.train, study.movies, study.parameters)
        )
        return Scorer(fit.model, study.movies)

    holdout, *scorers = run_concurrently(
        study.spark,
        lambda: study.holdout,
        build_train_scorer,
        lambda: study.final_scorer,
    )
    train_coverage, development_coverage = (
        coverage(scorer.attach(holdout)).select(
            lit(dataset_name).alias("fitted_on"), "*"
        )
        for dataset_name, scorer in zip(("train", "development"), scorers)
    )
    return train_coverage.unionByName(development_coverage)
