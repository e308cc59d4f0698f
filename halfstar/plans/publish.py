"""Periodic retraining job: a retrained model is published only if it predicts the latest ratings better."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_if, expr

from halfstar.concurrency import run_concurrently
from halfstar.functions.measures import rmse
from halfstar.models.additive import (
    AdditiveModel,
    ModelFit,
    has_model,
    load_model,
    publish_version,
)
from halfstar.models.scoring import Scorer
from halfstar.operators.upserts import upsert_ratings
from halfstar.parameters import ModelParameters
from halfstar.plans.study import create_stages_for_tables
from halfstar.sources.feed import filter_valid_events
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    read_movies,
    read_ratings,
    read_table,
    create_local_table,
    table_path,
)
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.sizes import fits_in_broadcast
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = "model string, n_fitted bigint, n_trial bigint, n_complete bigint, rmse double, published boolean"

# RMSEs are compared to this many decimal places. On a tie, the current model is kept.
RMSE_DECIMALS = 9


class EvaluationResult(NamedTuple):
    model: str
    n_fitted: int
    n_trial: int
    n_complete: int
    rmse: float | None


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    cutoff: str,
    parameters: ModelParameters = ModelParameters(),
) -> DataFrame:
    """Retrain with the events received before the cutoff, and publish the better of the old and new models.

    The cutoff is a UTC timestamp such as "2022-12-01 00:00:00". The ``current`` model is fitted on the stored ratings
    and the ``candidate`` on those ratings merged with the pre-cutoff events. Both are evaluated on the remaining
    events whose (user, movie) key is in neither training set, treating missing terms as zero. Each model is saved as
    a separate version, then the comparison is written. The version pointer read by ``load_model`` is updated last, so
    it never refers to a partially written model.

    The comparison flags the better of the two as ``published``. If a model is already being served, it is evaluated
    on the same events and replaced only if it is outperformed. A run with no evaluation events leaves it in place.
    """
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    events = filter_valid_events(read_table(spark, data_dir, "rating_feed"))
    is_before_cutoff = expr(
        f"received_at < TIMESTAMP_NTZ '{datetime.fromisoformat(cutoff)}'"
    )
    base_stages = create_stages_for_tables(spark, data_dir, model_dir).given(
        parameters=parameters
    )
    feed_stages = Stages.for_inputs(
        spark, model_dir, table_path(data_dir, "rating_feed")
    )
    stages_by_model = {
        "current": base_stages,
        "candidate": base_stages.given(feed=feed_stages.fingerprint, cutoff=cutoff),
    }
    versions = {
        name: f"versions/{stages.fingerprint}"
        for name, stages in stages_by_model.items()
    }

    with scratch_scope(spark):
        merged_df = materialize(
            upsert_ratings(ratings, events.filter(is_before_cutoff)).drop("outcome")
        )
        post_cutoff_events = materialize(events.filter(~is_before_cutoff).distinct())
        post_cutoff_keys = post_cutoff_events.select(RATING_KEY_COLUMNS)
        if fits_in_broadcast(post_cutoff_keys):
            post_cutoff_keys = broadcast(post_cutoff_keys)
        seen_keys = merged_df.select(RATING_KEY_COLUMNS).join(
            post_cutoff_keys, RATING_KEY_COLUMNS, "left_semi"
        )
        evaluation_events = materialize(
            post_cutoff_events.join(seen_keys, RATING_KEY_COLUMNS, "left_anti")
        )

        def evaluate(name: str, model: AdditiveModel) -> EvaluationResult:
            scorer = Scorer(model, movies)
            predictions = scorer.predict(evaluation_events, missing_as_zero=True)
            metrics = predictions.agg(
                count("*"), count_if("complete"), rmse(expr("rating - prediction"))
            )
            return EvaluationResult(name, scorer.n_fitted, *metrics.first())

        def fit_and_evaluate(name: str, train_df: DataFrame) -> EvaluationResult:
            return evaluate(
                name,
                ModelFit(
                    train_df,
                    movies,
                    parameters,
                    stages_by_model[name].within(versions[name]),
                ).model,
            )

        *results, serving_result = run_concurrently(
            spark,
            lambda: fit_and_evaluate("current", ratings),
            lambda: fit_and_evaluate("candidate", merged_df),
            lambda: (
                evaluate("serving", load_model(spark, model_dir))
                if has_model(spark, model_dir)
                else None
            ),
        )

    best_result = _select_better_model(*results)
    rows = [
        (*result, result is best_result, versions[result.model]) for result in results
    ]
    comparison = StoredTable(spark, f"{model_dir}/comparison").write(
        create_local_table(spark, rows, f"{COMPARISON_SCHEMA}, version string")
    )
    if (
        serving_result
        and serving_result.n_fitted
        and _select_better_model(serving_result, best_result) is serving_result
    ):
        log.info(
            "the model in service stays, with an RMSE of %s against %s",
            serving_result.rmse,
            best_result.rmse,
        )
    else:
        publish_version(spark, model_dir, versions[best_result.model])
    return comparison.drop("version")


def _select_better_model(
    current: EvaluationResult, candidate: EvaluationResult
) -> EvaluationResult:
    if current.rmse is None or candidate.rmse is None:
        return current
    return (
        candidate
        if round(candidate.rmse, RMSE_DECIMALS) < round(current.rmse, RMSE_DECIMALS)
        else current
    )
