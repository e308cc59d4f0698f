"""Test restart recovery and idempotency of the jobs that operate on stored tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from halfstar.models.additive import ModelFit, load_model
from halfstar.models.scoring import Scorer
from halfstar.operators.splits import split_holdout
from halfstar.parameters import ModelParameters
from halfstar.plans.holdout import tuned_score
from halfstar.plans.merge import merge_feed, merged_ratings
from halfstar.plans.publish import retrain_and_publish
from halfstar.plans.refresh import MovieEffectState, refresh_effects
from halfstar.plans.study import Study
from halfstar.queries.additive import SCORE_WITH_SAVED_MODEL_SQL
from halfstar.queries.updates import REFRESH_MOVIE_EFFECTS_SQL
from halfstar.sources.feed import filter_valid_events
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    RATING_FEED_SCHEMA,
    read_movies,
    read_ratings,
    read_table,
    drop_null_ratings,
)
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable
from tests.datasets import WEDNESDAY_NOON, awkward, write_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward())


def test_parameter_change_recomputes_affected_and_downstream_stages(
    spark, data_dir, tmp_path
):
    def run_study(parameters):
        study = Study.of_tables(spark, data_dir, str(tmp_path), parameters)
        return study.holdout_score.first().rmse, {
            name for name, reused in study.results.reused.items() if not reused
        }

    rmse, _ = run_study(ModelParameters())
    assert run_study(ModelParameters()) == (rmse, set())
    new_rmse, rebuilt_stages = run_study(ModelParameters(week_neighbours=(3,)))
    assert rebuilt_stages == {
        "model/week",
        "model/genres",
        "model/manifest",
        "predictions",
        "score",
    }
    assert new_rmse != rmse


def test_prediction_requires_only_selected_effects(spark, data_dir):
    ratings = drop_null_ratings(read_ratings(spark, data_dir))
    movies = read_movies(spark, data_dir)
    fit = ModelFit(ratings, movies)
    predictions = Scorer(fit.model, movies).predict(ratings, effects=("b_i", "b_u"))
    expected = fit.baseline.attach(ratings).selectExpr(
        *RATING_KEY_COLUMNS, "mu + b_i + b_u", "true"
    )
    assert_same_rows(
        predictions.select(*RATING_KEY_COLUMNS, "prediction", "complete").collect(),
        expected.collect(),
    )


def test_merge_is_idempotent_and_recovers_from_interruption(spark, data_dir, tmp_path):
    first_run = merge_feed(spark, data_dir, str(tmp_path)).collect()
    assert {row.outcome for row in first_run} == {"inserted", "updated", "kept"}
    max(tmp_path.glob("merged_ratings/*/_SUCCESS")).unlink()
    assert_same_rows(merge_feed(spark, data_dir, str(tmp_path)).collect(), first_run)
    assert_same_rows(
        merge_feed(spark, data_dir, str(tmp_path)).collect(),
        [(*row[:4], "kept") for row in first_run],
    )

    merged = merged_ratings(spark, str(tmp_path))
    assert_same_rows(merged.current().collect(), [row[:4] for row in first_run])
    assert merged.read(merged.live_parts()[:-1]).count() == sum(
        row.outcome != "kept" for row in first_run
    )

    feed = read_table(spark, data_dir, "rating_feed").distinct()
    quarantined = StoredTable(spark, f"{tmp_path}/invalid_events").latest()
    assert quarantined.count() == feed.count() - filter_valid_events(feed).count() > 0


def test_refresh_handles_out_of_order_batches_replay_and_crash(
    spark, data_dir, tmp_path
):
    archive = read_ratings(spark, data_dir)
    events = filter_valid_events(read_table(spark, data_dir, "rating_feed"))
    late, middle, early = (
        events.filter(col("event_id").between(min_id, min_id + 149))
        for min_id in (300, 150, 0)
    )
    state = MovieEffectState(Stages(spark, str(tmp_path)))
    state.start(archive)
    state.apply(late, archive)
    state.apply(early, archive)
    # Simulate a crash after the last batch's changes were logged but before its state was committed.
    max(tmp_path.glob("*/movie_effects/*/_SUCCESS")).unlink()

    restarted = MovieEffectState(Stages(spark, str(tmp_path)))
    restarted.apply(middle, archive)
    actual = restarted.apply(late, archive).select("movie_id", "n", "b_i")
    _, expected = run_sql(
        f"SELECT movie_id, n_after, b_i_after FROM ({REFRESH_MOVIE_EFFECTS_SQL})",
        data_dir,
    )
    assert_same_rows(actual.collect(), expected)


def test_rerun_skips_completed_months_and_detects_archive_penalty_or_feed_changes(
    spark, tmp_path
):
    def run_refresh(penalty):
        return refresh_effects(
            spark, f"{tmp_path}/tables", f"{tmp_path}/out", penalty
        ).collect()

    ratings = [(1, 1, 5.0, None), (1, 2, 1.0, None)]
    feed = [(1, 2, 1, 3.0, WEDNESDAY_NOON, WEDNESDAY_NOON)]
    write_tables(tmp_path / "tables", ratings=ratings, rating_feed=feed)
    assert_same_rows(run_refresh(1), [(1, 1, 1.0, 2, 2 / 3), (2, 1, -1.0, 1, -1.0)])
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(run_refresh(1), [(1, 1, 1.0, 2, 2 / 3), (2, 1, -1.0, 1, -1.0)])
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert_same_rows(run_refresh(3), [(1, 1, 0.5, 2, 0.4), (2, 1, -0.5, 1, -0.5)])

    feed.append((2, 2, 2, 3.0, WEDNESDAY_NOON, WEDNESDAY_NOON))
    write_tables(
        tmp_path / "tables", {"rating_feed": RATING_FEED_SCHEMA}, rating_feed=feed
    )
    assert_same_rows(run_refresh(3), [(1, 1, 0.5, 2, 0.4), (2, 1, -0.5, 2, -0.4)])
    write_tables(
        tmp_path / "tables", ratings=[*ratings, (1, 3, 3.0, None)], rating_feed=feed
    )
    assert_same_rows(
        run_refresh(3),
        [(1, 1, 0.5, 2, 0.4), (2, 1, -0.5, 2, -0.4), (3, 1, 0.0, 1, 0.0)],
    )


def test_penalty_tuning_has_no_holdout_leakage_and_saves_model(
    spark, data_dir, tmp_path, monkeypatch
):
    baseline = tuned_score(Study.of_tables(spark, data_dir, str(tmp_path))).first()
    saved_parameters = load_model(spark, f"{tmp_path}/model").parameters
    assert (saved_parameters.movie_penalty, saved_parameters.user_penalty) == baseline[
        :2
    ]
    for name in ("movie_penalty", "user_penalty"):
        assert (
            StoredTable(spark, f"{tmp_path}/{name}_curve")
            .latest()
            .filter("best")
            .first()
            .penalty
            == baseline[name]
        )

    def split_with_corrupted_holdout(*args):
        return split_holdout(*args).withColumn(
            "rating", expr("if(subset = 'holdout', 0.5D, rating)")
        )

    monkeypatch.setattr(
        "halfstar.plans.study.split_holdout", split_with_corrupted_holdout
    )
    corrupted = tuned_score(Study.of_tables(spark, data_dir)).first()
    assert corrupted[:-1] == baseline[:-1] and corrupted.rmse > baseline.rmse


def test_candidate_is_published_only_if_fully_trained_and_better(
    spark, tmp_path, monkeypatch
):
    def retrain(cutoff):
        comparison = retrain_and_publish(spark, data_dir, f"{tmp_path}/model", cutoff)
        return [row.model for row in comparison.collect() if row.published]

    def get_published_mean():
        return load_model(spark, f"{tmp_path}/model").tables["mu"].first().mu

    feed = [
        (day, day, day, 5.0, WEDNESDAY_NOON, datetime(2022, 7, day))
        for day in (2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path / "tables", ratings=[(1, 1, 1.0, None)], rating_feed=feed
    )
    assert (retrain("2022-07-03"), get_published_mean()) == (["candidate"], 3.0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("halfstar.models.additive.fill_weeks", lambda weeks: 1 / 0)
        retrain("2022-07-04")
    assert get_published_mean() == 3.0
    # The published model is retained at both cutoffs; at the second, there are no events to evaluate on.
    for cutoff in ("2022-07-01", "2022-08-01"):
        assert (retrain(cutoff), get_published_mean()) == (["current"], 3.0)
    assert (retrain("2022-07-04"), get_published_mean()) == (
        ["candidate"],
        pytest.approx(11 / 3),
    )
