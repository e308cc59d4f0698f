import math
import random
import statistics

import numpy as np
import pytest
from halfstar.models.effects import compare_movie_effects, compare_user_effects
from halfstar.models.joint import fit_jointly
from halfstar.models.uncertainty import bootstrap_rmse_interval
from halfstar.parameters import ModelParameters
from halfstar.queries import sql
from halfstar.queries.baselines import rmse_confidence_interval
from halfstar.queries.effects import joint_regularized_effects, least_squares_effects
from halfstar.queries.smoothers import tune_rate_neighbours, tune_week_neighbours
from halfstar.sources.tables import create_local_table
from halfstar.storage.stored import StoredTable
from tests.datasets import awkward, write_tables
from tests.support import assert_same_rows, run_sql

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
SAMPLE_RATINGS = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 4.0),
    (2, 3, 2.0),
    (3, 1, 4.5),
    (3, 2, 2.5),
    (4, 4, None),
]

TEST_BASELINES_SQL = f"""
WITH {sql.TRAIN_TEST_CTES}, {sql.baseline("fit", "train")}
SELECT user_id, movie_id, rating, mu + b_i + b_u FROM {sql.join_baseline("test", "fit")}
"""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward())


def stored(spark, directory, name):
    return StoredTable(spark, f"{directory}/{name}").latest()


def root_mean_square(values):
    return math.sqrt(statistics.fmean(value**2 for value in values))


def test_effects_match_hand_calculated_values(spark):
    ratings = create_local_table(spark, SAMPLE_RATINGS, RATINGS_SCHEMA)
    expected_movie_effects = [
        (1, 3.5, 3, 1.0, 0.75),
        (2, 3.5, 2, -0.75, -0.5),
        (3, 3.5, 1, -1.5, -0.75),
    ]
    assert_same_rows(
        compare_movie_effects(ratings, penalty=1).collect(), expected_movie_effects
    )
    user_effects = compare_user_effects(ratings).select("user_id", "b_u")
    assert_same_rows(user_effects.collect(), [(1, 0.375), (2, -0.25), (3, -0.125)])


@pytest.mark.parametrize(
    "settings",
    [{"movie_penalty": -1}, {"rate_neighbours": ()}, {"week_neighbours": (0, 5)}],
)
def test_invalid_model_parameters_are_rejected(settings):
    with pytest.raises(ValueError):
        ModelParameters(**settings)


@pytest.mark.parametrize(
    "query, penalties, allowed",
    [
        (joint_regularized_effects, (2.3, 4.8), 1e-4),
        (least_squares_effects, (0, 0), 1e-3),
    ],
    ids=["ridge", "least squares"],
)
def test_joint_effects_satisfy_normal_equations(
    spark, data_dir, query, penalties, allowed
):
    fitted_effects = {
        (row.kind, row.id): row for row in query(spark, data_dir).collect()
    }
    residuals = {}
    for user, movie, rating, _ in awkward()["ratings"]:
        if rating is not None:
            effect_rows = [fitted_effects["movie", movie], fitted_effects["user", user]]
            for row in effect_rows:
                residuals.setdefault((row.kind, row.id), []).append(
                    rating - row.mu - effect_rows[0].effect - effect_rows[1].effect
                )
    assert residuals.keys() == fitted_effects.keys()
    for key, row in fitted_effects.items():
        penalty = penalties[row.kind == "user"]
        assert row.n == len(residuals[key])
        assert (
            abs(sum(residuals[key]) - penalty * row.effect) / (row.n + penalty)
            < allowed
        )


def test_least_squares_solves_chain_graph_and_reports_convergence_correctly(spark):
    # Each user links two movies in a chain, plus one disconnected pair: the slowest case for alternating updates.
    chain = [
        (user, user + step, 1.0 + 3 * step) for user in range(5) for step in (0, 1)
    ] + [(50, 50, 0.5)]
    ratings = create_local_table(spark, chain, RATINGS_SCHEMA)
    assert not fit_jointly(ratings, 0, 0, tolerance=1e-9, max_iterations=1).converged
    fit = fit_jointly(ratings, 0, 0, tolerance=1e-9)
    assert fit.converged and fit.iterations <= 5
    assert fit.baseline.residuals(ratings).filter("abs(residual) > 1e-7").isEmpty()


def test_rmse_interval_is_close_to_normal_approximation(spark, sample_dir):
    squared_errors = [
        (rating - baseline) ** 2
        for *_, rating, baseline in run_sql(TEST_BASELINES_SQL, sample_dir)[1]
    ]
    rmse = math.sqrt(statistics.fmean(squared_errors))
    std_error = statistics.stdev(squared_errors) / (
        2 * rmse * math.sqrt(len(squared_errors))
    )
    interval = rmse_confidence_interval(spark, sample_dir).first()
    assert (interval.n_scored, interval.rmse) == (
        len(squared_errors),
        pytest.approx(rmse),
    )
    assert (interval.low, interval.high) == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error
    )


@pytest.mark.parametrize(
    "n, residual, rmse", [(0, 1.0, None), (99, 1.0, 1.0), (500, 0.0, 0.0)]
)
def test_rmse_interval_is_null_for_small_samples_or_all_zero_residuals(
    spark, n, residual, rmse
):
    residuals = spark.range(n).selectExpr(
        "id AS user_id", "id AS movie_id", f"{residual}D AS residual"
    )
    assert tuple(bootstrap_rmse_interval(residuals).first()) == (n, rmse, None, None)


@pytest.mark.parametrize("query", [tune_rate_neighbours, tune_week_neighbours])
def test_neighbour_tuning_selects_lowest_oob_rmse(spark, data_dir, query):
    trials = query(spark, data_dir).orderBy("oob_rmse", "k").collect()
    assert {trial.k for trial in trials} == {5, 7, 9}
    assert [trial.chosen for trial in trials] == [True, False, False]
