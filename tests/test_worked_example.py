"""Test the models on a synthetic training set of two users and three movies, small enough to verify by hand."""

import math
from datetime import datetime

import pytest

from halfstar.models.additive import ModelFit
from halfstar.models.genres import evaluate_genre_effects_on_mean
from halfstar.models.penalties import movie_penalty_curve
from halfstar.models.recommend import evaluate_recommendations
from halfstar.models.scoring import Scorer
from halfstar.models.sides import movie_sides
from halfstar.parameters import ModelParameters
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, create_local_table
from tests.support import assert_same_rows

FIRST, SECOND, THIRD, FOURTH = (datetime(2020, 1, day) for day in (5, 12, 19, 26))

# The global mean rating is 3, and the movies receive 2, 1 and 0.5 ratings per year, respectively.
MOVIE_ROWS = [(1, "One", 2022, "A|B"), (2, "Two", 2021, "A|B"), (3, "Three", 2019, "B")]
TRAIN_ROWS = [
    *[(1, 1, 5.0, FIRST), (1, 2, 4.0, FOURTH), (1, 3, 2.0, SECOND)],
    *[(2, 1, 5.0, SECOND), (2, 2, 1.0, FIRST), (2, 3, 1.0, FOURTH)],
]
TEST_ROWS = [(3, 1, 4.0, None), (3, 2, 3.0, None), (3, 3, 2.5, None), (4, 1, 5.0, None)]


@pytest.fixture(scope="module")
def movies(spark):
    return create_local_table(spark, MOVIE_ROWS, MOVIES_SCHEMA)


@pytest.fixture(scope="module")
def sides(spark):
    rows = [(*row, row in TEST_ROWS) for row in TRAIN_ROWS + TEST_ROWS]
    return movie_sides(
        create_local_table(spark, rows, f"{RATINGS_SCHEMA}, is_test boolean")
    )


def score(*errors):
    return len(errors), math.sqrt(sum(error**2 for error in errors) / len(errors))


def test_fits_all_six_terms_and_predicts_for_week_without_ratings(spark, movies):
    parameters = ModelParameters(
        2, 1, rate_neighbours=(2,), week_neighbours=(2,), min_genre_support=3
    )
    model = ModelFit(
        create_local_table(spark, TRAIN_ROWS, RATINGS_SCHEMA), movies, parameters
    ).model
    # Mean residuals before smoothing are 1, -0.25 and -0.75 by movie, and -0.3125, 0.4375 and 0.5 by week.
    expected_effects = [
        ("mu", "", 6, 3.0),
        *[("movie", "1", 2, 1.0), ("movie", "2", 2, -0.25), ("movie", "3", 2, -0.75)],
        *[("user", "1", 3, 0.5), ("user", "2", 3, -0.5)],
        *[("rate", "1", 2, 0.375), ("rate", "2", 2, -0.5), ("rate", "3", 2, -0.5)],
        *[
            ("week", "2020-01-05", 2, 0.0625),
            ("week", "2020-01-12", 2, 0.0625),
            ("week", "2020-01-26", 2, 0.46875),
        ],
        ("genres", "A|B", 4, 0.2734375),
    ]
    assert_same_rows(model.effects().collect(), expected_effects)
    predictions = Scorer(model, movies).predict(
        create_local_table(
            spark, [(1, 1, None, THIRD), (1, 3, None, THIRD)], RATINGS_SCHEMA
        )
    )
    assert_same_rows(
        predictions.select("movie_id", "prediction").collect(),
        [(1, 5.6171875), (3, None)],
    )


def test_movie_penalty_curve(sides):
    expected = [
        (0, 0.0, *score(-1, 0.5, 1, 0), False),
        (1, 2.0, *score(0, 0.25, 0.25, 1), True),
        (2, 6.0, *score(0.5, 0.125, -0.125, 1.5), False),
    ]
    assert_same_rows(movie_penalty_curve(sides, [0, 2, 6]).collect(), expected)


def test_single_genre_scores_at_rating_and_movie_grain(sides, movies):
    # Genres A and B have effects of 0.75 and 0 with the duplicated method, and 0.375 and -0.25 with the shared method.
    expected = [
        ("duplicated_mean", "rating", *score(0.625, -0.375, -0.5, 1.625)),
        ("duplicated_mean", "movie", *score(0.625, -0.375, -0.5)),
        ("shared_mean", "rating", *score(0.9375, -0.0625, -0.25, 1.9375)),
        ("shared_mean", "movie", *score(0.9375, -0.0625, -0.25)),
        ("shared_sum", "rating", *score(0.875, -0.125, -0.25, 1.875)),
        ("shared_sum", "movie", *score(0.75, -0.125, -0.25)),
    ]
    assert_same_rows(evaluate_genre_effects_on_mean(sides, movies).collect(), expected)


def test_recommendation_ranking_metrics(spark, movies):
    # User 5 already rated movie 2; their relevant holdout movies are 3 and 9, which is not in the movies table.
    # The model recommends [1, 3]; the popularity baseline recommends [3, 1].
    development = create_local_table(
        spark, [*TRAIN_ROWS, (5, 2, 3.0, None), (6, 3, 3.0, None)], RATINGS_SCHEMA
    )
    holdout = create_local_table(
        spark, [(5, 3, 4.0, None), (5, 9, 5.0, None), (6, 1, 3.5, None)], RATINGS_SCHEMA
    )
    rank2_gain = 1 / math.log2(3)
    expected = [
        ("model", 1, 1, 2, 0.1, 0.5, rank2_gain / (1 + rank2_gain)),
        ("popular", 1, 1, 2, 0.1, 0.5, 1 / (1 + rank2_gain)),
    ]
    assert_same_rows(
        evaluate_recommendations(development, holdout, movies).collect(), expected
    )
