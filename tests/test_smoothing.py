import math
import random
from fractions import Fraction

import pytest

from halfstar.operators.sampling import bootstrap_resample
from halfstar.smoothing.axis import build_axis
from halfstar.smoothing.curves import apply_smoothers, fit_trend_curve
from halfstar.smoothing.linear import fit_line
from halfstar.smoothing.loess import fit_loess
from halfstar.smoothing.neighbours import (
    get_best_neighbour_count,
    compute_knn_means,
    tune_neighbours,
)
from halfstar.sources.tables import create_local_table
from tests.support import assert_same_rows


def make_random_points(xs):
    rng = random.Random(len(xs))
    return [(float(x), rng.gauss(0, 1)) for x in xs]


def make_heavy_tailed_values(n):
    rng = random.Random(n)
    return [int(rng.paretovariate(0.7)) / rng.randint(1, 30) for _ in range(n)]


SECONDS_PER_WEEK = 604_800
POINT_SETS = {
    "one point": make_random_points([3]),
    "one distinct x": make_random_points([2] * 7),
    "five points": make_random_points([1, 2, 4, 8, 9]),
    "evenly spaced weeks": make_random_points(
        [1.3e9 + SECONDS_PER_WEEK * week for week in range(61) if week % 9]
    ),
    "two far clusters": make_random_points(
        [0, 1, 2, 3, 4, 5, 6, 7, 900, 901, 902, 903, 904, 905, 906, 907]
    ),
    "a third share one x": make_random_points([5] * 40 + [x / 7 for x in range(80)]),
    "most share one x": make_random_points([5] * 90 + list(range(20))),
    "heavy tail": make_random_points(make_heavy_tailed_values(400)),
    "one far outlier": make_random_points([*make_heavy_tailed_values(100), 1e7]),
}


def places(points):
    xs = sorted({x for x, _ in points})
    width = (xs[-1] - xs[0]) or 1.0
    return sorted({*xs, *(xs[0] + width * step / 23 for step in range(-3, 27))})


def build_axis_from_points(spark, points, query_xs):
    return build_axis(
        create_local_table(
            spark, points + [(x, None) for x in query_xs], "x double, y double"
        )
    )


def get_nearest_values(points, x0, k):
    max_distance = sorted(abs(x - x0) for x, _ in points)[:k][-1]
    return [y for x, y in points if abs(x - x0) <= max_distance]


def mean(values):
    return sum(values) / len(values)


def reference_local_fit(points, x0, span):
    """Compute the LOESS fit at x0 directly from its definition, using exact arithmetic."""
    bandwidth = sorted(abs(x - x0) for x, _ in points)[
        max(1, math.floor(span * len(points))) - 1
    ]
    neighbours = [
        (Fraction(x) - Fraction(x0), Fraction(y))
        for x, y in points
        if abs(x - x0) < bandwidth
    ]
    if len({u for u, _ in neighbours}) < 2:
        return mean(get_nearest_values(points, x0, 1))
    weighted = [
        ((1 - (abs(u) / Fraction(bandwidth)) ** 3) ** 3, u, y) for u, y in neighbours
    ]
    s0, s1, s2 = (sum(w * u**power for w, u, _ in weighted) for power in range(3))
    t0, t1 = (sum(w * u**power * y for w, u, y in weighted) for power in range(2))
    return float((s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1))


@pytest.mark.parametrize("name", POINT_SETS)
def test_knn_means_match_brute_force(spark, as_if_large, name):
    points = POINT_SETS[name]
    query_xs = places(POINT_SETS[name])
    expected = [
        (x, len(nearest), mean(nearest))
        for x in query_xs
        for nearest in [get_nearest_values(points, x, 9)]
    ]
    assert_same_rows(
        compute_knn_means(build_axis_from_points(spark, points, query_xs), 9).collect(),
        expected,
    )


def test_knn_includes_all_ties_at_kth_distance(spark):
    axis = build_axis_from_points(
        spark, [(1.0, 10.0), (2.0, 20.0), (3.0, 60.0), (9.0, 0.0)], [2.0]
    )
    assert_same_rows(
        compute_knn_means(axis, 2).filter("x = 2").collect(), [(2.0, 3, 30.0)]
    )


@pytest.mark.parametrize("span", [Fraction(1, 2), Fraction(3, 4)], ids=str)
@pytest.mark.parametrize("name", POINT_SETS)
def test_loess_matches_brute_force(spark, name, span):
    points = POINT_SETS[name]
    query_xs = places(POINT_SETS[name])
    expected = [(x, reference_local_fit(points, x, span)) for x in query_xs]
    assert_same_rows(
        fit_loess(build_axis_from_points(spark, points, query_xs), span).collect(),
        expected,
    )


@pytest.mark.parametrize("span", [Fraction(1, 10), Fraction(1)], ids=str)
def test_loess_matches_brute_force_across_partitions(spark, as_if_large, span):
    points = POINT_SETS["a third share one x"]
    expected = [(x, reference_local_fit(points, x, span)) for x in places(points)]
    assert_same_rows(
        fit_loess(
            build_axis_from_points(spark, points, places(points)), span
        ).collect(),
        expected,
    )


def test_trend_curve_reproduces_linear_data(spark):
    points = create_local_table(
        spark, [(float(x), 2.0 * x + 1) for x in range(1, 11)], "x double, y double"
    )
    expected = [(step, 1.0 + step * 2.25, 3.0 + step * 4.5) for step in range(5)]
    assert_same_rows(fit_trend_curve(points, n=5).collect(), expected)


def test_linear_fit_has_zero_slope_for_constant_x(spark):
    assert fit_line(
        create_local_table(
            spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 6.0)], "x double, y double"
        )
    ) == (0.0, 3.0)


def test_smoothers_return_no_rows_without_valid_points(spark):
    points = create_local_table(spark, [(None, 1.0), (1.0, None)], "x double, y double")
    assert apply_smoothers(points).isEmpty()
    assert fit_trend_curve(points).isEmpty()


def test_tuning_matches_brute_force_on_the_same_resamples(spark):
    rows = [(key, x, y) for key, (x, y) in enumerate(POINT_SETS["a third share one x"])]
    points = create_local_table(spark, rows, "key bigint, x double, y double")
    resampled_rows = bootstrap_resample(points, "key", resamples=4, seed=5).collect()

    def compute_oob_rmse(replicate, k):
        replicate_rows = [row for row in resampled_rows if row.replicate == replicate]
        in_bag = [
            (row.x, row.y) for row in replicate_rows for _ in range(row.times_drawn)
        ]
        errors = [
            row.y - mean(get_nearest_values(in_bag, row.x, k))
            for row in replicate_rows
            if not row.times_drawn
        ]
        return math.sqrt(mean([error**2 for error in errors]))

    rmse_by_k = {
        k: mean([compute_oob_rmse(replicate, k) for replicate in range(1, 5)])
        for k in (1, 5, 9)
    }
    expected = [
        (k, len(rows), rmse, rmse == min(rmse_by_k.values()))
        for k, rmse in rmse_by_k.items()
    ]
    assert_same_rows(
        tune_neighbours(points, "key", (9, 1, 5), resamples=4, seed=5).collect(),
        expected,
    )


def test_tuning_selects_smallest_k_without_oob_rows(spark):
    trials = tune_neighbours(
        create_local_table(spark, [(1, 1.0, 2.0)], "key bigint, x double, y double"),
        "key",
    )
    assert [trial.oob_rmse for trial in trials.collect()] == [None] * 3
    assert get_best_neighbour_count(trials) == 5
