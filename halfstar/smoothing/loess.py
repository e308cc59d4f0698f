"""Exact local linear regression with tricube weights (Cleveland 1979), computed without an all-pairs join.

The fit at ``x`` weights a point at distance ``d < h`` by ``(1 - (d / h)^3)^3``, where the bandwidth ``h`` is the
distance to the ``q``-th nearest point. On either side of ``x`` that weight is a polynomial in the point's coordinate,
so the contribution of a block of adjacent points can be derived from the block's power sums for any ``x`` and ``h``.

The sorted points are pre-aggregated into blocks of 1, 2, 4, ... points, as in a segment tree. The points with nonzero
weight on each side of ``x`` are then covered by at most two blocks of each size.
"""

import math
from collections import Counter
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.concurrency import run_concurrently
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_running_sums
from halfstar.storage.scratch import materialize

DEFAULT_SPAN = Fraction(1, 2)

# The weight polynomial has degree 9, and the normal equations multiply it by up to the square of the coordinate.
WEIGHT_DEGREE = 9
POWERS = {"weight": range(WEIGHT_DEGREE + 3), "total": range(WEIGHT_DEGREE + 2)}

# Block ``nth`` at a given ``level`` contains the 2^level distinct points after position nth * 2^level.
BLOCK_KEY = "nth * 64 + level AS block"


def fit_loess(axis: DataFrame, span: Fraction = DEFAULT_SPAN) -> DataFrame:
    """Compute ``loess`` at each ``wanted`` value of ``x`` from a weighted linear fit to the nearest points.

    ``span`` is the fraction of points in each fit. Falls back to the mean ``y`` of the closest points when fewer
    than two distinct ``x`` values have nonzero weight.
    """
    if not 0 < span <= 1:
        raise ValueError("the span is a share of the points, above 0 and at most 1")
    axis = materialize(axis)
    points = axis.filter("weight > 0")
    n_points, n_distinct = points.selectExpr("max(rank)", "max(position)").first()
    if n_points is None:
        return points.selectExpr("x", "double(NULL) AS loess")

    q = max(1, math.floor(span * n_points))
    levels_expr = f"explode(sequence(0, {n_distinct.bit_length() - 1})) AS level"
    query_points, blocks = run_concurrently(
        axis.sparkSession,
        lambda: materialize(
            _add_neighbourhoods(_find_weighted_ranges(axis, q), points)
        ),
        lambda: materialize(_compute_power_sums(points, levels_expr)),
    )
    fits = _fit_local_lines(
        lookup_join(
            _find_covering_blocks(query_points.filter("high - low >= 2"), levels_expr),
            block=blocks,
        )
    )
    return query_points.join(fits, "x", "left").selectExpr(
        "x", "coalesce(intercept + slope * (x - closest_x), closest_mean) AS loess"
    )


def _find_weighted_ranges(axis: DataFrame, q: int) -> DataFrame:
    """Find the position range ``(low, high]`` with nonzero weight for each query point; ``mid`` is its own position.

    Uses a sweep line. As ``x`` increases, a point enters the range at its midpoint with the point ``q - 1`` ranks below
    and leaves at its midpoint with the point ``q - 1`` ranks above. Running counts of these events give both bounds.
    """
    points = axis.filter("weight > 0")
    targets = f"'first', rank - weight + 1, 'gain', rank - {q - 1}, 'loss', rank - weight + {q}"
    ranks = points.selectExpr("x", f"stack(3, {targets}) AS (event, target)")
    target_positions = add_running_sums(
        ranks, ["target", "event"], {"position": expr("int(event = 'first')")}
    )
    events = (
        lookup_join(
            target_positions.filter("event <> 'first'"),
            position=points.selectExpr("position", "x AS partner_x", "rank"),
        )
        .filter("position = 0 OR target <= rank")
        .selectExpr("x", "event", "coalesce((x + partner_x) / 2, double('-inf')) AS at")
    )
    query_events = axis.filter("wanted").selectExpr(
        "x", "'visit' AS event", "x AS at", "position AS mid"
    )

    # A point exactly at distance h has zero weight, so events at the same coordinate are ordered loss, visit, gain.
    tie_order = expr("CASE event WHEN 'loss' THEN 0 WHEN 'visit' THEN 1 ELSE 2 END")
    sweep_events = events.unionByName(
        query_events, allowMissingColumns=True
    ).withColumn("tie_order", tie_order)
    counts = {"low": expr("int(event = 'loss')"), "high": expr("int(event = 'gain')")}
    return add_running_sums(sweep_events, ["at", "tie_order", "x"], counts).filter(
        "event = 'visit'"
    )


def _add_neighbourhoods(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Add the bandwidth ``h``, ``closest_x`` and ``closest_mean`` to each query point.

    ``h`` comes from the points just outside the range; the other two come from the points adjacent to ``x``.
    """
    positions = {
        "before": "low",
        "after": "high + 1",
        "left": "mid",
        "right": "mid + 1",
    }
    point_columns = ("position", "x", "weight", "total")
    lookups = (
        points.selectExpr(*(f"{name} AS {prefix}_{name}" for name in point_columns))
        for prefix in positions
    )
    joined = lookup_join(
        ranges.selectExpr(
            "*",
            *(
                f"{position} AS {prefix}_position"
                for prefix, position in positions.items()
            ),
        ),
        **{lookup.columns[0]: lookup for lookup in lookups},
    )
    return joined.selectExpr(
        "*",
        "x - left_x = least(x - left_x, right_x - x) AS left_is_closest",
        "right_x - x = least(x - left_x, right_x - x) AS right_is_closest",
    ).selectExpr(
        *("x", "low", "mid", "high"),
        "least(x - before_x, after_x - x) AS h",
        "if(left_is_closest, left_x, right_x) AS closest_x",
        """(if(left_is_closest, left_total, 0) + if(right_is_closest, right_total, 0))
           / (if(left_is_closest, left_weight, 0) + if(right_is_closest, right_weight, 0)) AS closest_mean""",
    )


def _compute_power_sums(points: DataFrame, levels_expr: str) -> DataFrame:
    """Compute each block's power sums, using offsets from its first point (``origin``) for numerical stability."""
    block_points = (
        points.selectExpr("*", levels_expr)
        .withColumn("nth", expr("shiftright(position - 1, level)"))
        .selectExpr(
            "x", "weight", "total", BLOCK_KEY, "shiftleft(nth, level) + 1 AS position"
        )
    )
    sums = [
        expr(f"sum({name} * pow(x - origin, {k})) AS {name}{k}")
        for name in POWERS
        for k in POWERS[name]
    ]
    return (
        lookup_join(block_points, position=points.selectExpr("position", "x AS origin"))
        .groupBy("block", "origin")
        .agg(*sums)
    )


def _find_covering_blocks(query_points: DataFrame, levels_expr: str) -> DataFrame:
    """Decompose the weighted range below (``side`` -1) and above (``side`` 1) each ``x`` into maximal blocks.

    At each level, only the first and last block inside an interval can lack a sibling. The point adjacent to ``x``
    on each side gets its own interval: if it is an outlier, its weight would numerically dominate the rest of a block.
    """
    intervals = (
        "-1, low, near_low, -1, near_low, mid, 1, mid, near_high, 1, near_high, high"
    )
    return (
        query_points.selectExpr(
            "*",
            "greatest(low, mid - 1) AS near_low",
            "least(high, mid + 1) AS near_high",
        )
        .selectExpr("*", f"stack(4, {intervals}) AS (side, start, stop)")
        .selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS first_nth",
            "shiftright(stop, level) - 1 AS last_nth",
        )
        .filter("first_nth <= last_nth")
        .selectExpr(
            "*", "stack(2, first_nth, 1, last_nth, 0) AS (nth, parity_when_alone)"
        )
        .filter("getbit(nth, 0) = parity_when_alone")
        .selectExpr("x", "h", "closest_x", "side", BLOCK_KEY)
    )


def _fit_local_lines(covering_blocks: DataFrame) -> DataFrame:
    """Aggregate the blocks of each ``x`` and solve the normal equations, with the intercept at the closest point.

    A point at offset ``t`` from its block's origin is weighted by the cube of ``1 - side * (t / h - a)^3``, which is
    a cubic in ``t``.
    """
    cubic_coefficients = [
        "1 + side * a * a * a",
        "-3 * side * a * a / h",
        "3 * side * a / h / h",
        "-side / h / h / h",
    ]

    def build_moment_sql(name: str, power: int) -> str:
        return " + ".join(f"c{k} * {name}{k + power}" for k in range(WEIGHT_DEGREE + 1))

    moments = (
        covering_blocks.withColumn("a", expr("(x - origin) / h"))
        .selectExpr(
            "*",
            *(
                f"{coefficient} AS p{k}"
                for k, coefficient in enumerate(cubic_coefficients)
            ),
        )
        .selectExpr(
            "*",
            *(f"{_coefficient_of_cube(k)} AS c{k}" for k in range(WEIGHT_DEGREE + 1)),
        )
        .selectExpr(
            "x",
            "origin - closest_x AS shift",
            *(f"{build_moment_sql('weight', power)} AS w{power}" for power in range(3)),
            *(f"{build_moment_sql('total', power)} AS y{power}" for power in range(2)),
        )
    )
    return (
        moments.groupBy("x")
        .agg(
            expr("sum(w0) AS w"),
            expr("sum(w1 + shift * w0) AS wu"),
            expr("sum(w2 + shift * (2 * w1 + shift * w0)) AS wuu"),
            expr("sum(y0) AS wy"),
            expr("sum(y1 + shift * y0) AS wuy"),
        )
        .withColumn("slope", expr("try_divide(w * wuy - wu * wy, w * wuu - wu * wu)"))
        .selectExpr("x", "slope", "try_divide(wy - slope * wu, w) AS intercept")
    )


def _coefficient_of_cube(power: int) -> str:
    """Return SQL for the coefficient of ``t^power`` in ``(p0 + p1 t + p2 t^2 + p3 t^3)^3``."""
    terms = Counter(
        tuple(sorted(indices))
        for indices in product(range(4), repeat=3)
        if sum(indices) == power
    )
    return " + ".join(
        f"{count} * p{i} * p{j} * p{k}" for (i, j, k), count in terms.items()
    )
