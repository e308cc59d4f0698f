from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, struct, variance

from halfstar.functions.dates import from_epoch_seconds, round_to_week
from halfstar.functions.draws import seeded_uniform, uniform_to_poisson
from halfstar.functions.fields import is_valid_rating, parse_decimal, parse_integer
from halfstar.functions.genres import count_genres
from halfstar.functions.measures import format_percent, rating_rate
from halfstar.functions.titles import release_year, strip_article, strip_year
from halfstar.sources.tables import create_local_table


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that ``expression`` over a ``value`` column of ``data_type`` maps each key of ``cases`` to its value."""
    input_df = create_local_table(spark, list(zip(cases)), f"value {data_type}")
    assert [row[0] for row in input_df.select(expression).collect()] == list(
        cases.values()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    times=st.lists(
        st.datetimes(datetime(1600, 1, 1), datetime(2400, 1, 1)), min_size=20
    )
)
@example(
    times=[
        datetime(2023, 1, 4, 11, 59, 59),
        datetime(2023, 1, 4, 12),
        datetime(1969, 12, 31, 12),
    ]
)
def test_round_to_week_returns_nearest_sunday_and_rounds_ties_up(spark, times):
    def find_nearest_sunday(ts):
        days = (ts.date() + timedelta(offset) for offset in range(7, -8, -1))
        sundays = (day for day in days if day.isoweekday() == 7)
        return min(sundays, key=lambda day: abs(datetime.combine(day, time()) - ts))

    assert_expression_results(
        spark,
        "timestamp_ntz",
        round_to_week("value"),
        {ts: find_nearest_sunday(ts) for ts in times},
    )


def test_round_to_week_returns_null_for_null_timestamp(spark):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        round_to_week("value"),
        {None: None, datetime(1969, 12, 30): date(1969, 12, 28)},
    )


def test_from_epoch_seconds_returns_utc_before_1970_and_after_2038(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**31: datetime(2038, 1, 19, 3, 14, 8),
        None: None,
    }
    assert_expression_results(spark, "bigint", from_epoch_seconds(col("value")), cases)


def test_parse_integer_accepts_only_plain_integer_notation(spark):
    invalid_inputs = [
        "",
        "-",
        "+1",
        "3.5",
        "1e3",
        "1 2",
        "\t1",
        "1\u2028",
        "４",
        '"1"',
        "9" * 19,
        None,
    ]
    cases = {" 007 ": 7, "-12": -12, "9" * 18: 10**18 - 1} | dict.fromkeys(
        invalid_inputs
    )
    assert_expression_results(spark, "string", parse_integer(col("value")), cases)


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    invalid_inputs = ["NaN", "NA", "Infinity", "3,5", ".5", "4.", "4d", "1e0", ""]
    cases = {" 4.00 ": 4.0, "-1": -1.0, "7.25": 7.25} | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, "string", parse_decimal(col("value")), cases)


def test_only_trailing_parenthesized_year_is_extracted_from_title(spark):
    unchanged_titles = [
        "No Year",
        "(1999)",
        "Padded (1999) ",
        "Short (99)",
        "Broken (1999)\u2028",
        "Wide (１９９９)",
        "",
        None,
    ]
    cases = {"Echo (1999) (2004)": ("Echo (1999)", 2004), " (0007)": ("", 7)} | {
        title: (title, None) for title in unchanged_titles
    }
    assert_expression_results(
        spark,
        "string",
        struct(strip_year(col("value")), release_year(col("value"))),
        cases,
    )


def test_strip_article_removes_only_first_match(spark):
    cases = {
        "a, The, The": "a, The",
        "Up, Then Down": "Upn Down",
        "a, the": "a, the",
        "$1\n, The": "$1\n",
        None: None,
    }
    assert_expression_results(spark, "string", strip_article(col("value")), cases)


def test_count_genres_includes_empty_and_duplicate_genres(spark):
    assert_expression_results(
        spark, "string", count_genres("value"), {"": 1, "A|": 2, "A|A|a": 3, None: None}
    )


def test_is_valid_rating_has_inclusive_bounds_and_rejects_nan_and_null(spark):
    cases = {
        0.5: True,
        3.3: True,
        5.0: True,
        0.0: False,
        5.5: False,
        float("nan"): False,
        None: False,
    }
    assert_expression_results(spark, "double", is_valid_rating("value"), cases)


def test_rating_rate_is_null_unless_movie_age_is_positive(spark):
    movies = create_local_table(
        spark,
        [(6, 2020), (6, 2023), (6, 2024), (6, None)],
        "n bigint, release_year int",
    )
    assert [row[0] for row in movies.select(rating_rate(2023)).collect()] == [
        2.0,
        None,
        None,
        None,
    ]


def test_format_percent_rounds_half_up(spark):
    ratios = create_local_table(
        spark, [(1, 8), (29, 200), (1, 3), (0, 0)], "part bigint, whole bigint"
    )
    assert [
        row[0] for row in ratios.select(format_percent("part", "whole")).collect()
    ] == ["13%", "15%", "33%", None]


def test_poisson_counts_have_unit_mean_and_variance(spark):
    counts = (
        spark.range(200_000)
        .select(seeded_uniform(3, "id").alias("u"))
        .select(uniform_to_poisson("u").alias("count"))
    )
    assert tuple(counts.agg(avg("count"), variance("count")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )
