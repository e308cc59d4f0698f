"""Metric expressions shared by profiling, modelling and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, sqrt, try_divide, when

from halfstar.parameters import AS_OF_YEAR


def double(value: float | None) -> Column:
    """Return a literal typed as double even if the value is None, such as the mean of an empty DataFrame."""
    return lit(value).cast("double")


def movie_age(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return the years from ``release_year`` to ``as_of_year``; may be zero or negative."""
    return as_of_year - col("release_year").cast("bigint")


def rating_rate(as_of_year: int = AS_OF_YEAR) -> Column:
    """Return a movie's rating count ``n`` per year since release; null unless its age is positive."""
    age = movie_age(as_of_year)
    return when(age > 0, try_divide("n", age))


def regularized_effect(penalty: float, baseline: Column | float = 0.0) -> Column:
    """Return the mean deviation from ``baseline`` of ``n`` values that sum to ``total``, shrunk towards zero.

    Computing it from the count and sum ensures that keys with the same count and sum tie exactly.
    """
    n = col("n")
    return (col("total") - n * baseline) / (n + float(penalty))


def rmse(error: Column) -> Column:
    """Aggregate: compute the RMSE over non-null errors. Report the non-null count alongside it."""
    return sqrt(avg(error * error))


def sum_squared_error(prediction: Column) -> Column:
    """Compute the SSE of a constant prediction for ``n_test`` values, from ``test_total`` and ``test_squares``."""
    return col("test_squares") - prediction * (
        2 * col("test_total") - prediction * col("n_test")
    )


def rmse_from_sse(sse: Column, n: Column) -> Column:
    """Compute the RMSE from the sum of ``n`` squared errors; null if ``n`` is 0."""
    return sqrt(try_divide(F.abs(sse), n))


def pooled_rmse(prediction: Column) -> Column:
    """Aggregate: compute the RMSE across groups of test values, given one prediction per group."""
    return rmse_from_sse(F.sum(sum_squared_error(prediction)), F.sum("n_test"))


def sum_or_zero(counts: Column | str) -> Column:
    """Aggregate: sum the counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def format_percent(numerator: str, denominator: str) -> Column:
    """Format the exact ratio of two counts as a label such as ``78%``, rounding half up; null if the denominator is 0."""
    return expr(
        f"concat((200 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0), '%')"
    )
