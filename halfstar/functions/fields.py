"""Strict field parsing and validation. Only plain ASCII numbers are parsed; anything else yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from halfstar.parameters import MAX_RATING, MIN_RATING

# Eighteen digits always fit in a 64-bit integer.
MAX_DIGITS = 18


def parse_integer(field: Column, max_digits: int = MAX_DIGITS) -> Column:
    """Parse an integer with an optional minus sign and up to ``max_digits`` digits, allowing surrounding spaces."""
    return when(
        field.rlike(rf"\A *-?[0-9]{{1,{max_digits}}} *\z"), field.try_cast("bigint")
    )


def parse_decimal(field: Column) -> Column:
    """Parse an integer with an optional fractional part as a double."""
    return when(
        field.rlike(rf"\A *-?[0-9]{{1,{MAX_DIGITS}}}(\.[0-9]+)? *\z"),
        field.try_cast("double"),
    )


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check that the rating is non-null and within the rating scale. The result is never null."""
    return coalesce(col(rating_col).between(MIN_RATING, MAX_RATING), lit(False))


def rating_rejection_reason() -> Column:
    """Return the first validation failure for a parsed rating, or null if it is valid."""
    return (
        when(isnull("user_id") | isnull("movie_id"), "bad_id")
        .when(~is_valid_rating(), "bad_rating")
        .when(isnull("rated_at"), "bad_time")
    )
