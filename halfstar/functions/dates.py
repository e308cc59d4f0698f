"""Date and time expressions. Timestamps are UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_date

SECONDS_PER_DAY = 86_400


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * seconds
    )


def round_to_week(timestamp_col: str) -> Column:
    """Round a timestamp to the date of the nearest Sunday midnight; Wednesday noon rounds up."""
    date_expr = f"date({timestamp_col})"
    # Counting from Thursday, Wednesday is day 6, the only day on which the hour matters.
    days_since_thursday = f"pmod(unix_date({date_expr}), 7)"
    rounds_up = f"{days_since_thursday} = 6 AND hour({timestamp_col}) >= 12"
    return expr(f"date_add({date_expr}, if({rounds_up}, 4, 3 - {days_since_thursday}))")


def date_to_epoch_seconds(date_col: str) -> Column:
    """Convert a date to epoch seconds at midnight, as a double for use in smoothers."""
    return unix_date(date_col).cast("double") * SECONDS_PER_DAY
