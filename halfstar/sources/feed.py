"""Validation of raw rating events, which arrive unvalidated and may be delivered more than once.

Duplicate deliveries of an event are identical in every column, including ``received_at``.
"""

from pyspark.sql import DataFrame

from halfstar.functions.fields import rating_rejection_reason


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that have a user ID, a movie ID, a timestamp and a rating on the valid scale."""
    return events.filter(rating_rejection_reason().isNull())


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events, each with its first matching rejection ``reason``."""
    return (
        events.withColumn("reason", rating_rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )
