"""Validation and deduplication of raw lines. In every result, ``n_lines`` is the number of input lines per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import RATING_KEY_COLUMNS
from halfstar.sources.text_files import parse_movie_lines, parse_rating_lines
from halfstar.storage.scratch import materialize_small


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Validate and deduplicate rating lines in a single pass.

    Returns one row per valid (user, movie) key and one per distinct rejected line in each file. The latest rating
    is kept for each key, with ties broken by the highest rating.
    """
    key_columns = [
        expr(f"if(reason IS NULL, {name}, NULL) AS {name}")
        for name in RATING_KEY_COLUMNS
    ]
    reject_columns = [
        expr(f"if(reason IS NULL, NULL, {name}) AS {name}") for name in ("path", "line")
    ]
    return (
        parse_rating_lines(lines)
        .groupBy(*key_columns, "reason", *reject_columns)
        .agg(_count_lines(), expr("max(struct(rated_at, rating)) AS latest"))
        .select(
            *RATING_KEY_COLUMNS,
            "latest.rating",
            "latest.rated_at",
            "reason",
            "path",
            "line",
            "n_lines",
        )
    )


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct rejected lines in each file without shuffling the valid lines."""
    # A plain filter would be pushed down below the parsing, splitting each line again for every check.
    rejected = parse_rating_lines(lines).selectExpr(
        "path", "line", "explode(array_compact(array(reason))) AS reason"
    )
    return rejected.groupBy("path", "line", "reason").agg(_count_lines())


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate movie lines, returning one row per distinct line in each file.

    If a movie has conflicting valid lines, all of them are rejected with the reason ``conflict``.
    """
    parsed = parse_movie_lines(lines.groupBy("path", "line").agg(_count_lines()))
    conflict_flags = (
        parsed.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(expr("min(line) <> max(line) AS disputed"))
    )
    flagged = lookup_join(
        parsed, movie_id=materialize_small(conflict_flags.filter("disputed"))
    )
    return flagged.withColumn(
        "reason", expr("coalesce(reason, if(disputed, 'conflict', NULL))")
    ).drop("disputed")


def _count_lines() -> Column:
    return count("*").alias("n_lines")
