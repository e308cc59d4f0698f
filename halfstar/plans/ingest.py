"""Ingest raw rating and movie files into validated tables and reconcile the row counts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.concurrency import run_concurrently
from halfstar.functions.measures import sum_or_zero
from halfstar.operators.joins import join_movie_details
from halfstar.plans.checks import require
from halfstar.sources.screening import (
    get_rejected_rating_lines,
    validate_movie_lines,
    validate_rating_lines,
)
from halfstar.sources.tables import MOVIE_COLUMNS, RATING_COLUMNS, create_local_table
from halfstar.sources.text_files import (
    file_name,
    read_delivery,
    read_movie_files,
    read_rating_files,
)
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages

RECONCILIATION_SCHEMA = (
    "n_lines bigint, n_rejected bigint, n_superseded bigint, n_ratings bigint"
)


@dataclass(frozen=True)
class Delivery:
    """The tables produced by ingesting one batch of input files.

    ``ratings`` has one row per (user, movie) key, joined with the movie details. ``reconciliation`` is a single row
    that breaks the ``n_lines`` input rating lines down into ``n_rejected``, ``n_superseded`` and ``n_ratings``.
    """

    ratings: DataFrame
    movies: DataFrame
    quarantine: DataFrame
    reconciliation: DataFrame


def load_ratings(spark: SparkSession, ratings_dir: str, output_dir: str) -> DataFrame:
    """Load the rating files into a typed table with one row per line, without validation."""
    stages = Stages.for_inputs(spark, output_dir, ratings_dir)
    return stages.table("typed_ratings", lambda: read_rating_files(spark, ratings_dir))


def load_movies(spark: SparkSession, movies_dir: str, output_dir: str) -> DataFrame:
    """Load the movie files into a typed table with one row per line, without validation."""
    stages = Stages.for_inputs(spark, output_dir, movies_dir)
    return stages.table("typed_movies", lambda: read_movie_files(spark, movies_dir))


def validate_files(
    spark: SparkSession, ratings_dir: str, movies_dir: str, output_dir: str
) -> DataFrame:
    """Quarantine invalid input lines with their rejection reasons, and write the count per reason."""
    stages = Stages.for_inputs(spark, output_dir, ratings_dir, movies_dir)
    with scratch_scope(spark):
        rating_lines = get_rejected_rating_lines(read_delivery(spark, ratings_dir))
        return quarantine_lines(
            stages,
            ratings=rating_lines,
            movies=stage_validated_movie_lines(stages, movies_dir),
        )


def ingest_files(
    spark: SparkSession, ratings_dir: str, movies_dir: str, output_dir: str
) -> DataFrame:
    """Write one validated rating per (user, movie) key, enriched with title, year and genres."""
    with scratch_scope(spark):
        return ingest(
            Stages.for_inputs(spark, output_dir, ratings_dir, movies_dir),
            ratings_dir,
            movies_dir,
        ).ratings


def ingest(stages: Stages, ratings_dir: str, movies_dir: str) -> Delivery:
    """Run the ``ingest_files`` stages as part of a larger job. Raises if the line counts do not reconcile."""
    raw_lines = read_delivery(stages.spark, ratings_dir)
    rating_lines, movie_lines = run_concurrently(
        stages.spark,
        lambda: stages.table(
            "screened/ratings", lambda: validate_rating_lines(raw_lines)
        ),
        lambda: stage_validated_movie_lines(stages, movies_dir),
    )

    def write_valid_records() -> tuple[DataFrame, DataFrame]:
        movies = stage_accepted_movies(stages, movie_lines)
        valid_ratings = rating_lines.filter("reason IS NULL").select(RATING_COLUMNS)
        return (
            stages.table("ratings", lambda: join_movie_details(valid_ratings, movies)),
            movies,
        )

    (ratings, movies), quarantine = run_concurrently(
        stages.spark,
        write_valid_records,
        lambda: quarantine_lines(stages, ratings=rating_lines, movies=movie_lines),
    )
    reconciliation = stages.table(
        "reconciliation",
        lambda: _reconcile_row_counts(raw_lines, rating_lines, quarantine, ratings),
    )
    return Delivery(ratings, movies, quarantine, reconciliation)


def stage_validated_movie_lines(stages: Stages, movies_dir: str) -> DataFrame:
    return stages.table(
        "screened/movies",
        lambda: validate_movie_lines(read_delivery(stages.spark, movies_dir)),
    )


def stage_accepted_movies(stages: Stages, movie_lines: DataFrame) -> DataFrame:
    return stages.table(
        "delivered_movies",
        movie_lines.filter("reason IS NULL").select(MOVIE_COLUMNS).distinct,
    )


def quarantine_lines(stages: Stages, **lines_by_source: DataFrame) -> DataFrame:
    """Write each source's rejected lines to ``quarantine`` and the counts per reason to ``quarantine_counts``."""
    columns = (file_name().alias("file_name"), "line", "reason", "n_lines")
    source_dfs = (
        lines.select(lit(source).alias("source"), *columns)
        for source, lines in lines_by_source.items()
    )
    rejected_df = reduce(DataFrame.unionByName, source_dfs).filter("reason IS NOT NULL")
    deduplicated_df = rejected_df.groupBy("source", "file_name", "line", "reason").agg(
        F.sum("n_lines").alias("n_copies")
    )
    quarantine = stages.table("quarantine", lambda: deduplicated_df)
    counts = quarantine.groupBy("source", "reason").agg(
        F.sum("n_copies").alias("n_lines")
    )
    stages.table("quarantine_counts", lambda: counts)
    return quarantine


def _reconcile_row_counts(
    raw_lines: DataFrame,
    validated_lines: DataFrame,
    quarantine: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Recount the input lines and reconcile the total against the written tables."""
    n_lines, *outcome_counts = raw_lines.agg(
        count("*"),
        quarantine.filter("source = 'ratings'").agg(sum_or_zero("n_copies")).scalar(),
        validated_lines.filter("reason IS NULL")
        .agg(sum_or_zero(col("n_lines") - 1))
        .scalar(),
        ratings.agg(count("*")).scalar(),
    ).first()
    require(
        n_lines == sum(outcome_counts),
        f"of {n_lines} lines, {outcome_counts} were rejected, superseded and written",
    )
    return create_local_table(
        ratings.sparkSession, [(n_lines, *outcome_counts)], RECONCILIATION_SCHEMA
    )
