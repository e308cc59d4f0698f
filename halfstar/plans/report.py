"""Build all tables and chart series for a study's report from the raw files."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.concurrency import run_concurrently, paced_for
from halfstar.models.baselines import best_shrunk_movies, outstanding_movies
from halfstar.models.comparisons import score_rate_smoothers, score_week_smoothers
from halfstar.models.effects import build_effect_series
from halfstar.models.genres import (
    combination_scores,
    evaluate_genre_effects_on_five_terms,
    evaluate_genre_effects_on_mean,
)
from halfstar.models.trends import rate_trend, weekly_trend
from halfstar.operators.genres import (
    combination_error_bars,
    genre_counts,
    genre_error_bars,
)
from halfstar.operators.histograms import (
    compute_activity_histogram,
    compute_value_histogram,
)
from halfstar.operators.matrix import (
    crosstab_cells,
    select_crosstab_columns,
    sample_presence_grid,
)
from halfstar.operators.profiles import (
    compute_movie_rates,
    preview,
    summarize_ratings,
    weekly_means,
)
from halfstar.operators.splits import describe_subsets
from halfstar.parameters import ModelParameters, SplitParameters
from halfstar.plans.holdout import compare_refit_coverage
from halfstar.plans.ingest import ingest
from halfstar.plans.leaderboard import leaderboard
from halfstar.plans.study import Study
from halfstar.sources.tables import create_local_table
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages

TableBuilders = dict[str, Callable[[], DataFrame]]


def build_report(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    parameters: ModelParameters = ModelParameters(),
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Write each table to ``report/<section>/<table_name>`` unless it is up to date, and return a table manifest."""
    stages = Stages.for_inputs(spark, output_dir, ratings_dir, movies_dir)
    with scratch_scope(spark):
        ingested = ingest(stages, ratings_dir, movies_dir)
        study = Study(ingested.ratings, ingested.movies, stages, parameters, splits)

        def write_report_table(
            section: str, name: str, build: Callable[[], DataFrame]
        ) -> tuple:
            location = f"report/{section}/{name}"
            return (
                section,
                name,
                study.results.table(location, build).count(),
                stages.reused[location],
            )

        # Submit the result tables first because they take the longest.
        sections = {
            "results": _result_tables(study),
            "data": _profile_tables(study),
            "analysis": _analysis_tables(study),
        }
        tasks = [
            partial(write_report_table, section, *table)
            for section, tables in sections.items()
            for table in tables.items()
        ]
        with paced_for(ingested.ratings):
            manifest_rows = run_concurrently(spark, *tasks)
    return create_local_table(
        spark,
        manifest_rows,
        "section string, table_name string, n_rows bigint, reused boolean",
    )


def _profile_tables(study: Study) -> TableBuilders:
    """Return builders for the tables that profile the development set."""
    ratings = study.development
    movies = study.movies
    parameters = study.parameters
    return {
        "preview": lambda: preview(ratings, movies),
        "summary": lambda: summarize_ratings(ratings, movies),
        "top_movie_crosstab": lambda: crosstab_cells(
            ratings, select_crosstab_columns(ratings, movies)
        ),
        "sparsity_grid": lambda: sample_presence_grid(ratings, seed=parameters.seed),
        "activity_histograms": lambda: compute_activity_histogram(ratings),
        "rate_scatter": lambda: compute_movie_rates(
            ratings, movies, parameters.as_of_year
        ),
        "rate_trend": lambda: rate_trend(ratings, movies, parameters.as_of_year),
        "weekly_scatter": lambda: weekly_means(ratings),
        "weekly_trend": lambda: weekly_trend(ratings),
        "combination_error_bars": lambda: combination_error_bars(
            ratings, movies, parameters.min_genre_support
        ),
        "genre_error_bars": lambda: genre_error_bars(
            ratings, movies, parameters.min_genre_support
        ),
        "genre_counts": lambda: genre_counts(ratings, movies),
    }


def _analysis_tables(study: Study) -> TableBuilders:
    """Return builders for the tables that evaluate each model term on the train and test sets."""
    movies = study.movies
    parameters = study.parameters

    def center_train_ratings() -> DataFrame:
        return study.train.withColumn("rating", col("rating") - study.movie_sides.mu)

    def evaluate_rate_smoothers() -> DataFrame:
        return score_rate_smoothers(
            study.train_and_test,
            movies,
            study.tuned_fit.baseline,
            parameters.as_of_year,
        )

    def compute_subset_sizes() -> DataFrame:
        subsets = {
            "development": study.development,
            "holdout": study.holdout,
            "train": study.train,
            "test": study.test,
        }
        labeled_dfs = (
            df.withColumn("subset", lit(name)) for name, df in subsets.items()
        )
        return describe_subsets(reduce(DataFrame.unionByName, labeled_dfs))

    return {
        "set_sizes": compute_subset_sizes,
        "effect_histograms": lambda: compute_value_histogram(
            build_effect_series(study.train)
        ),
        "outstanding_movies": lambda: outstanding_movies(study.movie_sides, movies),
        "best_shrunk_movies": lambda: best_shrunk_movies(
            study.movie_sides, movies, study.movie_penalty
        ),
        "movie_penalty_curve": lambda: study.movie_penalty_curve,
        "user_penalty_curve": lambda: study.user_penalty_curve,
        "train_rate_scatter": lambda: compute_movie_rates(
            center_train_ratings(), movies, parameters.as_of_year
        ),
        "train_rate_trend": lambda: rate_trend(
            center_train_ratings(), movies, parameters.as_of_year
        ),
        "train_weekly_scatter": lambda: weekly_means(center_train_ratings()),
        "train_weekly_trend": lambda: weekly_trend(center_train_ratings()),
        "combination_scores": lambda: combination_scores(
            study.movie_sides, movies, parameters.min_genre_support
        ),
        "genre_scores": lambda: evaluate_genre_effects_on_mean(
            study.movie_sides, movies
        ),
        "rate_smoothers": evaluate_rate_smoothers,
        "week_smoothers": lambda: score_week_smoothers(
            study.train_and_test, study.tuned_fit
        ),
        "stacked_genre_scores": lambda: evaluate_genre_effects_on_five_terms(
            study.test, study.tuned_fit
        ),
    }


def _result_tables(study: Study) -> TableBuilders:
    return {
        "leaderboard": lambda: leaderboard(study),
        "holdout_coverage": lambda: compare_refit_coverage(study, tuned=True),
    }
