"""Tests for shuffle, storage, broadcast and per-task data volumes. All ratings are synthetic."""

import random
import threading
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import avg, count, expr, sin, spark_partition_id

from halfstar.concurrency import run_concurrently, paced_for
from halfstar.functions.dates import round_to_week
from halfstar.models.additive import ModelFit
from halfstar.models.backtest import backtest_by_year
from halfstar.models.joint import fit_jointly
from halfstar.operators.joins import as_counted_table, lookup_join, streamed_lookup_join
from halfstar.operators.splits import mark_test_rows, train_and_test_rows
from halfstar.plans.drill import restart_drill
from halfstar.plans.holdout import tune_and_score
from halfstar.plans.study import Study
from halfstar.queries.additive import (
    HOLDOUT_COVERAGE_SQL,
    RESUME_MODEL_BUILD_SQL,
    holdout_coverage,
)
from halfstar.queries.baselines import YEARLY_BACKTEST_SQL
from halfstar.sources.tables import read_movies, read_ratings
from halfstar.storage.scratch import materialize
from tests.datasets import write_tables
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    measured_stages,
    get_physical_plan,
    session_settings,
)
from tests.test_plans import get_shuffled_columns

N_USERS, N_MOVIES, PER_USER = 600, 900, 60
N_RATINGS = N_USERS * PER_USER

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(11)
    ratings = [
        (
            user,
            movie,
            rng.randint(1, 10) / 2,
            datetime(2010, 1, 1) + timedelta(seconds=rng.randrange(2 * 10**8)),
        )
        for user in range(N_USERS)
        for movie in (0, 1, 2, *rng.sample(range(3, N_MOVIES), PER_USER - 3))
    ]
    movies = [(movie, "Film", 1980 + movie % 30, "Drama") for movie in range(N_MOVIES)]
    return write_tables(
        tmp_path_factory.mktemp("tables"), ratings=ratings, movies=movies
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_large_user_table_is_not_broadcast(spark):
    df = spark.range(10).selectExpr("id AS user_id", "id AS movie_id")
    effects = materialize(spark.range(500_000).selectExpr("id", "sin(id) AS effect"))
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(df, user_id=effects.toDF("user_id", "b_u"))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, movie_id=effects.toDF("movie_id", "b_i"))
    )


def test_steps_run_sequentially_for_large_table(spark, monkeypatch):
    df = materialize(spark.range(1000))

    def steps_overlap():
        started = threading.Event()
        with paced_for(df):
            return run_concurrently(
                spark,
                lambda: run_concurrently(spark, lambda: started.wait(2), started.set),
            )[0][0]

    assert steps_overlap()
    monkeypatch.setattr("halfstar.storage.sizes.LARGE_TABLE_BYTES", 100)
    assert not steps_overlap()


@pytest.fixture(scope="module")
def short_lists(spark):
    """Return four ratings for each of 20,000 users, not clustered by user."""
    columns = (
        "id % 20000 AS user_id",
        "id div 20000 * 10 + pmod(hash(id), 10) AS movie_id",
    )
    return spark.range(0, 80_000, 1, 4).selectExpr(
        *columns, "1D + pmod(hash(id, 1), 5) AS rating"
    )


def test_backtest_does_not_shuffle_partial_user_aggregates(
    spark, data_dir, as_if_large
):
    shuffles = get_shuffled_columns(
        get_physical_plan(backtest_by_year(read_ratings(spark, data_dir)))
    )
    user_fold_shuffles = [
        columns for columns in shuffles if {"user_id", "fold"} <= columns
    ]
    assert user_fold_shuffles == [
        {"user_id", "fold", "is_test", "is_new_movie", "residual"}
    ]


def test_backtest_scores_are_unchanged_when_years_are_batched(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("halfstar.models.backtest.RUN_LIMIT_BYTES", 36 * N_MOVIES)
    assert_matches_sql(
        backtest_by_year(read_ratings(spark, data_dir)), YEARLY_BACKTEST_SQL, data_dir
    )


def test_large_fit_materializes_ratings_without_user_ids_or_timestamps(
    spark, data_dir, as_if_large
):
    with measured_stages(spark) as stages:
        assert ModelFit(
            read_ratings(spark, data_dir), read_movies(spark, data_dir)
        ).week_effects.count()
    assert max(stage.written_bytes for stage in stages) < 7 * N_RATINGS


def test_joint_fit_iteration_does_not_shuffle_or_write_per_user_rows(
    spark, short_lists
):
    def count_shuffled_and_written_rows(iterations):
        with measured_stages(spark) as stages:
            assert (
                fit_jointly(
                    short_lists, tolerance=0, max_iterations=iterations
                ).iterations
                == iterations
            )
        return sum(stage.shuffled_rows + stage.written_rows for stage in stages)

    assert (
        count_shuffled_and_written_rows(2) - count_shuffled_and_written_rows(1) < 2000
    )


def test_mark_test_rows_limits_rows_ranked_per_task(spark, short_lists, monkeypatch):
    expected = mark_test_rows(short_lists).collect()
    monkeypatch.setattr("halfstar.operators.sampling.RANKED_ROWS", 2000)
    marked_rows = (
        mark_test_rows(short_lists).withColumn("task", spark_partition_id()).collect()
    )
    assert max(Counter(row.task for row in marked_rows).values()) < 3000
    assert sorted(row[:-1] for row in marked_rows) == sorted(map(tuple, expected))


def test_study_materializes_train_and_test_without_timestamps(spark, data_dir):
    split_df = Study.of_tables(spark, data_dir).train_and_test
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in split_df.inputFiles())
        < 5 * N_RATINGS
    )


def test_penalty_tuning_splits_once_without_timestamps(
    spark, data_dir, tmp_path, monkeypatch
):
    split_columns = []

    def split_spy(ratings, parameters):
        split_columns.append(ratings.columns)
        return train_and_test_rows(ratings, parameters)

    monkeypatch.setattr("halfstar.plans.study.train_and_test_rows", split_spy)
    assert tune_and_score(spark, data_dir, str(tmp_path)).first().n_scored
    assert split_columns == [["user_id", "movie_id", "rating"]]


def test_resumed_build_shuffles_ratings_by_user_once_and_materializes_only_the_split(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.joins.USER_BROADCAST_LIMIT_BYTES", 0)
    with measured_stages(spark) as stages:
        assert_matches_sql(
            restart_drill(spark, data_dir, str(tmp_path)),
            RESUME_MODEL_BUILD_SQL,
            data_dir,
        )
    assert sum(stage.shuffled_rows > N_RATINGS / 2 for stage in stages) == 1
    assert sum(stage.written_rows > N_RATINGS / 2 for stage in stages) == 1


def test_small_rating_partitions_are_coalesced_before_shuffling_aggregates(
    spark, data_dir
):
    n_cores = spark.sparkContext.defaultParallelism
    n_movies = 100
    ids = spark.range(0, 20 * n_cores * n_movies, 1, 20 * n_cores)
    columns = (
        f"id div {n_movies} AS user_id",
        f"id % {n_movies} AS movie_id",
        "3D AS rating",
    )
    ratings = ids.selectExpr(
        *columns, "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS rated_at"
    )
    with measured_stages(spark) as stages:
        assert ModelFit(ratings, read_movies(spark, data_dir)).mu == 3
    assert max(stage.shuffled_rows for stage in stages) <= n_cores * n_movies


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_SETTINGS])
def test_terms_from_aggregates_match_row_level_terms_with_null_and_duplicate_keys(
    spark, data_dir, settings
):
    columns_with_nulls = {
        name: expr(f"if(pmod(hash(user_id, movie_id, '{name}'), 20) = 0, NULL, {name})")
        for name in ("user_id", "movie_id", "rated_at")
    }
    ratings = read_ratings(spark, data_dir).withColumns(columns_with_nulls)
    detail_columns = (
        "nullif(release_year, 1982) AS release_year",
        "string(nullif(movie_id % 4, 3)) AS genres",
    )
    movies = (
        read_movies(spark, data_dir)
        .filter("movie_id % 11 != 1")
        .selectExpr("movie_id", *detail_columns)
    )
    ratings, movies = (
        materialize(df.union(df.filter("movie_id % 7 = 0"))) for df in (ratings, movies)
    )
    with session_settings(spark, settings):
        fit = ModelFit(ratings, movies)
        week_rows = fit.week_effects.filter("n > 0").drop("b_d").collect()
        genre_rows = fit.genre_residuals.collect()

    residuals = (
        fit.four_term_residuals(ratings)
        .withColumn("week", round_to_week("rated_at"))
        .filter("residual IS NOT NULL")
    )
    assert_same_rows(
        week_rows,
        residuals.dropna(subset="week")
        .groupBy("week")
        .agg(count("*"), avg("residual"))
        .collect(),
    )
    by_genres = (
        residuals.dropna(subset="genres")
        .join(fit.week_effects, "week")
        .groupBy("genres")
    )
    assert_same_rows(
        genre_rows, by_genres.agg(count("*"), expr("sum(residual - b_d)")).collect()
    )


def test_holdout_coverage_does_not_materialize_timestamps(spark, data_dir):
    with measured_stages(spark) as stages:
        assert_matches_sql(
            holdout_coverage(spark, data_dir), HOLDOUT_COVERAGE_SQL, data_dir
        )
    assert max(stage.written_bytes for stage in stages) < 5 * N_RATINGS


def test_popular_movie_ratings_are_not_shuffled_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    ratings = spark.range(0, 10_000, 1, 4).selectExpr(
        "id AS user_id", "nullif(if(id < 500, id, id % 20), 30) AS movie_id"
    )
    movies = (
        ratings.filter("movie_id != 40").groupBy("movie_id").agg(count("*").alias("n"))
    )
    movies = materialize(movies.withColumn("b_i", sin("movie_id")))
    expected = ratings.join(movies.drop("n"), "movie_id", "left").collect()
    monkeypatch.setattr("halfstar.operators.joins.is_broadcast", lambda df, key: False)
    with measured_stages(spark) as stages:
        assert_same_rows(
            streamed_lookup_join(
                ratings, "movie_id", as_counted_table(movies)
            ).collect(),
            expected,
        )
    assert max(stage.shuffled_rows for stage in stages) < 1000
