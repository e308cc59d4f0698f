"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.queries import all_queries
from tests.support import get_physical_plan, session_settings

FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ExistingRDD"
)


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Provide a function that runs a query and returns the physical plan of each write, then that of the result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    def capture_plans(name):
        result = all_queries()[name](spark, sample_dir)
        return [*plans, get_physical_plan(result)]

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return capture_plans


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("name", ["week_effect_smoothers", "top_movie_crosstab"])
def test_large_table_plans_use_equi_joins_and_broadcast_only_hot_keys(
    plans_of, as_if_large, name
):
    for plan in plans_of(name):
        assert not FORBIDDEN_OPERATORS.search(plan)
        broadcasts = re.findall(r"^\(\d+\) BroadcastExchange\n(.*)", plan, re.MULTILINE)
        assert all("_n_salts" in columns for columns in broadcasts)


def test_model_fit_shuffles_aggregates_but_not_raw_ratings(plans_of):
    shuffles = [
        columns
        for plan in plans_of("fit_additive_model")
        for columns in get_shuffled_columns(plan)
    ]
    assert shuffles
    assert not any("rating" in columns for columns in shuffles)


def test_holdout_split_does_not_shuffle_or_materialize_ratings(spark, plans_of):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unseen_keys_plan, result_plan = plans_of("holdout_split")
    assert not any(
        "rating" in columns for columns in get_shuffled_columns(unseen_keys_plan)
    )
    assert (
        not get_shuffled_columns(result_plan)
        and result_plan.count("ratings.parquet") == 1
    )


@pytest.mark.parametrize(
    "name", ["movie_effects", "user_rating_totals", "weekly_mean_rating"]
)
def test_global_mean_reuses_exchange(spark, sample_dir, name):
    result = all_queries()[name](spark, sample_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


def test_rating_vectors_use_single_shuffle_for_typical_users(plans_of):
    assert len(get_shuffled_columns(plans_of("user_rating_vectors")[-1])) == 1


def test_profile_scans_prune_unused_columns(plans_of):
    schemas = {
        schema
        for plan in plans_of("single_genre_stats")
        for schema in re.findall("ReadSchema: (.*)", plan)
    }
    assert {
        "struct<movie_id:bigint,rating:double>",
        "struct<movie_id:bigint,genres:string>",
    } <= schemas
    assert not any("title" in schema or "user_id" in schema for schema in schemas)
