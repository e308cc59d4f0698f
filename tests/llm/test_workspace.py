from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.llm import queries
from halfstar.llm.workspace import WORKSPACE_SPARK_CONF, run_in_workspace, workspace
from halfstar.storage.scratch import materialize
from tests.support import get_physical_plan, session_settings


def get_working_settings(spark):
    return {name: spark.conf.get(name) for name in WORKSPACE_SPARK_CONF}


def test_workspace_does_not_affect_caller_settings_or_broadcast_joins(spark):
    def uses_broadcast_join(df):
        return "BroadcastHashJoin" in get_physical_plan(df.join(spark.range(5), "id"))

    original_settings = get_working_settings(spark)
    df = spark.range(10)
    with workspace(df) as [workspace_df]:
        assert (
            get_working_settings(spark)
            == original_settings
            != WORKSPACE_SPARK_CONF
            == get_working_settings(workspace_df.sparkSession)
        )
        assert uses_broadcast_join(df) and not uses_broadcast_join(workspace_df)


def test_workspace_inherits_other_caller_settings(spark):
    caller_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ansi.enabled": "false",
        "halfstar.example": "yes",
    }
    with session_settings(spark, caller_settings), workspace(spark.range(1)) as [
        workspace_df
    ]:
        assert {
            name: workspace_df.sparkSession.conf.get(name) for name in caller_settings
        } == caller_settings


def test_failure_in_nested_workspaces_leaks_no_settings_or_scratch_files(spark):
    original_settings = get_working_settings(spark)
    with pytest.raises(InterruptedError), workspace(spark.range(3)) as [outer_df]:
        with workspace(outer_df) as [inner_df]:
            assert inner_df.sparkSession is outer_df.sparkSession
        assert get_working_settings(outer_df.sparkSession) == WORKSPACE_SPARK_CONF
        scratch_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scratch_file.exists()
        raise InterruptedError
    assert (
        get_working_settings(spark) == original_settings and not scratch_file.exists()
    )


def test_caller_cached_view_is_readable_and_stays_cached(spark):
    spark.range(4).createTempView("four_numbers")
    cached_df = spark.table("four_numbers").cache()
    result_df = run_in_workspace(
        lambda df: df.selectExpr("sum(id) AS total"), cached_df
    )
    assert result_df.sparkSession is spark and result_df.first().total == 6
    assert cached_df.storageLevel.useMemory
    spark.catalog.dropTempView("four_numbers")


@pytest.mark.parametrize(
    "query",
    [queries.line_dedup, queries.jaccard_components, queries.suffix_tree_scores],
)
def test_operator_writes_in_workspace_and_returns_result_in_caller_session(
    spark, sample_dir, monkeypatch, query
):
    writer_settings = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        writer_settings.append(get_working_settings(writer._spark))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    assert query(spark, sample_dir).sparkSession is spark
    assert writer_settings and all(
        settings == WORKSPACE_SPARK_CONF for settings in writer_settings
    )
