"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

TOLERANCE = 1e-8

# Disable automatic broadcast joins and AQE partition coalescing so that small inputs are planned like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StageMetrics(NamedTuple):
    n_tasks: int
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int
    written_bytes: int


@contextmanager
def measured_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
            stages.append(
                StageMetrics(
                    attempt.numCompleteTasks(),
                    *shuffle_metrics,
                    attempt.outputRecords(),
                    attempt.outputBytes(),
                )
            )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
    finally:
        connection.close()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"columns {df.columns} instead of {columns}"
    assert_same_rows(df.collect(), expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that two multisets of rows are equal, ignoring order and comparing floats within the tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return non_floats, [value is None for value in row], floats


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b and type(a) is type(b)
