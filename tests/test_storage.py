import os
from pathlib import Path

import pytest
from pyspark import SparkContext

from halfstar.concurrency import run_concurrently
from halfstar.storage.filesystem import OwnedFolder
from halfstar.storage.log import LogTable, CompactionPolicy
from halfstar.storage.scratch import materialize, new_scratch_path, scratch_scope
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable
from tests.support import session_settings


def ids(df):
    return sorted(row.id for row in df.collect())


def override_checkpoint_dir(spark, checkpoint_dir):
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return session_settings(
        spark, allow_core_overrides | {"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    with override_checkpoint_dir(spark, str(tmp_path)):
        outer_df = materialize(spark.range(0, 3, 1, 1))
        with scratch_scope(spark):
            run_concurrently(spark, lambda: materialize(spark.range(0, 3, 1, 1)))
            assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert ids(outer_df) == [0, 1, 2]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    with override_checkpoint_dir(spark, ""), pytest.raises(
        ValueError, match="spark.checkpoint.dir"
    ):
        new_scratch_path(spark, "table")


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_uncommitted_part_is_ignored_but_not_deleted(spark, tmp_path):
    table = LogTable(spark, str(tmp_path))
    table.write(spark.range(1), "first")
    table.write(spark.range(5), "second")
    (tmp_path / "00000002-second" / "_SUCCESS").unlink()
    assert ids(table.latest()) == ids(table.read_all()) == [0]

    table.write_once(spark.range(7, 8), "second")
    table.write_once(spark.range(8, 9), "second")
    assert ids(table.read_all()) == [0, 7]
    assert (tmp_path / "00000002-second").exists()


def test_release_superseded_deletes_only_parts_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).write(spark.range(1), "earlier")
    table = StoredTable(spark, str(tmp_path))
    for tag in "abc":
        table.write(spark.range(1), tag)
    table.release_superseded(keep=1)
    assert list(table.parts()) == ["00000004-c", "00000001-earlier"]


def test_compaction_limits_part_count_across_restarts_and_skips_large_part(
    spark, tmp_path
):
    def open_log():
        return LogTable(
            spark,
            str(tmp_path),
            "id bigint",
            CompactionPolicy(max_parts=4, retained_parts=0),
        )

    log = open_log()
    log.append(spark.range(100, 50_000, 1, 1), "large")
    for batch in range(12):
        log = open_log() if batch % 5 == 0 else log
        for _ in range(2):
            log.append_once(spark.range(batch, batch + 1, 1, 1), f"batch-{batch}")
        assert len(log.live_parts()) <= 4
    assert ids(open_log().read_all()) == [*range(12), *range(100, 50_000)]
    assert log.live_parts()[-1] == "00000001-large"
    assert {Path(part).name for part in log.superseded()} | set(
        log.live_parts()
    ) == set(os.listdir(tmp_path))
    assert 0 < len(log.superseded()) <= 6


@pytest.mark.parametrize(
    "unfinished", [["*-last"], ["*-last", "*-merged-*"]], ids=["after", "during"]
)
def test_crash_during_or_after_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, unfinished
):
    log = LogTable(spark, str(tmp_path), "id bigint", CompactionPolicy(max_parts=2))
    for row_id, tag in enumerate(["first", "second", "last"]):
        log.append_once(spark.range(row_id, row_id + 1), tag)
    for part_glob in unfinished:
        next(tmp_path.glob(f"{part_glob}/_SUCCESS")).unlink()
    assert ids(log.read_all()) == [0, 1]
    log.append_once(spark.range(2, 3), "last")
    assert ids(log.read_all()) == [0, 1, 2]


def test_alternating_writers_read_latest_version(spark, tmp_path):
    writer_a = StoredTable(spark, f"{tmp_path}/a, b")
    writer_b = StoredTable(spark, f"{tmp_path}/a, b")
    writer_a.write(spark.range(1))
    for writer in (writer_b, writer_a):
        writer.write(writer.latest().selectExpr("id + 1 AS id"))
    assert ids(writer_b.latest()) == [2]


def test_missing_table_reads_as_empty_with_schema_and_raises_without(spark, tmp_path):
    assert StoredTable(spark, f"{tmp_path}/none", "id bigint").latest().dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/none").latest()


def test_stage_is_rebuilt_when_settings_or_input_files_change(spark, tmp_path):
    source = Path(tmp_path, "input", "numbers.txt")
    source.parent.mkdir()

    def was_reused(**settings):
        stages = Stages.for_inputs(spark, f"{tmp_path}/output", str(source.parent))
        stages.given(**settings).table("numbers", lambda: spark.range(1))
        return stages.reused["numbers"]

    source.write_text("1")
    assert [was_reused(k=1), was_reused(k=1), was_reused(k=2), was_reused(k=2)] == [
        False,
        True,
        False,
        True,
    ]
    source.write_text("12")
    assert not was_reused(k=2)
