"""Tests for jobs that read raw text files. All input lines, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from halfstar.models.additive import load_model
from halfstar.plans.checks import DataCheckError
from halfstar.plans.datasets import prepare_datasets, verify_datasets
from halfstar.plans.holdout import score_files
from halfstar.plans.ingest import (
    ingest_files,
    load_movies,
    load_ratings,
    validate_files,
)
from halfstar.plans.merge import merge_movies
from halfstar.plans.report import build_report
from halfstar.queries import sql
from halfstar.sources.tables import create_local_table
from halfstar.storage.stored import StoredTable
from tests.datasets import write_tables
from tests.support import assert_same_rows, run_sql

EPOCH = datetime(1970, 1, 1)
MINUTE = datetime(1970, 1, 1, 0, 1)

RATING_FILES = {
    "one.dat": [
        "1::10::3::0",
        "1::10::2::60",
        "",
        "x::10::3::0",
        "x::10::3::0",
        "2::99::5::0::web",
    ],
    "two +%41.dat": [
        " 1 :: 10 :: 2.5 :: 60 ",
        "2::11::7.5::0",
        "2::11::4::soon",
        "2::11::4::0",
        "2::11::4::0",
    ],
}
MOVIE_FILES = {
    "one.dat": ['10::"Quoted: Tale (1990)::A|B', "11::First::A", "12::Few"],
    "two.dat": [
        '10::"Quoted: Tale (1990)::A|B',
        "11::Second::A",
        "id::title::genres",
        "13::No Year::",
    ],
}


def write_files(directory, files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def stored(spark, directory, name):
    return StoredTable(spark, f"{directory}/{name}").latest()


def list_paths(directory):
    return set(directory.rglob("*"))


@pytest.fixture
def dirty(tmp_path):
    return write_files(tmp_path / "ratings", RATING_FILES), write_files(
        tmp_path / "movies", MOVIE_FILES
    )


@pytest.fixture(scope="module")
def clean(tmp_path_factory):
    """Write enough data to fit a model and return the raw ratings, raw movies and equivalent table directories."""
    base_dir = tmp_path_factory.mktemp("clean")
    rng = random.Random(2)
    movies = [
        (movie, f"Film {movie}", rng.randint(1990, 2023), "A" if movie % 9 else "B|C")
        for movie in range(80)
    ]
    pairs = {(rng.randrange(150), int(rng.random() ** 2 * 85)) for _ in range(3000)} | {
        (0, 999),
        (999, 0),
    }
    events = [
        (*pair, rng.randint(1, 10) / 2, rng.randrange(30_000_000))
        for pair in sorted(pairs)
    ]
    ratings = [(*event[:3], EPOCH + timedelta(seconds=event[3])) for event in events]
    return (
        write_files(
            base_dir / "ratings",
            {"all.dat": ["::".join(map(str, event)) for event in events]},
        ),
        write_files(
            base_dir / "movies",
            {"all.dat": ["{}::{} ({})::{}".format(*movie) for movie in movies]},
        ),
        write_tables(base_dir / "tables", ratings=ratings, movies=movies),
    )


def test_load_keeps_all_lines_and_sets_unparseable_fields_to_null(
    spark, dirty, tmp_path
):
    ratings = [
        *[
            (1, 10, 3.0, EPOCH),
            (1, 10, 2.0, MINUTE),
            (None,) * 4,
            *[(None, 10, 3.0, EPOCH)] * 2,
            (2, 99, 5.0, EPOCH),
        ],
        *[
            (1, 10, 2.5, MINUTE),
            (2, 11, 7.5, EPOCH),
            (2, 11, 4.0, None),
            *[(2, 11, 4.0, EPOCH)] * 2,
        ],
    ]
    assert_same_rows(
        load_ratings(spark, dirty[0], f"{tmp_path}/out").collect(), ratings
    )
    movies = [(10, '"Quoted: Tale', 1990, "A|B")] * 2 + [
        (11, "First", None, "A"),
        (11, "Second", None, "A"),
    ]
    movies += [
        (12, "Few", None, None),
        (None, "title", None, "genres"),
        (13, "No Year", None, ""),
    ]
    assert_same_rows(load_movies(spark, dirty[1], f"{tmp_path}/out").collect(), movies)


def test_invalid_lines_are_quarantined_with_source_file_and_first_failure_reason(
    spark, dirty, tmp_path
):
    expected = [
        ("ratings", "one.dat", "", "field_count", 1),
        ("ratings", "one.dat", "2::99::5::0::web", "field_count", 1),
        ("ratings", "one.dat", "x::10::3::0", "bad_id", 2),
        ("ratings", "two +%41.dat", "2::11::7.5::0", "bad_rating", 1),
        ("ratings", "two +%41.dat", "2::11::4::soon", "bad_time", 1),
        ("movies", "one.dat", "12::Few", "field_count", 1),
        ("movies", "two.dat", "id::title::genres", "bad_id", 1),
        ("movies", "one.dat", "11::First::A", "conflict", 1),
        ("movies", "two.dat", "11::Second::A", "conflict", 1),
    ]
    assert_same_rows(
        validate_files(spark, *dirty, f"{tmp_path}/out").collect(), expected
    )
    counts = {
        (source, reason): n
        for source, reason, n in stored(
            spark, tmp_path, "out/quarantine_counts"
        ).collect()
    }
    assert (len(counts), counts["ratings", "bad_id"], counts["movies", "conflict"]) == (
        7,
        2,
        2,
    )


def test_ingest_reconciles_line_counts_and_rerun_replaces_output(
    spark, dirty, tmp_path
):
    matched_row = (1, 10, 2.5, MINUTE, '"Quoted: Tale', 1990, "A|B")
    null_details = (None, None, None)
    assert_same_rows(
        ingest_files(spark, *dirty, f"{tmp_path}/out").collect(),
        [matched_row, (2, 11, 4.0, EPOCH, *null_details)],
    )
    assert tuple(stored(spark, tmp_path, "out/reconciliation").first()) == (11, 6, 3, 2)

    (tmp_path / "ratings" / "three.dat").write_text("2::11::1::60\r\n")
    ingest_files(spark, *dirty, f"{tmp_path}/out")
    assert_same_rows(
        stored(spark, tmp_path, "out/ratings").collect(),
        [matched_row, (2, 11, 1.0, MINUTE, *null_details)],
    )


def test_merge_movies_is_idempotent(spark, dirty, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        movies=[(11, "Stored", 1980, "A"), (13, "No Year", 1980, "A")],
    )
    first_run = merge_movies(spark, data_dir, dirty[1], f"{tmp_path}/out").collect()
    expected = [
        (10, '"Quoted: Tale', 1990, "A|B", "inserted"),
        (11, "Stored", 1980, "A", "kept"),
    ]
    assert_same_rows(first_run, [*expected, (13, "No Year", None, "", "updated")])
    second_run = merge_movies(spark, data_dir, dirty[1], f"{tmp_path}/out").collect()
    assert_same_rows(second_run, [(*row[:4], "kept") for row in first_run])


def test_datasets_match_sql_splits_and_include_movie_details(spark, clean, tmp_path):
    labelled = prepare_datasets(spark, clean[0], clean[1], str(tmp_path)).collect()
    _, expected = run_sql(
        f"""WITH {sql.HOLDOUT_CTES}, {sql.train_test_split("development")}
            SELECT user_id, movie_id, rating, if(kept, side, 'dropped') FROM sided
            UNION ALL SELECT user_id, movie_id, rating, 'holdout' FROM holdout""",
        clean[2],
    )
    assert_same_rows(labelled, expected)
    assert {row.subset for row in labelled} == {"holdout", "train", "test", "dropped"}
    for name in ("development", "holdout", "train", "test"):
        assert len(stored(spark, tmp_path, f"datasets/{name}").columns) == 7


@pytest.mark.parametrize(
    "labelled, holdout, problem",
    [
        ([(1, 1)], [], "lost"),
        ([(1, 1), (2, 2), (2, 2)], [], "two sides"),
        ([(1, 1), (2, 2)], [(2, 1)], "holdout user"),
        ([(1, 1), (2, 2)], [(1, 2)], "holdout movie"),
    ],
)
def test_verify_datasets_rejects_invalid_splits(spark, labelled, holdout, problem):
    tables = ([(1, 1), (2, 2)], labelled, [(1, 1)], holdout)
    with pytest.raises(DataCheckError, match=problem):
        verify_datasets(
            *(
                create_local_table(spark, rows, "user_id bigint, movie_id bigint")
                for rows in tables
            )
        )


def test_score_files_evaluates_saved_model_and_rerun_writes_nothing(
    spark, clean, tmp_path
):
    summary = score_files(spark, clean[0], clean[1], str(tmp_path)).first()
    saved_parameters = load_model(spark, f"{tmp_path}/model").parameters
    assert (saved_parameters.rate_neighbours, saved_parameters.week_neighbours) == (
        (summary.k_rate,),
        (summary.k_week,),
    )

    neighbours = (str(summary.k_rate), str(summary.k_week))
    _, expected = run_sql(
        f"""WITH {sql.HOLDOUT_CTES}, {sql.additive_model("fit", "development", neighbours=neighbours)},
            {sql.model_terms("terms", "fit", "holdout", k=neighbours[1])}
            SELECT count(*), count(prediction), {sql.rmse("rating - prediction")} FROM terms""",
        clean[2],
    )
    assert summary.n_scored > 0
    assert_same_rows([(summary.n_holdout, summary.n_scored, summary.rmse)], expected)

    paths_before_rerun = list_paths(tmp_path)
    assert score_files(spark, clean[0], clean[1], str(tmp_path)).first() == summary
    assert list_paths(tmp_path) == paths_before_rerun


def test_report_writes_tables_and_rerun_rebuilds_only_incomplete_table(
    spark, clean, tmp_path
):
    manifest = build_report(spark, clean[0], clean[1], str(tmp_path)).collect()
    row_counts = {row.table_name: row.n_rows for row in manifest}
    assert not any(row.reused for row in manifest)
    assert (
        row_counts["leaderboard"],
        row_counts["movie_penalty_curve"],
        row_counts["weekly_trend"],
    ) == (10, 101, 80)

    subset_stats = {
        row.subset: row
        for row in stored(spark, tmp_path, "report/analysis/set_sizes").collect()
    }
    for name, row in subset_stats.items():
        stats_sql = f"WITH {sql.HOLDOUT_CTES}, {sql.train_test_split('development')} SELECT count(*), avg(rating) FROM {name}"
        assert_same_rows(
            [(row.n_ratings, row.mean_rating)], run_sql(stats_sql, clean[2])[1]
        )
    leaderboard = (
        stored(spark, tmp_path, "report/results/leaderboard").orderBy("step").collect()
    )
    assert [row.n_total for row in leaderboard] == [
        subset_stats["test"].n_ratings
    ] * 9 + [subset_stats["holdout"].n_ratings]
    for name in ("train_rate_scatter", "train_weekly_scatter"):
        totals = stored(spark, tmp_path, f"report/analysis/{name}").selectExpr(
            "sum(n)", "sum(n * mean_rating)"
        )
        assert_same_rows(totals.collect(), [(subset_stats["train"].n_ratings, 0.0)])

    next(tmp_path.glob("report/data/summary/*/_SUCCESS")).unlink()
    rerun_manifest = build_report(spark, clean[0], clean[1], str(tmp_path)).collect()
    assert [row.table_name for row in rerun_manifest if not row.reused] == ["summary"]
    assert {row.table_name: row.n_rows for row in rerun_manifest} == row_counts


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, caplog):
    ratings_dir = write_files(
        tmp_path / "ratings",
        {"a.dat": ["1::2::3::4"], "_b.dat": ["5::6::3::4"], "_SUCCESS": []},
    )
    write_files(tmp_path / "ratings" / "more", {".c.dat": ["7::8::3::4"]})
    assert load_ratings(spark, ratings_dir, f"{tmp_path}/out").count() == 1
    logged_files = [
        record.args[0].rpartition("/")[2]
        for record in caplog.records
        if "not read" in record.msg
    ]
    assert logged_files == ["_b.dat", ".c.dat"]
