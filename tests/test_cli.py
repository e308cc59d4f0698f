from fractions import Fraction

import pytest

from halfstar import cli
from halfstar.models.additive import load_model
from halfstar.parameters import ModelParameters
from halfstar.queries.profiles import MOST_RATED_MOVIES_SQL
from halfstar.sources.tables import RATING_FEED_SCHEMA
from halfstar.storage.stored import StoredTable
from tests.datasets import WEDNESDAY_NOON, write_tables
from tests.support import assert_matches_sql


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAM_JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "-dir" in capsys.readouterr().out


def test_holdout_share_is_parsed_as_exact_fraction():
    args = [
        "score-tables",
        "--data-dir",
        "in",
        "--output-dir",
        "out",
        "--holdout-share",
        "0.07",
    ]
    assert cli.build_parser().parse_args(args).holdout_share == Fraction(7, 100)


def test_fit_options_are_saved_with_model(spark, sample_dir, tmp_path):
    options = ["--user-penalty", "2", "--week-neighbours", "3", "--as-of-year", "2030"]
    cli.main(["fit", "--data-dir", sample_dir, "--model-dir", str(tmp_path), *options])
    expected = ModelParameters(user_penalty=2.0, week_neighbours=(3,), as_of_year=2030)
    assert load_model(spark, str(tmp_path)).parameters == expected


def test_query_result_is_printed_and_written(spark, sample_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "most_rated_movies",
            "--data-dir",
            sample_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "movie_id" in capsys.readouterr().out
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/most_rated_movies").latest(),
        MOST_RATED_MOVIES_SQL,
        sample_dir,
    )


def test_stream_processes_available_data_and_stops(spark, sample_dir, tmp_path):
    events = [(1, 2, 3, 4.0, WEDNESDAY_NOON, WEDNESDAY_NOON)]
    input_dir = write_tables(
        tmp_path / "inbox", {"events": RATING_FEED_SCHEMA}, events=events
    )
    cli.main(
        [
            "stream-effects",
            "--inbox",
            input_dir,
            "--output-dir",
            f"{tmp_path}/out",
            "--data-dir",
            sample_dir,
        ]
    )
    assert StoredTable(spark, f"{tmp_path}/out/movie_effects").latest().first()[:3] == (
        3,
        1,
        4.0,
    )
