"""Test that each streaming job recovers from a mid-batch failure and matches the equivalent batch result."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from halfstar.queries import sql
from halfstar.sources.tables import RATING_FEED_SCHEMA, read_movies
from halfstar.storage.log import CompactionPolicy
from halfstar.storage.stored import StoredTable
from halfstar.streaming.files import RatingFileLoader
from halfstar.streaming.ratings import EnrichedEvents, LatestRatings
from halfstar.streaming.summaries import MovieEffects, WeeklyMeans
from tests.datasets import WEDNESDAY_NOON, awkward, write_tables
from tests.support import assert_same_rows, run_sql

WEEK_SQL = sql.week("rated_at")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward())


def inject_write_failure(job, table_name):
    """Run the job and fail its write to the named table, after its other tables have committed the batch."""
    original_write = StoredTable.write

    def failing_write(self, *args):
        if self.folder.endswith(table_name):
            raise OSError("simulated loss of storage")
        return original_write(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(StoredTable, "write", failing_write)
        job.catch_up()


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    """Replay the feed in three shuffled batches, so duplicates and out-of-order ratings arrive in later batches."""

    def run(job_class, job_args, expected_sql, crash_in="invalid_events"):
        events = awkward()["rating_feed"]
        random.Random(1).shuffle(events)
        for batch in range(3):
            write_tables(
                tmp_path / "inbox" / str(batch),
                {"events": RATING_FEED_SCHEMA},
                events=events[batch::3],
            )
            job = job_class(spark, f"{tmp_path}/inbox", f"{tmp_path}/out", *job_args)
            if batch == 1:
                inject_write_failure(job, crash_in)
            else:
                job.catch_up()
        _, expected = run_sql(f"WITH {sql.VALID_EVENTS_CTE} {expected_sql}", data_dir)
        assert_same_rows(job.result().collect(), expected)
        return job

    return run


def test_each_event_is_enriched_or_quarantined_exactly_once(spark, data_dir, replay):
    job = replay(
        EnrichedEvents,
        [read_movies(spark, data_dir), CompactionPolicy(max_parts=2, retained_parts=0)],
        f"""SELECT event_id, user_id, movie_id, rating, rated_at, {WEEK_SQL}, title, release_year, genres
            FROM events LEFT JOIN movies USING (movie_id)""",
    )
    processed_ids = [
        row.event_id
        for df in (job.result(), job.quarantine.read_all())
        for row in df.collect()
    ]
    assert sorted(processed_ids) == sorted(
        {event[0] for event in awkward()["rating_feed"]}
    )
    assert len(job.events.live_parts()) == 2 and job.superseded()


@pytest.mark.parametrize("max_parts", [2, 50])
def test_keeps_latest_rating_regardless_of_arrival_order(replay, max_parts):
    replay(
        LatestRatings,
        [CompactionPolicy(max_parts)],
        """SELECT user_id, movie_id, event_id, rating, rated_at FROM events
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1""",
    )


@pytest.mark.parametrize("crash_in", ["invalid_events", "weekly_means"])
def test_late_events_update_their_event_time_week(replay, crash_in):
    replay(
        WeeklyMeans,
        [],
        f"SELECT {WEEK_SQL}, count(*), avg(rating) FROM events GROUP BY ALL",
        crash_in,
    )


def test_movie_effects_use_final_global_mean(spark, data_dir, replay):
    replay(
        MovieEffects,
        [read_movies(spark, data_dir)],
        """SELECT movie_id, count(*), avg(rating), sum(rating - (SELECT avg(rating) FROM events)) / (count(*) + 2.3),
                  if(release_year < 2023, count(*) / (2023 - release_year), NULL)
           FROM events LEFT JOIN movies USING (movie_id) GROUP BY movie_id, release_year""",
    )


def test_stream_without_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    result = WeeklyMeans(spark, f"{tmp_path}/inbox", f"{tmp_path}/out").catch_up()
    assert (result.columns, result.count()) == (["week", "n", "mean_rating"], 0)


def test_running_stream_ingests_new_files_and_prunes_old_versions(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = WeeklyMeans(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    query = job.start(interval="100 milliseconds")
    try:
        for batch in range(1, 4):
            events = [
                (i, 1, 1, float(i), WEDNESDAY_NOON, WEDNESDAY_NOON)
                for i in range(1, batch + 1)
            ]
            write_tables(
                tmp_path / "staging",
                {str(batch): RATING_FEED_SCHEMA},
                **{str(batch): events},
            )
            (tmp_path / "staging" / f"{batch}.parquet").rename(
                tmp_path / "inbox" / f"{batch}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().collect(), [(date(2020, 1, 5), 3, 2.0)])
    assert len(list(job.weeks.parts())) == 2


def test_file_loader_ingests_each_line_exactly_once(spark, tmp_path):
    def make_loader():
        return RatingFileLoader(spark, str(input_dir), f"{tmp_path}/out")

    # All input lines, including the malformed ones, are synthetic test data.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.dat").write_text("1::2::3.5::60\n1::2::3.5::60\n\n1::2::9::600\n")
    make_loader().catch_up()
    (input_dir / "b.dat").write_text("user::movie::rating::time\n")
    (input_dir / "c d.dat").write_text("3::4::1::0\n")
    inject_write_failure(make_loader(), "quarantine")
    (input_dir / "e.dat").write_text("5::6::2::0\n")
    (input_dir / "f.dat").write_text("5::6::2::0\n")

    expected = [
        ("a.dat", 4, 2, 2, 7.0, datetime(1970, 1, 1, 0, 1)),
        ("b.dat", 1, 0, 1, None, None),
    ]
    expected += [
        (name, 1, 1, 0, rating, datetime(1970, 1, 1))
        for name, rating in (("c d.dat", 1.0), ("e.dat", 2.0))
    ]
    assert_same_rows(
        make_loader().catch_up(files_per_batch=1).collect(),
        [*expected, ("f.dat", *expected[-1][1:])],
    )
    assert (
        make_loader().ratings.read_all().count(),
        make_loader().quarantine.read_all().count(),
    ) == (5, 3)
