import pytest
from pyspark.sql.functions import col, concat, lit

from halfstar.operators.histograms import compute_value_histogram
from halfstar.operators.matrix import (
    FEW_COLUMNS,
    crosstab_cells,
    select_crosstab_columns,
    crosstab_wide,
    build_rating_blocks,
    build_rating_vectors,
)
from halfstar.operators.sketches import estimate_distinct_counts_by_year
from halfstar.queries.matrix import top_movie_crosstab
from halfstar.queries.profiles import (
    approx_activity_quantiles,
    approx_distinct_counts,
    approx_genre_audience,
)
from halfstar.sources.tables import MOVIES_SCHEMA, create_local_table
from halfstar.storage.stored import StoredTable
from tests.datasets import awkward, write_tables
from tests.support import assert_same_rows, run_sql, session_settings

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward())


def assert_close_counts(estimates, exact):
    """Assert that each row's label and count match exactly and its estimates are within 5% or 2 of the exact values."""
    assert {row[:2] for row in estimates} == {row[:2] for row in exact}
    exact_by_label = {row[0]: row[2:] for row in exact}
    for row in estimates:
        assert row[2:] == pytest.approx(exact_by_label[row[0]], rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, data_dir):
    _, exact = run_sql(
        """SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
           FROM (SELECT *, unnest(['all', year(rated_at)::VARCHAR]) AS period FROM ratings)
           WHERE rating IS NOT NULL AND period IS NOT NULL GROUP BY period""",
        data_dir,
    )
    assert_close_counts(approx_distinct_counts(spark, data_dir).collect(), exact)


def test_approx_distinct_counts_are_within_tolerance_when_cardinality_exceeds_sketch_size(
    spark,
):
    pairs = spark.range(600_000).selectExpr(
        "id div 2 * 4294967296 AS user_id", "id % 2 AS movie_id"
    )
    ratings = pairs.selectExpr(
        "*", "3D AS rating", "CAST(NULL AS timestamp_ntz) AS rated_at"
    )
    assert_close_counts(
        estimate_distinct_counts_by_year(ratings).collect(),
        [("all", 600_000, 300_000, 2)],
    )


def test_approx_distinct_counts_return_overall_row_for_empty_input(spark, tmp_path):
    assert_same_rows(
        approx_distinct_counts(spark, write_tables(tmp_path)).collect(),
        [("all", 0, 0, 0)],
    )


def test_approx_genre_audience_is_within_tolerance_and_deduplicates_genres(
    spark, data_dir
):
    _, exact = run_sql(
        """SELECT genre, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM ratings NATURAL JOIN movies)
           WHERE rating IS NOT NULL GROUP BY genre""",
        data_dir,
    )
    assert_close_counts(approx_genre_audience(spark, data_dir).collect(), exact)


def test_activity_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    quantiles = approx_activity_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 10
    for kind, percentile, n_ids, value in quantiles:
        _, rows = run_sql(
            f"SELECT count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY {kind}_id",
            data_dir,
        )
        counts = [count for (count,) in rows]
        assert n_ids == len(counts) and value in counts
        assert (
            100 * sum(count < value for count in counts) <= (percentile + 0.5) * n_ids
        )
        assert (
            100 * sum(count <= value for count in counts) >= (percentile - 0.5) * n_ids
        )


def test_histogram_assigns_edge_value_to_lower_bin(spark):
    values = create_local_table(
        spark,
        [("s", value) for value in (0.0, 1.0 + 1e-12, 2.5, 3.0)],
        "series string, value double",
    )
    expected = [("s", 1, 0.0, 1.0, 2), ("s", 2, 1.0, 2.0, 0), ("s", 3, 2.0, 3.0, 2)]
    assert_same_rows(compute_value_histogram(values).collect(), expected)


def test_rating_blocks_respect_width_including_negative_ids(spark):
    ratings = create_local_table(
        spark,
        [(1, movie, 1.0 + movie % 3) for movie in (2, -3, 0, -2, 1, -1)],
        RATINGS_SCHEMA,
    )
    expected = [
        (-2, 1, [-3], [1.0]),
        (-1, 2, [-2, -1], [2.0, 3.0]),
        (0, 2, [0, 1], [1.0, 2.0]),
        (1, 1, [2], [3.0]),
    ]
    assert_same_rows(
        build_rating_blocks(ratings, width=2).drop("user_id").collect(), expected
    )


def test_wide_crosstab_matches_long_format(spark, data_dir, tmp_path):
    long_df = top_movie_crosstab(spark, data_dir, str(tmp_path))
    wide_df = StoredTable(spark, f"{tmp_path}/crosstab_wide").latest()
    expected_df = long_df.select("user_id", concat(lit("movie_"), "movie_id"), "rating")
    assert_same_rows(
        wide_df.unpivot("user_id", None, "column", "rating").collect(),
        expected_df.collect(),
    )


def test_crosstab_with_many_tied_movies_includes_all_cells(spark):
    movies = range(FEW_COLUMNS + 1)
    ratings = create_local_table(
        spark, [(movie % 3, movie, 4.0) for movie in movies], RATINGS_SCHEMA
    )
    cells = crosstab_cells(
        ratings,
        select_crosstab_columns(ratings, create_local_table(spark, [], MOVIES_SCHEMA)),
    )
    expected = [
        (user, movie, None, 4.0 if movie % 3 == user else None)
        for user in range(3)
        for movie in movies
    ]
    assert_same_rows(cells.collect(), expected)


def test_wide_crosstab_includes_tied_movies_and_title_metadata_regardless_of_pivot_limit(
    spark, monkeypatch
):
    ratings = create_local_table(
        spark,
        [(user, movie, 3.0) for user in (1, 2) for movie in range(6)],
        RATINGS_SCHEMA,
    )
    columns = select_crosstab_columns(
        ratings,
        create_local_table(spark, [(5, "Ferry, The", None, None)], MOVIES_SCHEMA),
    )
    with session_settings(spark, {"spark.sql.pivotMaxValues": "5"}):
        wide_df = crosstab_wide(ratings, columns, col("user_id") < 2)
    assert_same_rows(wide_df.collect(), [(1, *[3.0] * 6)])
    assert wide_df.schema["movie_5"].metadata == {"comment": "Ferry"}

    monkeypatch.setattr("halfstar.operators.matrix.MAX_WIDE_COLUMNS", 5)
    with pytest.raises(ValueError, match="6 movies tie"):
        crosstab_wide(ratings, columns)


def test_rating_vectors_built_from_blocks_are_correct_for_heavy_users(spark):
    ratings = create_local_table(
        spark,
        [(1, 2**40, 1.0), (1, -1, 2.0), (1, 5, 3.0), (2, 5, 4.0), (2, 6, None)],
        RATINGS_SCHEMA,
    )
    expected = [(1, 3, [-1, 5, 2**40], [2.0, 3.0, 1.0]), (2, 1, [5], [4.0])]
    assert_same_rows(build_rating_vectors(ratings, large_user=2).collect(), expected)
