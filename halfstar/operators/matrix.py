"""User-by-movie matrix views of the ratings. The full dense matrix is never built."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
)

from halfstar.functions.titles import strip_article
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.operators.profiles import TOP_MOVIES, get_most_rated_movies
from halfstar.operators.sampling import sample_keys
from halfstar.operators.totals import count_and_sum_by
from halfstar.parameters import SEED
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    create_local_table,
    drop_null_ratings,
)
from halfstar.storage.scratch import materialize, materialize_small

# Crosstabs with up to this many columns use a single aggregation. Wider ones, which only ties can cause, use a join.
FEW_COLUMNS = 64

# Approximate limit on the number of columns Spark can plan.
MAX_WIDE_COLUMNS = 100_000

# Number of users and of movies sampled for the sparsity grid.
SAMPLE_SIZE = 100

# Number of consecutive movie IDs per block of a user's sparse row.
BLOCK_WIDTH = 2**16


def select_crosstab_columns(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_MOVIES
) -> DataFrame:
    """Return the most rated movies as numbered crosstab columns, each with a short ``heading``."""
    top_movies = get_most_rated_movies(ratings, movies, k).select(
        "movie_id", "place", strip_article(col("title")).alias("heading")
    )
    return materialize(
        add_row_numbers(top_movies, ["place", "movie_id"], "column").drop("place")
    )


def crosstab_cells(ratings: DataFrame, columns: DataFrame) -> DataFrame:
    """Return a long-format crosstab for users who rated any movie in ``columns``. Empty cells have a null rating."""
    crosstab_ratings = _filter_to_crosstab_movies(ratings, columns).drop("movie_id")
    n_columns = columns.count()
    if 0 < n_columns <= FEW_COLUMNS:
        map_entries = ", ".join(
            f"{column}L, max(if(column = {column}, rating, NULL))"
            for column in range(1, n_columns + 1)
        )
        user_rows = crosstab_ratings.groupBy("user_id").agg(
            expr(f"map({map_entries}) AS row")
        )
        cells = user_rows.select("user_id", explode("row").alias("column", "rating"))
    else:
        column_numbers = expr(f"explode(sequence(1L, {n_columns}L))")
        grid = (
            crosstab_ratings.select("user_id")
            .distinct()
            .withColumn("column", column_numbers)
        )
        cells = grid.join(crosstab_ratings, ["user_id", "column"], "left")
    return lookup_join(cells, column=columns).select(
        *RATING_KEY_COLUMNS, "heading", "rating"
    )


def crosstab_wide(
    ratings: DataFrame, columns: DataFrame, user_filter: Column | None = None
) -> DataFrame:
    """Pivot ratings into a wide crosstab with one row per user and a ``movie_<id>`` column per movie.

    ``user_filter`` is an optional predicate on ``user_id``. Each movie's heading is stored as its column comment.
    """
    if (n_columns := columns.count()) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"{n_columns} movies tie for the top, too many for a column each; use crosstab_cells"
        )
    headings = dict(columns.orderBy("column").select("movie_id", "heading").collect())
    user_ratings = ratings if user_filter is None else ratings.filter(user_filter)
    crosstab_ratings = drop_null_ratings(user_ratings).filter(
        col("movie_id").isin(list(headings))
    )
    pivoted = (
        crosstab_ratings.groupBy("user_id")
        .pivot("movie_id", list(headings))
        .max("rating")
    )
    movie_cols = (
        pivoted[str(movie_id)].alias(
            f"movie_{movie_id}", metadata={"comment": headings[movie_id] or ""}
        )
        for movie_id in headings
    )
    return pivoted.select("user_id", *movie_cols)


def sample_presence_grid(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` users and ``size`` of the movies they rated, and flag whether each pair is ``rated``."""
    ratings = drop_null_ratings(ratings).select(*RATING_KEY_COLUMNS)
    user_ids = sample_keys(ratings, "user_id", size, seed)
    user_ratings = ratings.filter(col("user_id").isin(user_ids))
    movie_ids = sample_keys(user_ratings, "movie_id", size, seed)

    movies_by_user = (
        user_ratings.filter(col("movie_id").isin(movie_ids))
        .groupBy("user_id")
        .agg(collect_set("movie_id").alias("own"))
    )
    return (
        create_local_table(
            ratings.sparkSession,
            list(enumerate(user_ids, 1)),
            "user_place int, user_id bigint",
        )
        .join(movies_by_user, "user_id", "left")
        .select(
            "*",
            posexplode(lit(movie_ids).cast("array<bigint>")).alias("index", "movie_id"),
        )
        .selectExpr(
            *RATING_KEY_COLUMNS,
            "user_place",
            "index + 1 AS movie_place",
            "coalesce(array_contains(own, movie_id), false) AS rated",
        )
    )


def build_rating_blocks(ratings: DataFrame, width: int = BLOCK_WIDTH) -> DataFrame:
    """Build a blocked sparse matrix: ``movie_ids`` and ``stars`` per user and ``block`` of ``width`` movie IDs.

    Each row holds at most ``width`` ratings, regardless of how many the user has.
    """
    block = expr(f"movie_id div {width} - if(movie_id % {width} < 0, 1, 0)")
    return _build_sparse_rows(ratings.withColumn("block", block), "user_id", "block")


def build_rating_vectors(
    ratings: DataFrame, large_user: int = BLOCK_WIDTH
) -> DataFrame:
    """Build one sparse vector per user, sorted by ascending movie ID.

    Most users need a single shuffle. For users with more than ``large_user`` ratings, blocks are sorted in parallel and
    only the packed blocks are concatenated. Each vector must still fit in memory; ``build_rating_blocks`` has no such
    limit.
    """
    large_user_counts = materialize_small(
        count_and_sum_by(ratings, "user_id")
        .filter(col("n") > large_user)
        .select("user_id", "n")
    )
    if large_user_counts.isEmpty():
        return _build_sparse_rows(ratings, "user_id")
    with_counts = lookup_join(
        ratings.select(*RATING_KEY_COLUMNS, "rating"), user_id=large_user_counts
    )
    blocks = expr("sort_array(collect_list(struct(block, movie_ids, stars))) AS blocks")
    return (
        build_rating_blocks(with_counts.filter("n IS NOT NULL"))
        .groupBy("user_id")
        .agg(F.sum("n").alias("n"), blocks)
        .selectExpr(
            "user_id",
            "n",
            "flatten(blocks.movie_ids) AS movie_ids",
            "flatten(blocks.stars) AS stars",
        )
        .unionByName(_build_sparse_rows(with_counts.filter("n IS NULL"), "user_id"))
    )


def _build_sparse_rows(ratings: DataFrame, *keys: str) -> DataFrame:
    cells = expr("sort_array(collect_list(struct(movie_id, rating))) AS cells")
    rows = drop_null_ratings(ratings).groupBy(*keys).agg(count("*").alias("n"), cells)
    return rows.selectExpr(
        *keys, "n", "cells.movie_id AS movie_ids", "cells.rating AS stars"
    )


def _filter_to_crosstab_movies(ratings: DataFrame, columns: DataFrame) -> DataFrame:
    joined = lookup_join(
        drop_null_ratings(ratings), movie_id=columns.select("movie_id", "column")
    )
    return joined.filter("column IS NOT NULL").select(
        *RATING_KEY_COLUMNS, "column", "rating"
    )
