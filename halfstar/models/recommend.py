"""Top-k recommendations of unrated movies from the baseline model, and ranking metrics to evaluate them."""

import math
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    least,
    lit,
    log2,
    row_number,
    try_divide,
    when,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions.measures import double
from halfstar.models.effects import Baseline, fit_baseline
from halfstar.operators.joins import lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.parameters import DEFAULT_TOP_K
from halfstar.sources.tables import RATING_KEY_COLUMNS, drop_null_ratings
from halfstar.storage.scratch import materialize

# The ranking is split into pages so that each page fits in a 64-bit bitmask, one bit per movie.
PAGE_SIZE = 64

# The minimum rating at which a movie counts as liked (relevant) for a user.
MIN_LIKED_RATING = 4.0

# Maps each ranking method to its sort column in the baseline's movie table.
RANKING_METHODS = {"model": "b_i", "popular": "n"}


def recommend_top_k(
    ratings: DataFrame,
    movies: DataFrame,
    baseline: Baseline,
    k: int = DEFAULT_TOP_K,
    rank_by: str = "b_i",
) -> DataFrame:
    """Return each user's top ``k`` unrated movies from the catalog, with ``place`` and ``prediction``.

    The baseline ranks movies identically for all users, so each user gets the first ``k`` movies of one global
    ranking that they have not rated. For nearly all users these are on the first page. Later pages are searched, as
    far as needed, only for heavy users who rated most of that page. ``rank_by="n"`` ranks movies by rating count.
    """
    if not 1 <= k <= PAGE_SIZE:
        raise ValueError(
            f"from 1 to {PAGE_SIZE} recommendations can be made for a user"
        )
    ratings = drop_null_ratings(ratings).select(*RATING_KEY_COLUMNS)
    candidates = baseline.movies.join(movies, "movie_id", "left_semi")
    ranked = add_row_numbers(candidates, [desc(rank_by), "movie_id"], "rank")
    ranked = materialize(ranked.selectExpr("rank - 1 AS slot", "movie_id", "b_i"))
    first_page = ranked.filter(col("slot") < PAGE_SIZE)

    users = baseline.users.join(_taken(ratings, first_page), "user_id", "left")
    users = materialize(users.fillna(0, ["page", "taken"]))
    needs_next_page = bit_count("taken") > PAGE_SIZE - k
    regular_slots = _find_free_slots(users.filter(~needs_next_page), k).selectExpr(
        "user_id", "b_u", "nth + 1 AS place", "slot"
    )

    heavy_users = users.filter(needs_next_page).select("user_id", "b_u")
    pages = materialize(
        _taken(
            lookup_join(ratings, user_id=heavy_users).filter("b_u IS NOT NULL"),
            ranked,
            "b_u",
        )
    )
    next_pages = pages.filter(needs_next_page).selectExpr(
        "user_id", "b_u", "page + 1 AS page"
    )
    candidate_pages = pages.filter("page = 0").unionByName(
        next_pages.join(pages.drop("b_u"), ["user_id", "page"], "left").fillna(
            0, ["taken"]
        )
    )
    place = row_number().over(Window.partitionBy("user_id").orderBy("slot"))
    heavy_slots = (
        _find_free_slots(candidate_pages, k)
        .select("user_id", "b_u", place.alias("place"), "slot")
        .filter(col("place") <= k)
    )

    top_k = (
        lookup_join(regular_slots, slot=first_page)
        .unionByName(lookup_join(heavy_slots, slot=ranked))
        .filter("movie_id IS NOT NULL")
    )
    prediction = double(baseline.mu) + col("b_i") + col("b_u")
    return top_k.select("user_id", "place", "movie_id", prediction.alias("prediction"))


def evaluate_recommendations(
    development: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Evaluate each of the ``RANKING_METHODS``, fitted on the development set, against liked movies in the holdout.

    Only the ``n_users`` with at least one liked movie are evaluated. ``n_hits`` counts the liked movies in their
    recommendations, and ``n_movies`` the distinct movies recommended to them. Precision, recall and normalized
    discounted cumulative gain (NDCG) are averaged over these users.
    """
    liked = holdout.filter(col("rating") >= MIN_LIKED_RATING).select(
        *RATING_KEY_COLUMNS, lit(True).alias("is_hit")
    )
    eval_users = materialize(liked.groupBy("user_id").agg(count("*").alias("n_liked")))
    n_users = lit(eval_users.count()).cast("bigint")
    baseline = fit_baseline(development)
    baseline = replace(
        baseline,
        users=materialize(baseline.users.join(eval_users, "user_id", "left_semi")),
    )
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(place + 1) for place in range(1, k + 1)))
    )

    def mean_over_users(hit_weight: Column) -> Column:
        return try_divide(
            coalesce(F.sum(when(col("is_hit"), hit_weight)), lit(0.0)), n_users
        )

    def evaluate_method(method: str) -> DataFrame:
        recommendations = recommend_top_k(
            development, movies, baseline, k, RANKING_METHODS[method]
        )
        ndcg_weight = (
            1
            / log2(col("place") + 1)
            / get(ideal_dcg, least("n_liked", lit(k)).cast("int") - 1)
        )
        labeled = recommendations.join(liked, RATING_KEY_COLUMNS, "left").join(
            eval_users, "user_id"
        )
        return labeled.agg(
            lit(method).alias("method"),
            n_users.alias("n_users"),
            count("is_hit").alias("n_hits"),
            count_distinct("movie_id").alias("n_movies"),
            mean_over_users(lit(1 / k)).alias("mean_precision"),
            mean_over_users(1 / col("n_liked")).alias("mean_recall"),
            mean_over_users(ndcg_weight).alias("mean_ndcg"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            movies.sparkSession,
            *(partial(evaluate_method, name) for name in RANKING_METHODS),
        ),
    )


def _taken(ratings: DataFrame, ranked: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return a bitmask ``taken`` of rated movies for each user and each page on which they rated a movie."""
    return (
        lookup_join(ratings, movie_id=ranked.select("movie_id", "slot"))
        .filter("slot IS NOT NULL")
        .groupBy("user_id", *extra_group_cols, expr(f"slot div {PAGE_SIZE} AS page"))
        .agg(expr(f"bit_or(shiftleft(1L, int(slot % {PAGE_SIZE}))) AS taken"))
    )


def _find_free_slots(pages: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` slots of each page whose ``taken`` bit is unset, with their zero-based index ``nth``."""
    bits_needed = f"least({PAGE_SIZE}, {k} + bit_count(taken))"
    free_bits = f"slice(filter(sequence(0, {bits_needed} - 1), bit -> getbit(taken, bit) = 0), 1, {k})"
    exploded = pages.selectExpr("*", f"posexplode({free_bits}) AS (nth, bit)")
    return exploded.withColumn("slot", expr(f"page * {PAGE_SIZE} + bit"))
