import hashlib
import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, lit

from halfstar.functions.draws import seeded_hash
from halfstar.operators import sampling
from halfstar.operators.splits import (
    mark_test_rows,
    compute_rating_bands,
    split_holdout,
    split_holdout_by_hash,
)
from halfstar.parameters import SplitParameters
from halfstar.queries.splits import approx_stable_holdout, bootstrap_movie_resamples
from halfstar.sources.tables import read_rating_values, create_local_table
from halfstar.storage import scratch
from tests.support import assert_same_rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def make_user_ratings(*counts):
    return [
        (user, movie, 3.0)
        for user, count in enumerate(counts)
        for movie in range(count)
    ]


def reference_sample(rows, fraction):
    by_user = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: hashlib.md5(f"9:{row[0]}:{row[1]}".encode()).hexdigest()
    ):
        by_user[row[0]].append(row)
    return [
        (*row, i < math.ceil(fraction * len(group)))
        for group in by_user.values()
        for i, row in enumerate(group)
    ]


def run_sample(spark, rows, fraction):
    df = create_local_table(spark, rows, RATINGS_SCHEMA)
    return sampling.mark_stratified_sample(
        df, "user_id", seeded_hash(9, "user_id", "movie_id"), fraction
    ).collect()


def test_stratified_sample_selects_lowest_hashes_with_skewed_user(spark, as_if_large):
    rows = make_user_ratings(3 * sampling.LARGE_GROUP_ROWS, 1, 40, 700)
    assert_same_rows(
        run_sample(spark, rows, Fraction(1, 5)), reference_sample(rows, Fraction(1, 5))
    )


def test_stratified_sample_widens_brackets_that_miss_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(sampling, "LARGE_GROUP_ROWS", 50)
    monkeypatch.setattr(sampling, "BRACKET_DEVIATIONS", 0.05)
    monkeypatch.setattr(scratch, "FEW_ROWS", 3)
    rows = make_user_ratings(*range(45, 400, 35))
    assert_same_rows(
        run_sample(spark, rows, Fraction(7, 100)),
        reference_sample(rows, Fraction(7, 100)),
    )


def test_per_user_test_quota_is_rounded_up(spark):
    marked = mark_test_rows(
        create_local_table(
            spark, make_user_ratings(1, 5, 6, 15) + [(0, 9, None)], RATINGS_SCHEMA
        )
    )
    quotas = marked.groupBy("user_id").agg(count_if("is_test"))
    assert_same_rows(quotas.collect(), [(0, 1), (1, 1), (2, 2), (3, 3)])


def test_empty_rating_bands_are_omitted(spark):
    ratings = create_local_table(spark, [(1, 1, 1.0), (1, 2, 5.0)], RATINGS_SCHEMA)
    assert compute_rating_bands(ratings) == [(1, 1.0, 2.0, 1), (2, 4.0, 5.0, 1)]


def test_holdout_depends_on_seed_but_not_row_order(spark, sample_dir):
    ratings = read_rating_values(spark, sample_dir)
    split = split_holdout(ratings).collect()
    assert_same_rows(split_holdout(ratings.repartition(5, "movie_id")).collect(), split)
    assert set(
        split_holdout(ratings, SplitParameters(holdout_seed=2)).collect()
    ) != set(split)


def test_stable_holdout_is_about_ten_percent_of_each_large_group(spark, sample_dir):
    split = approx_stable_holdout(spark, sample_dir)
    grouped = split.groupingSets(
        [[], ["rating"], ["movie_id"], ["user_id"]], "rating", "movie_id", "user_id"
    )
    for row in grouped.agg(
        F.count("*").alias("n"), expr("count_if(subset = 'holdout') AS held")
    ).collect():
        assert abs(row.held - row.n / 10) <= 1.5 * math.sqrt(row.n) + 2


def test_hash_split_assignments_are_stable_as_archive_grows(spark, sample_dir):
    ratings = read_rating_values(spark, sample_dir)
    initial_split = split_holdout_by_hash(
        ratings.filter("rating > 3").withColumn("rating", lit(1.0))
    )
    assert (
        initial_split.drop("rating")
        .exceptAll(split_holdout_by_hash(ratings).drop("rating"))
        .isEmpty()
    )


def test_resamples_are_full_sized_and_independent(spark, as_if_large):
    n = 5000
    sample_sizes = defaultdict(int)
    oob_ids = defaultdict(set)
    for row in sampling.bootstrap_resample(spark.range(n), "id", resamples=6).collect():
        sample_sizes[row.replicate] += row.times_drawn
        if not row.times_drawn:
            oob_ids[row.replicate].add(row.id)
    assert sample_sizes == dict.fromkeys(range(1, 7), n)
    assert all(abs(len(ids) - 0.368 * n) < 2 * math.sqrt(n) for ids in oob_ids.values())
    assert all(
        abs(len(a & b) - 0.135 * n) < 2 * math.sqrt(n)
        for a, b in combinations(oob_ids.values(), 2)
    )


def test_movie_resamples_do_not_depend_on_row_order(spark, sample_dir):
    resamples = bootstrap_movie_resamples(spark, sample_dir).collect()
    movies = (
        read_rating_values(spark, sample_dir)
        .select("movie_id")
        .distinct()
        .orderBy(desc("movie_id"))
    )
    assert len(resamples) == 25 * movies.count()
    reordered = sampling.bootstrap_resample(movies, "movie_id").collect()
    assert_same_rows(resamples, [(*row, not row.times_drawn) for row in reordered])
