import re

from pyspark.sql.functions import expr, spark_partition_id

from halfstar.operators.joins import (
    Salting,
    as_counted_table,
    lookup_join,
    outer_join,
    repeated_lookup,
)
from halfstar.storage import sizes
from halfstar.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    measured_stages,
    get_physical_plan,
    session_settings,
)


def make_skewed_df(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, 24_000, 1, 32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def squares(spark):
    return materialize(spark.range(5000).selectExpr("id AS key", "id * id AS square"))


def test_lookup_join_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(lookup_join(make_skewed_df(spark), key=squares(spark)))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lookup_join_with_large_table_matches_left_join(spark, as_if_large):
    skewed_df = make_skewed_df(spark)
    lookup_df = squares(spark)
    joined_df = lookup_join(skewed_df, key=lookup_df)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(make_skewed_df(spark), key=squares(spark))
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_repeated_lookup_shuffles_only_lookup_table(spark, as_if_large):
    skewed_df = make_skewed_df(spark)
    lookup_df = squares(spark)
    with repeated_lookup(skewed_df, "key") as join_with:
        assert_same_rows(
            join_with(lookup_df).collect(),
            skewed_df.join(lookup_df, "key", "left").collect(),
        )
        plan_nodes = re.findall(
            r"- (Exchange|InMemoryTableScan|Scan parquet)",
            get_physical_plan(join_with(lookup_df.limit(10))),
        )
    assert plan_nodes[0] == "InMemoryTableScan"


def test_salt_count_depends_on_key_frequency_even_with_many_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salting = Salting.of(make_skewed_df(spark), "key")
    # Key 7 has 8001 rows, so it gets 81 salts; every other lookup key matches at most one row.
    assert salting.copies(squares(spark)).count() == 5000 + 80
    assert (
        salting.spread(make_skewed_df(spark))
        .filter("key = 7")
        .select("_salt")
        .distinct()
        .count()
        == 32
    )


def test_lookup_join_with_precomputed_counts_skips_skew_detection_scan(
    spark, as_if_large
):
    fail_on_read_df = spark.range(10).selectExpr(
        "if(id < 0, id, raise_error('read too early')) AS key"
    )
    lookup_df = as_counted_table(
        squares(spark).withColumn("n", expr("if(key = 7, 8000, 1)"))
    )
    assert lookup_join(fail_on_read_df, key=lookup_df).columns == ["key", "square"]
    skewed_df = make_skewed_df(spark)
    assert_same_rows(
        lookup_join(skewed_df, key=lookup_df).collect(),
        skewed_df.join(squares(spark), "key", "left").collect(),
    )


def test_size_checks_do_not_treat_highly_compressed_table_as_small(spark, tmp_path):
    spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "repeat('x', 10000) AS title"
    ).write.parquet(f"{tmp_path}/movies")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2**20
    large_df = spark.read.parquet(f"{tmp_path}/movies")
    assert not sizes.fits_in_broadcast(large_df) and not sizes.fits_in_one_partition(
        large_df
    )
    assert sizes.fits_in_broadcast(
        large_df.select("id")
    ) and sizes.fits_in_one_partition(large_df.select("id"))


def test_outer_join_with_small_side_avoids_shuffle(spark):
    existing_df = spark.range(4000, 9000).selectExpr("id AS key", "-id AS negative")
    joined_df = outer_join(existing_df, squares(spark), ["key"])
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), existing_df.join(squares(spark), "key", "full").collect()
    )


def test_outer_join_with_large_side_shuffles_few_existing_rows(spark, monkeypatch):
    monkeypatch.setattr(
        "halfstar.operators.joins.fits_in_broadcast",
        lambda df: "square" not in df.columns,
    )
    existing_df = spark.range(4000, 54_000).selectExpr(
        "nullif(id, 4500) AS key", "-id AS negative"
    )
    incoming_df = squares(spark)
    with measured_stages(spark) as stages:
        rows = outer_join(existing_df, incoming_df, ["key"]).collect()
    assert sum(stage.shuffled_rows for stage in stages) < 20_000
    assert_same_rows(rows, existing_df.join(incoming_df, "key", "full").collect())
