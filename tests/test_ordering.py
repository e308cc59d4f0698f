import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from halfstar.operators.ordering import (
    FEW_VALUES,
    compute_exact_quantiles,
    add_row_numbers,
    add_running_sums,
    top_k_with_ties,
)
from halfstar.sources.tables import create_local_table
from tests.support import assert_same_rows


def test_running_sums_across_range_partitions_match_window_sum(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id % 10 < 8, 0, id % 10) AS series", "xxhash64(id) AS at", "id % 7 AS n"
    )
    window_sum = F.sum("n").over(Window.partitionBy("series").orderBy("at"))
    result_df = add_running_sums(df, ["at"], {"so_far": col("n")}, by=["series"])
    assert_same_rows(result_df.collect(), df.withColumn("so_far", window_sum).collect())


def test_row_numbers_follow_descending_order_with_tiebreaker(spark, as_if_large):
    df = spark.range(1000).selectExpr("id", "id div 400 AS score")
    numbered_rows = (
        add_row_numbers(df, [desc("score"), "id"], "number").orderBy("number").collect()
    )
    assert [row.number for row in numbered_rows] == list(range(1, 1001))
    assert [row.id for row in numbered_rows] == [
        *range(800, 1000),
        *range(400, 800),
        *range(400),
    ]


def test_top_k_includes_all_ties_at_cutoff(spark):
    scores = create_local_table(
        spark, [(9,), (8,), (8,), (5,), (5,), (2,), (None,)], "n bigint"
    )
    assert_same_rows(
        top_k_with_ties(scores, "n", 4).collect(),
        [(9, 1), (8, 2), (8, 2), (5, 4), (5, 4)],
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 3 * FEW_VALUES])
def test_quantiles_are_exact_for_low_and_high_cardinality(
    spark, as_if_large, n_distinct
):
    rng = random.Random(n_distinct)
    values = [rng.randrange(n_distinct) / 7 for _ in range(2 * n_distinct + 2)]
    probabilities = [Fraction(quartile, 4) for quartile in range(5)]
    quantiles = np.quantile(values, [float(p) for p in probabilities]).tolist()
    df = create_local_table(spark, [*zip(values), (None,)], "value double")
    assert_same_rows(
        compute_exact_quantiles(df, "value", probabilities),
        [(q, sum(v <= q for v in values)) for q in quantiles],
    )
