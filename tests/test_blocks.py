"""Tests for the shuffle and write volume of model fits over user blocks. All ratings are synthetic."""

import numpy as np
import pytest
from halfstar.models.joint import fit_jointly
from tests.support import measured_stages

N_USERS, PER_USER = 10_000, 4

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_ratings(spark, n_movies):
    movie_id_expr = f"id div {N_USERS} + {PER_USER} * pmod(hash(id), {n_movies // PER_USER}) AS movie_id"
    columns = (
        f"id % {N_USERS} AS user_id",
        movie_id_expr,
        "1D + pmod(hash(id, 1), 5) AS rating",
    )
    return spark.range(0, N_USERS * PER_USER, 1, 4).selectExpr(*columns)


def count_shuffled_and_written_rows(spark, fit_fn):
    with measured_stages(spark) as stages:
        fit_fn()
    return sum(stage.shuffled_rows + stage.written_rows for stage in stages)


def test_joint_fit_iteration_does_not_shuffle_or_write_ratings_when_broadcast_is_disabled(
    spark, as_if_large
):
    def count_io_rows(iterations):
        return count_shuffled_and_written_rows(
            spark,
            lambda: fit_jointly(
                make_ratings(spark, 20), tolerance=0, max_iterations=iterations
            ),
        )

    assert 0 < count_io_rows(2) - count_io_rows(1) < N_USERS / 2
