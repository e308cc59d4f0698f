"""Per-movie and per-user totals of the train and test splits: sufficient statistics for most test scores.

If a model predicts one value for all test ratings of a key, its squared error depends only on their count, sum and
sum of squares. One pass over the ratings is therefore enough to evaluate any number of such models and penalties.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from halfstar.functions.measures import double, regularized_effect
from halfstar.operators.joins import lookup_join
from halfstar.storage.scratch import materialize

TEST_TOTAL_COLUMNS = ["n_test", "test_total", "test_squares"]
SPLIT_TOTAL_COLUMNS = ["n", "total", *TEST_TOTAL_COLUMNS]


def split_total_aggregates(value_expr: str) -> list[Column]:
    """Build the ``SPLIT_TOTAL_COLUMNS`` aggregates: a value's count and sum per split, and its test sum of squares."""
    return [
        F.expr("count_if(NOT is_test) AS n"),
        F.expr(f"sum(if(is_test, NULL, {value_expr})) AS total"),
        F.expr("count_if(is_test) AS n_test"),
        F.expr(f"sum(if(is_test, {value_expr}, NULL)) AS test_total"),
        F.expr(
            f"sum(if(is_test, ({value_expr}) * ({value_expr}), NULL)) AS test_squares"
        ),
    ]


@dataclass(frozen=True)
class MovieSplitTotals:
    """The train mean ``mu`` and the ``SPLIT_TOTAL_COLUMNS`` of the ratings of each movie present in both splits.

    ``totals`` also has ``first_test_rating``, the movie's test rating with the lowest user id.
    """

    mu: Column
    totals: DataFrame

    def shrunk_mean(self, penalty: float) -> Column:
        """Return the regularized movie prediction ``mu + b_i``."""
        return self.mu + regularized_effect(penalty, self.mu)


def movie_sides(ratings: DataFrame) -> MovieSplitTotals:
    """Aggregate ratings with an ``is_test`` column by movie, dropping movies that appear in only one split."""
    first_test_rating = F.expr(
        "min_by(rating, if(is_test, user_id, NULL)) AS first_test_rating"
    )
    totals = ratings.groupBy("movie_id").agg(
        *split_total_aggregates("rating"), first_test_rating
    )
    totals = materialize(totals.filter("n > 0 AND n_test > 0"))
    return MovieSplitTotals(
        double(totals.selectExpr("sum(total) / sum(n)").first()[0]), totals
    )


def compute_user_split_totals(
    ratings: DataFrame, movie_totals: MovieSplitTotals, movie_penalties: list[float]
) -> DataFrame:
    """Return the ``SPLIT_TOTAL_COLUMNS`` of ``rating - mu - b_i`` for each user present in both splits.

    The totals are in the array column ``sides``, with one struct per movie penalty.
    """
    effects = movie_totals.totals.select(
        "movie_id",
        col("n").alias("movie_n"),
        regularized_effect(0, movie_totals.mu).alias("plain"),
    )
    residual_exprs = [
        f"centred - plain * movie_n / (movie_n + {float(penalty)}D)"
        for penalty in movie_penalties
    ]
    return (
        lookup_join(ratings, movie_id=effects)
        .filter("movie_n IS NOT NULL")
        .withColumn("centred", col("rating") - movie_totals.mu)
        .selectExpr(
            "user_id",
            "is_test",
            *(
                f"{expr} AS residual_{index}"
                for index, expr in enumerate(residual_exprs)
            ),
        )
        .groupBy("user_id")
        .agg(
            array(
                *(
                    struct(*split_total_aggregates(f"residual_{index}"))
                    for index in range(len(residual_exprs))
                )
            ).alias("sides")
        )
        .filter("sides[0].n > 0 AND sides[0].n_test > 0")
    )
