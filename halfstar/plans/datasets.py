"""Build the development, holdout, train and test datasets from raw files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from halfstar.concurrency import run_concurrently, memoize
from halfstar.operators.joins import join_movie_details
from halfstar.operators.splits import split_holdout, split_train_test, subset
from halfstar.parameters import SplitParameters
from halfstar.plans.checks import require
from halfstar.plans.ingest import Delivery, ingest
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages

# Filters for the subsets of development. A rating is dropped unless its movie appears in both train and test.
INNER_SPLIT_FILTERS = {
    "train": "kept AND NOT is_test",
    "test": "kept AND is_test",
    "dropped": "NOT kept",
}


def prepare_datasets(
    spark: SparkSession,
    ratings_dir: str,
    movies_dir: str,
    output_dir: str,
    splits: SplitParameters = SplitParameters(),
) -> DataFrame:
    """Write and verify development, holdout, train and test with movie details; return each rating's ``subset``."""
    stages = Stages.for_inputs(spark, output_dir, ratings_dir, movies_dir)
    with scratch_scope(spark):
        delivery = ingest(stages, ratings_dir, movies_dir)
        datasets = _write_datasets(
            delivery, stages.given(splits=splits).within("datasets"), splits
        )
    labelled_df = reduce(
        DataFrame.unionByName,
        (
            datasets[name].select(
                *RATING_KEY_COLUMNS, "rating", lit(name).alias("subset")
            )
            for name in ("holdout", *INNER_SPLIT_FILTERS)
        ),
    )
    verify_datasets(
        delivery.ratings, labelled_df, datasets["development"], datasets["holdout"]
    )
    return labelled_df


def verify_datasets(
    ratings: DataFrame,
    labelled_df: DataFrame,
    development: DataFrame,
    holdout: DataFrame,
) -> None:
    """Raise unless every rating has exactly one label and every holdout user and movie appears in development."""

    def find_unseen_keys(key: str) -> DataFrame:
        keys_df = development.select(key, lit(True).alias("seen")).union(
            holdout.select(key, lit(False))
        )
        return (
            keys_df.groupBy(key).agg(bool_or("seen").alias("seen")).filter("NOT seen")
        )

    signed_counts = ratings.select(*RATING_KEY_COLUMNS, lit(1).alias("balance")).union(
        labelled_df.select(*RATING_KEY_COLUMNS, lit(-1))
    )
    violations = {
        "a rating is lost or on two sides": signed_counts.groupBy(*RATING_KEY_COLUMNS)
        .agg(F.sum("balance").alias("n"))
        .filter("n <> 0"),
        "a holdout user is missing from development": find_unseen_keys("user_id"),
        "a holdout movie is missing from development": find_unseen_keys("movie_id"),
    }
    check_results = run_concurrently(
        ratings.sparkSession, *(df.isEmpty for df in violations.values())
    )
    for message, passed in zip(violations, check_results):
        require(passed, message)


def _write_datasets(
    delivery: Delivery, stages: Stages, splits: SplitParameters
) -> dict[str, DataFrame]:
    """Split only the rating columns, then join the movie details as each dataset is written."""
    datasets: dict[str, DataFrame] = {}
    get_holdout_split = memoize(
        lambda: split_holdout(delivery.ratings.select(RATING_COLUMNS), splits)
    )
    get_train_test_split = memoize(
        lambda: split_train_test(datasets["development"].select(RATING_COLUMNS), splits)
    )

    def build_dataset(name: str) -> DataFrame:
        df = (
            get_train_test_split().filter(INNER_SPLIT_FILTERS[name])
            if name in INNER_SPLIT_FILTERS
            else subset(get_holdout_split(), name)
        )
        return join_movie_details(df.select(RATING_COLUMNS), delivery.movies)

    for names in (("development", "holdout"), INNER_SPLIT_FILTERS):
        write_tasks = (
            partial(stages.table, name, partial(build_dataset, name)) for name in names
        )
        datasets.update(zip(names, run_concurrently(stages.spark, *write_tasks)))
    return datasets
