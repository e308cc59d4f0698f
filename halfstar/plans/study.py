"""Shared stages of a modeling study, each evaluated lazily and at most once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from halfstar.concurrency import run_concurrently, synchronized_cached_property
from halfstar.functions.dates import round_to_week
from halfstar.functions.measures import double, rmse
from halfstar.models.additive import AdditiveModel, ModelFit
from halfstar.models.penalties import (
    get_best_penalty,
    movie_penalty_curve,
    user_penalty_curve,
)
from halfstar.models.scoring import Scorer
from halfstar.models.sides import MovieSplitTotals, movie_sides
from halfstar.operators.splits import split_holdout, subset, train_and_test_rows
from halfstar.parameters import ModelParameters, SplitParameters
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_ratings,
    table_path,
)
from halfstar.storage.stages import Stages


class Study:
    """A modeling workflow that splits ratings into development and holdout sets, and development into train and test.

    Model selection uses the train and test sets. The final model is fitted on the full development set, and the
    holdout is used only to evaluate it. Splits, models, tuning curves and scores are persisted in ``stages``, whose
    fingerprint identifies the inputs.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        stages: Stages,
        parameters: ModelParameters = ModelParameters(),
        splits: SplitParameters = SplitParameters(),
    ) -> None:
        self.ratings = ratings.select(RATING_COLUMNS)
        self.movies = movies
        self.spark = stages.spark
        self.parameters = parameters
        self.splits = splits
        self._stages = stages
        self._outer = stages.given(
            holdout_share=splits.holdout_share, holdout_seed=splits.holdout_seed
        )
        self._inner = self._outer.given(
            test_share=splits.test_share, test_seed=splits.test_seed
        )
        self._final = self._outer.given(parameters=parameters)
        self.results = self._inner.given(parameters=parameters)

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        parameters: ModelParameters = ModelParameters(),
        splits: SplitParameters = SplitParameters(),
    ) -> "Study":
        """Create a study from the ratings and movies tables, persisted in ``output_dir`` or, by default, in scratch."""
        stages = (
            create_stages_for_tables(spark, data_dir, output_dir)
            if output_dir
            else Stages.temporary(spark)
        )
        return cls(
            read_ratings(spark, data_dir),
            read_movies(spark, data_dir),
            stages,
            parameters,
            splits,
        )

    def with_parameters(self, parameters: ModelParameters) -> "Study":
        """Return a study with the given model parameters that reuses this one's persisted split and tuning curves."""
        return Study(self.ratings, self.movies, self._stages, parameters, self.splits)

    @synchronized_cached_property
    def _split(self) -> DataFrame:
        return self._outer.table(
            "split", lambda: split_holdout(self.ratings, self.splits)
        )

    @property
    def development(self) -> DataFrame:
        return subset(self._split, "development")

    @property
    def holdout(self) -> DataFrame:
        return subset(self._split, "holdout")

    @synchronized_cached_property
    def train_and_test(self) -> DataFrame:
        """The development set with an ``is_test`` flag.

        Models only need weekly granularity, so ``rated_at`` is rounded to the week, which takes far less space.
        """
        return train_and_test_rows(_round_to_weeks(self.development), self.splits)

    @property
    def train(self) -> DataFrame:
        return self.train_and_test.filter("NOT is_test").drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.train_and_test.filter("is_test").drop("is_test")

    @synchronized_cached_property
    def movie_sides(self) -> MovieSplitTotals:
        return movie_sides(self.train_and_test)

    @synchronized_cached_property
    def movie_penalty_curve(self) -> DataFrame:
        return self._inner.table(
            "movie_penalty_curve", lambda: movie_penalty_curve(self.movie_sides)
        )

    @synchronized_cached_property
    def movie_penalty(self) -> float:
        return get_best_penalty(self.movie_penalty_curve)

    @synchronized_cached_property
    def user_penalty_curve(self) -> DataFrame:
        return self._inner.table(
            "user_penalty_curve",
            lambda: user_penalty_curve(
                self.train_and_test, self.movie_sides, self.movie_penalty
            ),
        )

    @synchronized_cached_property
    def user_penalty(self) -> float:
        return get_best_penalty(self.user_penalty_curve)

    @synchronized_cached_property
    def tuned_fit(self) -> ModelFit:
        """The model fit on the train set, using the tuned penalties."""
        tuned_parameters = replace(
            self.parameters,
            movie_penalty=self.movie_penalty,
            user_penalty=self.user_penalty,
        )
        return ModelFit(
            self.train, self.movies, tuned_parameters, self._inner.within("tuned_model")
        )

    @synchronized_cached_property
    def tuned_scorer(self) -> Scorer:
        return Scorer(self.tuned_fit.model, self.movies, like_fitted=True)

    @synchronized_cached_property
    def final_model(self) -> AdditiveModel:
        """The model fitted on the development set with the study's parameters."""
        return ModelFit(
            self.development, self.movies, self.parameters, self._outer.within("model")
        ).model

    @synchronized_cached_property
    def final_scorer(self) -> Scorer:
        return Scorer(self.final_model, self.movies, like_fitted=True)

    @synchronized_cached_property
    def holdout_predictions(self) -> DataFrame:
        """All holdout ratings with the final model's terms; ``prediction`` is null if any term is missing."""
        holdout, _ = run_concurrently(
            self.spark, lambda: self.holdout, lambda: self.final_model
        )
        return self._final.table(
            "predictions", lambda: self.final_scorer.predict(holdout)
        )

    @synchronized_cached_property
    def holdout_score(self) -> DataFrame:
        """One row with the development and holdout counts, the development mean, and the RMSE of the scored rows."""
        predictions = self.holdout_predictions

        def compute_metrics() -> DataFrame:
            return predictions.agg(
                lit(self.final_scorer.n_fitted).cast("bigint").alias("n_development"),
                count("*").alias("n_holdout"),
                count("prediction").alias("n_scored"),
                double(self.final_scorer.mu).alias("mu"),
                rmse(expr("rating - prediction")).alias("rmse"),
            )

        return self._final.table("score", compute_metrics)


class PenaltyStudy(Study):
    """A study that only tunes the movie and user penalties, so it drops ``rated_at`` before the train/test split."""

    @synchronized_cached_property
    def train_and_test(self) -> DataFrame:
        return train_and_test_rows(self.development.drop("rated_at"), self.splits)


class WeeklyStudy(Study):
    """A study whose results need no exact timestamps, so development and holdout are also stored rounded to the week."""

    @synchronized_cached_property
    def _split(self) -> DataFrame:
        return self._outer.table(
            "weekly_split",
            lambda: _round_to_weeks(split_holdout(self.ratings, self.splits)),
        )


def create_stages_for_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Stages:
    """Create stages that are invalidated when the ratings or movies table changes."""
    return Stages.for_inputs(
        spark,
        output_dir,
        table_path(data_dir, "ratings"),
        table_path(data_dir, "movies"),
    )


def _round_to_weeks(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn(
        "rated_at", round_to_week("rated_at").cast("timestamp_ntz")
    )
