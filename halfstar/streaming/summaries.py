"""Incremental streaming aggregations. Each stores counts and sums, so a late event is simply added to its group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from halfstar.functions.dates import round_to_week
from halfstar.functions.measures import rating_rate
from halfstar.models.additive import load_model
from halfstar.models.effects import add_movie_effects
from halfstar.models.scoring import Scorer
from halfstar.operators.totals import add_up, count_and_sum_by
from halfstar.parameters import AS_OF_YEAR, MOVIE_PENALTY
from halfstar.storage.log import CompactionPolicy
from halfstar.streaming.feed import RatingEventJob
from halfstar.streaming.job import update


class WeeklyMeans(RatingEventJob):
    """Maintains the rating count and mean rating per week."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.weeks = self.table(
            "weekly_means", "week date, n bigint, total double, mean_rating double"
        )

    def take(self, events: DataFrame, tag: str) -> None:
        batch_totals = count_and_sum_by(events, round_to_week("rated_at").alias("week"))

        def merge_batch(current: DataFrame) -> DataFrame:
            totals = add_up(
                current.select(batch_totals.columns).unionByName(batch_totals), "week"
            )
            return totals.withColumn("mean_rating", expr("total / n"))

        update(self.weeks, tag, merge_batch)

    def result(self) -> DataFrame:
        return self.weeks.latest().drop("total")


class MovieEffects(RatingEventJob):
    """Maintains per-movie count, mean, regularized effect and rating rate. All effects change with the global mean."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        movies: DataFrame,
        penalty: float = MOVIE_PENALTY,
        as_of_year: int = AS_OF_YEAR,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.movies = movies
        self.penalty = penalty
        self.as_of_year = as_of_year
        self.effects = self.table(
            "movie_effects",
            "movie_id bigint, n bigint, total double, mean_rating double, b_i double, rate double",
        )

    def take(self, events: DataFrame, tag: str) -> None:
        batch_totals = count_and_sum_by(events, "movie_id")

        def merge_batch(current: DataFrame) -> DataFrame:
            totals = add_up(
                current.select(batch_totals.columns).unionByName(batch_totals),
                "movie_id",
            )
            return (
                add_movie_effects(totals, self.penalty)
                .join(self.movies, "movie_id", "left")
                .withColumn("rate", rating_rate(self.as_of_year))
                .selectExpr(
                    *batch_totals.columns, "total / n AS mean_rating", "b_i", "rate"
                )
            )

        update(self.effects, tag, merge_batch)

    def result(self) -> DataFrame:
        return self.effects.latest().drop("total")


class ModelMonitor(RatingEventJob):
    """Scores incoming ratings with a saved model and tracks its weekly coverage, bias and RMSE."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        movies: DataFrame,
        model_dir: str,
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ) -> None:
        super().__init__(spark, inbox, output_dir, compaction_policy)
        self.scorer = Scorer(load_model(spark, model_dir), movies)
        self.scored_events = self.log("scored_events")
        totals_schema = (
            "n_events bigint, n_complete bigint, total double, squares double"
        )
        self.weeks = self.table(
            "weekly_errors",
            f"week date, {totals_schema}, mean_error double, rmse double",
        )

    def take(self, events: DataFrame, tag: str) -> None:
        scored = self.scorer.predict(events, missing_as_zero=True)
        scored = scored.withColumns(
            {"week": round_to_week("rated_at"), "error": expr("rating - prediction")}
        )
        batch_metrics = self.scored_events.append_once(scored, tag).selectExpr(
            "week",
            "1L AS n_events",
            "bigint(complete) AS n_complete",
            "error AS total",
            "error * error AS squares",
        )

        def merge_batch(current: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(column).alias(column)
                for column in batch_metrics.drop("week").columns
            )
            totals = (
                current.select(batch_metrics.columns)
                .unionByName(batch_metrics)
                .groupBy("week")
                .agg(*sum_exprs)
            )
            return totals.selectExpr(
                "*",
                "total / n_events AS mean_error",
                "sqrt(squares / n_events) AS rmse",
            )

        update(self.weeks, tag, merge_batch)

    def result(self) -> DataFrame:
        return self.weeks.latest().drop("total", "squares")
