"""The six-term additive rating model.

    rating = mu + b_i(movie) + b_u(user) + b_r(ratings per year of the movie) + b_d(week) + b_g(genre combination)

Each term is fitted once, in that order, on the residuals of the preceding terms. A rating with a missing term, such as
one without a timestamp, is excluded from fitting the later terms.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from halfstar.concurrency import synchronized_cached_property
from halfstar.functions.dates import round_to_week
from halfstar.functions.measures import double, rating_rate
from halfstar.models.effects import Baseline, fit_movie_effects, fit_user_effects
from halfstar.models.trends import fill_weeks
from halfstar.operators.joins import (
    CountedTable,
    as_counted_table,
    lookup_join,
    streamed_lookup_join,
)
from halfstar.operators.totals import add_up, coalesce_for_aggregation, count_and_sum_by
from halfstar.parameters import ModelParameters
from halfstar.smoothing.axis import join_smoothed_values, build_axis
from halfstar.smoothing.neighbours import (
    get_best_neighbour_count,
    compute_knn_means,
    tune_neighbours,
)
from halfstar.sources.tables import (
    RATING_KEY_COLUMNS,
    create_local_table,
    drop_null_ratings,
)
from halfstar.storage.scratch import materialize
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable

# Maps each term's table name to its key column and effect column.
TERMS = {
    "mu": (None, "mu"),
    "movie": ("movie_id", "b_i"),
    "user": ("user_id", "b_u"),
    "rate": ("movie_id", "b_r"),
    "week": ("week", "b_d"),
    "genres": ("genres", "b_g"),
}

# The manifest stores a saved model's parameters and the tag of each of its tables, both as JSON.
MANIFEST_SCHEMA = "parameters string, tags string"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: one table per term in ``TERMS``, and its parameters including the selected neighbour counts.

    Every table has a column ``n`` with the number of ratings per key. The week table covers every week from the first
    fitted week to the last; weeks without ratings have ``n = 0`` and a null ``mean_residual``, but do have an effect.
    """

    parameters: ModelParameters
    tables: dict[str, DataFrame]

    def effects(self) -> DataFrame:
        """Return all fitted effects as rows of ``term``, ``term_key``, ``n`` and ``effect``."""
        term_dfs = []
        for term, (key_col, effect_col) in TERMS.items():
            key_expr = f"string({key_col})" if key_col else "''"
            columns = (
                f"'{term}' AS term",
                f"{key_expr} AS term_key",
                "n",
                f"{effect_col} AS effect",
            )
            term_dfs.append(self.tables[term].filter("n > 0").selectExpr(*columns))
        return reduce(DataFrame.unionByName, term_dfs)


class ModelFit:
    """Fits the model lazily: each term is fitted on first access and checkpointed in ``stages``.

    A checkpoint with the same inputs and parameters is reused, so an interrupted fit can resume. The fingerprint of
    ``stages`` must identify ``ratings`` and ``movies``. A full fit counts the ratings and scans them four times, but
    never writes them out.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        parameters: ModelParameters = ModelParameters(),
        stages: Stages | None = None,
    ) -> None:
        self.ratings = drop_null_ratings(ratings).select(
            "user_id", "movie_id", "rating", "rated_at"
        )
        self.movies = movies
        self.parameters = parameters
        self._stages = _build_term_stages(
            stages or Stages.temporary(ratings.sparkSession), parameters
        )

    @synchronized_cached_property
    def model(self) -> AdditiveModel:
        """The model with all six terms fitted. The manifest is written last and commits it for ``load_model``."""
        tables = {
            "mu": self.mean,
            "movie": self.movie_effects,
            "user": self.user_effects,
            "rate": self.rate_effects,
            "week": self.week_effects,
            "genres": self.genre_effects,
        }
        tuned_parameters = replace(
            self.parameters,
            rate_neighbours=(self.k_rate,),
            week_neighbours=(self.k_week,),
        )
        tags = {term: stages.fingerprint for term, stages in self._stages.items()}
        manifest = [(json.dumps(asdict(tuned_parameters)), json.dumps(tags))]
        self._stages["genres"].table(
            "manifest",
            lambda: create_local_table(
                self.ratings.sparkSession, manifest, MANIFEST_SCHEMA
            ),
        )
        return AdditiveModel(tuned_parameters, tables)

    @synchronized_cached_property
    def mean(self) -> DataFrame:
        agg_exprs = ("coalesce(sum(n), 0) AS n", "sum(total) / sum(n) AS mu")
        return self._store("mu", lambda: self._movie_totals.selectExpr(*agg_exprs))

    @synchronized_cached_property
    def mu(self) -> float | None:
        return self.mean.first().mu

    @synchronized_cached_property
    def movie_effects(self) -> DataFrame:
        penalty = self.parameters.movie_penalty
        return self._store(
            "movie", lambda: fit_movie_effects(self._movie_totals, self.mu, penalty)
        )

    @synchronized_cached_property
    def user_effects(self) -> DataFrame:
        penalty = self.parameters.user_penalty
        return self._store(
            "user",
            lambda: fit_user_effects(self._rows, self.mu, self.movie_effects, penalty),
        )

    @property
    def baseline(self) -> Baseline:
        return Baseline(self.mu, self.movie_effects, self.user_effects)

    @synchronized_cached_property
    def k_rate(self) -> int:
        return self._choose_neighbours(
            "rate", self.parameters.rate_neighbours, lambda: self._rate_points
        )

    @synchronized_cached_property
    def rate_effects(self) -> DataFrame:
        """``b_r`` for each movie with a rating rate, plus the ``b_i`` and ``genres`` columns used by later terms."""

        def fit_rate_effects() -> DataFrame:
            points = self._rate_points
            smoothed = join_smoothed_values(
                points, compute_knn_means(build_axis(points), self.k_rate)
            )
            return smoothed.withColumnsRenamed(
                {"x": "rate", "y": "mean_residual", "knn": "b_r"}
            )

        return self._store("rate", fit_rate_effects)

    def four_term_residuals(self, df: DataFrame) -> DataFrame:
        """Add ``genres`` and the ``residual`` after the mean, movie, user and rate terms (null if any is missing)."""
        effects = CountedTable(
            self.rate_effects.select("movie_id", "b_i", "b_r", "genres"),
            self.movie_effects,
        )
        joined_df = lookup_join(
            df, user_id=as_counted_table(self.user_effects), movie_id=effects
        )
        return joined_df.withColumn(
            "residual", expr("rating - b_i - b_u - b_r") - double(self.mu)
        )

    @synchronized_cached_property
    def k_week(self) -> int:
        return self._choose_neighbours(
            "week", self.parameters.week_neighbours, lambda: self._weeks.filter("n > 0")
        )

    @synchronized_cached_property
    def week_effects(self) -> DataFrame:
        def fit_week_effects() -> DataFrame:
            weeks = self._weeks
            smoothed = join_smoothed_values(
                weeks, compute_knn_means(build_axis(weeks), self.k_week)
            )
            return smoothed.selectExpr("week", "n", "y AS mean_residual", "knn AS b_d")

        return self._store("week", fit_week_effects)

    @property
    def genre_residuals(self) -> DataFrame:
        """The count ``n`` and sum ``total`` of the residuals after the first five terms, per genre combination."""
        effect_totals = lookup_join(
            self._cells.filter("genres IS NOT NULL"),
            week=self.week_effects.select("week", "b_d"),
        )
        dated_totals = self._totals_less_b_u.filter("is_dated").join(
            self.rate_effects.select("movie_id", "genres"), "movie_id"
        )
        return _compute_residual_totals(
            dated_totals,
            effect_totals.withColumn("total", expr("total + n * b_d")),
            "genres",
        )

    @synchronized_cached_property
    def genre_effects(self) -> DataFrame:
        def fit_genre_effects() -> DataFrame:
            supported_genres = self.genre_residuals.filter(
                col("n") >= self.parameters.min_genre_support
            )
            return supported_genres.selectExpr("genres", "n", "total / n AS b_g")

        return self._store("genres", fit_genre_effects)

    @synchronized_cached_property
    def _rows(self) -> DataFrame:
        return coalesce_for_aggregation(self.ratings).select(
            *RATING_KEY_COLUMNS, "rating", round_to_week("rated_at").alias("week")
        )

    @synchronized_cached_property
    def _movie_totals(self) -> DataFrame:
        return materialize(count_and_sum_by(self._rows, "movie_id"))

    @synchronized_cached_property
    def _totals_less_b_u(self) -> DataFrame:
        """Totals of ``rating - mu - b_u`` for the grouping sets ``(movie_id, is_dated)`` and ``(week, n_rates)``.

        The later terms need no other user data, so the ratings are joined to the user effects only once, even when a
        fit is resumed. ``n_rates`` is the number of rows a movie has in the rate term: one, or zero if it has no rate.
        """

        def aggregate_totals() -> DataFrame:
            grouped_movies = self.movie_effects.join(
                self.movies, "movie_id", "left"
            ).groupBy("movie_id", "n")
            n_rates_overrides = materialize(
                grouped_movies.agg(count(rating_rate(year)).alias("n_rates")).filter(
                    "n_rates != 1"
                )
            )
            joined_df = streamed_lookup_join(
                self._rows.dropna(subset=RATING_KEY_COLUMNS),
                "user_id",
                as_counted_table(self.user_effects),
            )
            by_movie = ["movie_id", "is_dated"]
            by_week = ["week", "n_rates"]
            return (
                lookup_join(joined_df, movie_id=as_counted_table(n_rates_overrides))
                .withColumns(
                    {
                        "n_rates": expr("coalesce(n_rates, 1)"),
                        "is_dated": isnotnull("week"),
                    }
                )
                .groupingSets([by_movie, by_week], *by_movie, *by_week)
                .agg(
                    count("*").alias("n"),
                    F.sum(expr("rating - b_u") - double(self.mu)).alias("total"),
                )
            )

        year = self.parameters.as_of_year
        return (
            self._stages["user"]
            .given(as_of_year=year)
            .table("totals_less_b_u", aggregate_totals)
        )

    @synchronized_cached_property
    def _rate_points(self) -> DataFrame:
        points = (
            add_up(self._totals_less_b_u, "movie_id")
            .join(self.movie_effects.select("movie_id", "b_i"), "movie_id")
            .join(self.movies, "movie_id")
            .withColumn("x", rating_rate(self.parameters.as_of_year))
            .selectExpr("movie_id", "n", "x", "total / n - b_i AS y", "b_i", "genres")
        )
        return materialize(points.filter("x IS NOT NULL"))

    @synchronized_cached_property
    def _cells(self) -> DataFrame:
        """Totals of ``b_i + b_r`` over the ratings, grouped by genres and week. Shared by the week and genre terms."""
        effects = self.rate_effects.selectExpr(
            "movie_id", "genres", "b_i + b_r AS effect"
        )
        dated_ratings = self._rows.dropna(subset=[*RATING_KEY_COLUMNS, "week"]).select(
            "movie_id", "user_id", "week"
        )
        joined_df = streamed_lookup_join(
            dated_ratings, "movie_id", CountedTable(effects, self.movie_effects)
        )
        return materialize(
            count_and_sum_by(joined_df, "genres", "week", value="effect")
        )

    @synchronized_cached_property
    def _weeks(self) -> DataFrame:
        weekly_totals = self._totals_less_b_u.filter("n_rates > 0").withColumn(
            "total", expr("n_rates * total")
        )
        weeks = fill_weeks(
            _compute_residual_totals(weekly_totals, self._cells, "week")
        ).fillna(0, ["n"])
        return materialize(
            weeks.selectExpr("week", "n", "x", "try_divide(total, n) AS y")
        )

    def _store(self, term: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._stages[term].table(term, build)

    def _choose_neighbours(
        self,
        term: str,
        candidates: tuple[int, ...],
        get_points: Callable[[], DataFrame],
    ) -> int:
        if len(candidates) == 1:
            return candidates[0]
        key_col = TERMS[term][0]
        resamples = self.parameters.resamples
        seed = self.parameters.seed
        trials = self._stages[term].table(
            f"{term}_neighbours",
            lambda: tune_neighbours(get_points(), key_col, candidates, resamples, seed),
        )
        return get_best_neighbour_count(trials)


def publish_version(spark: SparkSession, model_dir: str, version: str) -> None:
    """Publish the completed model in the ``version`` subdirectory, so that ``load_model`` returns it."""
    if not StoredTable(spark, f"{model_dir}/{version}/manifest").newest_part():
        raise FileNotFoundError(f"no finished model in {model_dir}/{version}")
    StoredTable(spark, f"{model_dir}/published").write(
        create_local_table(spark, [(version,)], "version string")
    )


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a model that ``load_model`` can load."""
    return any(
        StoredTable(spark, f"{model_dir}/{name}").newest_part()
        for name in ("published", "manifest")
    )


def load_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    """Load the published version, falling back to the latest completed fit in ``model_dir``.

    Tables written by a later, incomplete fit are ignored.
    """
    published = StoredTable(spark, f"{model_dir}/published")
    if published.newest_part():
        model_dir = f"{model_dir}/{published.latest().first().version}"
    parameters, tags = map(
        json.loads, StoredTable(spark, f"{model_dir}/manifest").latest().first()
    )
    parameters = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parameters.items()
    }
    tables = {
        term: StoredTable(spark, f"{model_dir}/{term}").latest(tag)
        for term, tag in tags.items()
    }
    return AdditiveModel(ModelParameters(**parameters), tables)


def _compute_residual_totals(
    totals: DataFrame, effect_totals: DataFrame, key_col: str
) -> DataFrame:
    """Return ``n`` and the residual ``total`` per key. Both inputs must be aggregates of the same ratings."""
    observed_totals = totals.groupBy(key_col).agg(F.sum("total").alias("whole"))
    return (
        add_up(effect_totals, key_col)
        .join(observed_totals, key_col)
        .selectExpr(key_col, "n", "whole - total AS total")
    )


def _build_term_stages(
    stages: Stages, parameters: ModelParameters
) -> dict[str, Stages]:
    """Return the stages for each term, fingerprinted by its own parameters and those of all preceding terms."""
    movie = stages.given(movie_penalty=float(parameters.movie_penalty))
    user = movie.given(user_penalty=float(parameters.user_penalty))
    rate = user.given(
        as_of_year=parameters.as_of_year,
        rate_neighbours=parameters.rate_neighbours,
        resamples=parameters.resamples,
        seed=parameters.seed,
    )
    week = rate.given(week_neighbours=parameters.week_neighbours)
    genres = week.given(min_genre_support=parameters.min_genre_support)
    return {
        "mu": stages,
        "movie": movie,
        "user": user,
        "rate": rate,
        "week": week,
        "genres": genres,
    }
