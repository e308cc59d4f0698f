"""Rating prediction with a fitted six-term model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions.dates import round_to_week
from halfstar.functions.measures import double
from halfstar.models.additive import AdditiveModel
from halfstar.operators.joins import CountedTable, lookup_join
from halfstar.storage.scratch import materialize

EFFECT_COLUMNS = ("b_i", "b_u", "b_r", "b_d", "b_g")


class Scorer:
    """A reusable scorer for one fitted model and one movie catalog.

    The three terms that depend only on the movie are pre-joined into one table, so scoring needs one lookup per join
    key. Set ``like_fitted`` if the input is distributed like the training data, as a holdout is: skewed keys are then
    identified from the model's counts instead of being recounted.
    """

    def __init__(
        self, model: AdditiveModel, movies: DataFrame, like_fitted: bool = False
    ) -> None:
        tables = model.tables
        genre_effects = lookup_join(
            movies.select("movie_id", "genres"),
            genres=tables["genres"].select("genres", "b_g"),
        )
        movie_terms = (
            tables["movie"]
            .selectExpr("movie_id", "n AS movie_support", "b_i")
            .join(tables["rate"].select("movie_id", "b_r"), "movie_id", "left")
            .join(genre_effects, "movie_id", "full")
        )
        user_lookup = tables["user"].selectExpr("user_id", "n AS user_support", "b_u")
        week_lookup = tables["week"].selectExpr("week AS fitted_week", "b_d")
        movie_lookup, mean_row, self._week_span = run_concurrently(
            movies.sparkSession,
            lambda: materialize(movie_terms),
            tables["mu"].first,
            tables["week"]
            .selectExpr("min(unix_date(week))", "max(unix_date(week))")
            .first,
        )
        self._tables = {
            "user_id": user_lookup,
            "movie_id": movie_lookup,
            "fitted_week": week_lookup,
        }
        if like_fitted:
            count_tables = (
                tables["user"],
                tables["movie"],
                tables["week"].withColumnRenamed("week", "fitted_week"),
            )
            self._tables = {
                key: CountedTable(table, counts)
                for (key, table), counts in zip(self._tables.items(), count_tables)
            }
        self.n_fitted: int = mean_row.n
        self.mu: float | None = mean_row.mu

    def attach(self, df: DataFrame, time_col: str = "rated_at") -> DataFrame:
        """Add ``mu`` and the ``EFFECT_COLUMNS``, each null where the model has no value for the row.

        Also add the movie's ``genres`` and the training rating counts ``movie_support`` and ``user_support``.
        """
        # Clamp to the fitted week range: outside it the nearest neighbors do not change, so the effect is constant.
        min_week, max_week = (
            date_from_unix_date(lit(day).cast("int")) for day in self._week_span
        )
        clamped_week = when(
            isnotnull(time_col),
            greatest(min_week, least(max_week, round_to_week(time_col))),
        )
        df = df.drop("genres")
        joined = lookup_join(df.withColumn("fitted_week", clamped_week), **self._tables)
        added_cols = (
            "genres",
            "movie_support",
            "user_support",
            double(self.mu).alias("mu"),
            *EFFECT_COLUMNS,
        )
        return joined.select(*df.columns, *added_cols)

    def predict(
        self,
        df: DataFrame,
        time_col: str = "rated_at",
        effects: Sequence[str] = EFFECT_COLUMNS,
        missing_as_zero: bool = False,
    ) -> DataFrame:
        """``attach`` the terms and add ``prediction``, the unclipped sum of ``mu`` and the selected effects.

        A row is ``complete`` if none of those is null. Other rows get a null prediction unless ``missing_as_zero``
        is set.
        """
        strict_sum = " + ".join(["mu", *effects])
        coalesced_sum = " + ".join(
            ["mu", *(f"coalesce({effect}, 0)" for effect in effects)]
        )
        return self.attach(df, time_col).selectExpr(
            "*",
            f"{coalesced_sum if missing_as_zero else strict_sum} AS prediction",
            f"isnotnull({strict_sum}) AS complete",
        )
