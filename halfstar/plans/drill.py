"""Crash recovery drill: interrupt the model build mid-stage, rerun it, and report which stages were reused.

Use it to verify that an interrupted build resumes on the real storage before a long build depends on that.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.additive import TERMS
from halfstar.plans.study import Study, create_stages_for_tables
from halfstar.sources.tables import read_movies, read_ratings
from halfstar.storage.filesystem import SUCCESS_MARKER_OPTION
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable


class _SimulatedCrash(Exception):
    pass


@dataclass(frozen=True)
class _CrashingStages(Stages):
    """Stages that simulate a crash in one table by writing its data files without a success marker."""

    stop_in: str = ""

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.prefix + name != self.stop_in:
            return super().table(name, build)
        location = StoredTable(self.spark, self.location(name)).next_part(
            self.fingerprint
        )
        build().write.option(SUCCESS_MARKER_OPTION, False).parquet(location)
        raise _SimulatedCrash


def restart_drill(
    spark: SparkSession, data_dir: str, output_dir: str, stop_in: str = "rate"
) -> DataFrame:
    """Crash a build in an empty directory while it writes the ``stop_in`` term, then resume and report on the rerun."""
    if stop_in not in TERMS:
        raise ValueError(f"the drill can stop in one of {', '.join(TERMS)}")
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    stages = create_stages_for_tables(spark, data_dir, output_dir)
    crashing_stages = _CrashingStages(
        spark, output_dir, stages.fingerprint, stop_in=f"model/{stop_in}"
    )
    with scratch_scope(spark), suppress(_SimulatedCrash):
        describe_build(Study(ratings, movies, crashing_stages))
    with scratch_scope(spark):
        return describe_build(Study(ratings, movies, stages))


def describe_build(study: Study) -> DataFrame:
    """Complete a study's build and return one row per stage with its ``reused`` flag, row count and ``figure``.

    ``figure`` is the root mean square of the effects for a model term, and the holdout RMSE for the score stage.
    """
    score = study.holdout_score
    tables = study.final_model.tables
    reused = study.results.reused

    def summarize_stage(
        df: DataFrame,
        stage: str,
        was_reused: bool,
        metric_expr: str,
        count_expr: str = "count(*)",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{stage}'", str(was_reused), count_expr, metric_expr
        ).toDF("stage", "reused", "n_rows", "figure")

    split_summary = summarize_stage(
        study.holdout, "split", reused["split"], "double(NULL)"
    )
    term_summaries = [
        summarize_stage(
            tables[term].filter("n > 0"),
            term,
            reused[f"model/{term}"],
            f"sqrt(avg({effect} * {effect}))",
        )
        for term, (_, effect) in TERMS.items()
    ]
    return reduce(
        DataFrame.unionByName,
        [
            split_summary,
            *term_summaries,
            summarize_stage(score, "score", reused["score"], "rmse", "n_scored"),
        ],
    )
