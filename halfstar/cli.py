"""Command-line interface: one subcommand per batch or streaming job, plus ``query`` for the predefined analyses."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    blending,
    datasets,
    drill,
    holdout,
    ingest,
    leaderboard,
    merge,
    models,
    publish,
    refresh,
    report,
)
from halfstar.queries import all_queries
from halfstar.session import build_session
from halfstar.sources.tables import read_movies
from halfstar.storage.stored import StoredTable
from halfstar.streaming.files import RatingFileLoader
from halfstar.streaming.job import StreamJob
from halfstar.streaming.ratings import EnrichedEvents, LatestRatings
from halfstar.streaming.summaries import ModelMonitor, MovieEffects, WeeklyMeans

BATCH_JOBS = {
    "load-ratings": ingest.load_ratings,
    "load-movies": ingest.load_movies,
    "validate": ingest.validate_files,
    "ingest": ingest.ingest_files,
    "datasets": datasets.prepare_datasets,
    "score-files": holdout.score_files,
    "report": report.build_report,
    "score-tables": holdout.score_tables,
    "score-tuned": holdout.tune_and_score,
    "retrain": publish.retrain_and_publish,
    "leaderboard": leaderboard.select_model,
    "restart-drill": drill.restart_drill,
    "fit": models.fit_and_save,
    "predict": models.score_requests,
    "fit-joint": models.fit_joint_effects,
    "tune-factors": models.tune_factors,
    "fit-factors": models.evaluate_factors,
    "score-neighbours": blending.evaluate_neighbours,
    "blend": blending.blend_models,
    "fit-blend": blending.fit_and_save_blend,
    "predict-blend": blending.answer_requests,
    "recommend": models.recommend_by_taste,
    "merge-feed": merge.merge_feed,
    "merge-movies": merge.merge_movies,
    "refresh-effects": refresh.refresh_effects,
}

STREAM_JOBS = {
    "stream-files": RatingFileLoader,
    "stream-enrich": EnrichedEvents,
    "stream-latest": LatestRatings,
    "stream-weekly": WeeklyMeans,
    "stream-effects": MovieEffects,
    "stream-monitor": ModelMonitor,
}

MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"halfstar {options.command}"
    )
    options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its signature so that the two stay in sync."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Profile, split, model and score movie ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter.name, parameter.default)
        subparser.set_defaults(
            run=partial(_run_stream if name in STREAM_JOBS else _call_job, job)
        )
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--interval",
                help="look for files this often, e.g. '1 minute'; default: once",
            )
            subparser.add_argument("--files-per-batch", type=int)

    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made analysis on the stored tables.",
        epilog="\n".join(
            f"{name}\n    {_get_job_summary(query)}"
            for name, query in all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name",
        choices=list(all_queries()),
        metavar="NAME",
        help="one of the analyses below",
    )
    subparser.add_argument("--data-dir", required=True)
    subparser.add_argument(
        "--output-dir", help="write the whole result under this folder"
    )
    subparser.set_defaults(run=_run_query)
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "'")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "movies":
        parser.add_argument(
            "--data-dir", required=True, help="the folder of the movies table"
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag, type=int, help="default: no limit")
    elif is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, getattr(default, field.name))
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, name: str, default: object
) -> object:
    if name == "movies":
        return read_movies(spark, options.data_dir)
    if is_dataclass(default):
        field_names = [field.name for field in fields(default)]
        return replace(
            default,
            **{
                key: _resolve_argument(spark, options, key, getattr(default, key))
                for key in field_names
            },
        )
    return (
        tuple(getattr(options, name))
        if isinstance(default, tuple)
        else getattr(options, name)
    )


def _call_job(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> DataFrame | StreamJob:
    return job(
        spark,
        **{
            param.name: _resolve_argument(spark, options, param.name, param.default)
            for param in _get_job_parameters(job)
        },
    )


def _run_stream(
    kind: type[StreamJob], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    job = _call_job(kind, spark, options)
    job.start(options.interval, options.files_per_batch).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = all_queries()[options.name](spark, options.data_dir)
    return (
        StoredTable(spark, f"{options.output_dir}/{options.name}").write(result)
        if options.output_dir
        else result
    )
