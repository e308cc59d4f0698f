"""Command-line interface: run one text operator on a data directory and write its full result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from halfstar.llm import queries
from halfstar.session import build_session
from halfstar.storage.stored import StoredTable

JOBS = {
    name: job
    for name, job in vars(queries).items()
    if inspect.getmodule(job) is queries and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="halfstar.llm",
        description="Prepare text for training language models.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=list(JOBS), metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"halfstar {options.name}")
    result = JOBS[options.name](spark, options.data_dir)
    StoredTable(spark, f"{options.output_dir}/{options.name}").write(result).show(
        truncate=60
    )


if __name__ == "__main__":
    main()
