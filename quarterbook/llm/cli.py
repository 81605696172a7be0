"""The command line that runs a corpus job on a data folder and writes its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def main(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=list(jobs))
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument("--master", help="Spark master; default: as spark-submit says")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.data).write.parquet(args.output)
