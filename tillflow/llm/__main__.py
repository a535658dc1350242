"""Run a ready-made corpus job over a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import jobs

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, using the master, memory and shared directory from the Spark configuration."""
    parser = argparse.ArgumentParser(prog="tillflow.llm", description=__doc__)
    parser.add_argument("name", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillflow {args.name}").getOrCreate()
    JOBS[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
