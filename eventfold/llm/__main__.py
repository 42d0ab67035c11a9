"""Run a predefined corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventfold.llm import queries
from eventfold.registry import describe_query, get_module_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `python -m eventfold.llm` CLI."""
    parser = argparse.ArgumentParser("python -m eventfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=describe_query(query), description=describe_query(query)
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("eventfold").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
