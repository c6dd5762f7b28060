"""Apply one corpus operator to the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varve.llm import queries
from varve.queries import public_functions
from varve.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="varve.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in public_functions(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder that holds documents.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    add_option = subparsers.choices["secret_findings"].add_argument
    add_option(
        "--reviewed",
        required=True,
        help="Parquet findings with value, before, after, path and is_secret",
    )
    add_option(
        "--path-column", help="the column of the documents that holds their file paths"
    )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(spark or build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
