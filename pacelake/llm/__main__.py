"""CLI for the corpus operators: ``python -m pacelake.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pacelake.catalog import get_public_functions, get_docstring_summary
from pacelake.llm import queries
from pacelake.session import build_session
from pacelake.workspace import scratch_tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pacelake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_public_functions(queries).items():
        subparser = subparsers.add_parser(
            name, help=get_docstring_summary(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
    options = parser.parse_args(argv)
    spark = build_session(f"pacelake {options.query.__name__}")
    with scratch_tables(spark):
        options.query(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
