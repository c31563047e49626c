"""Command-line interface with a subcommand for each store job and query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickbook.commands import database, jobs, reads
from tickbook.session import start_session
from tickbook.sources.writing import write_rows
from tickbook.store import TickStore

COMMANDS = {**jobs.COMMANDS, **reads.COMMANDS, **database.COMMANDS}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickbook")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        if inspect.signature(handler).return_annotation is DataFrame:
            subparser.add_argument("--output", help="write all rows to this new folder")
            subparser.add_argument("--format", choices=("parquet", "csv", "json"))
            subparser.add_argument("--show", type=int, help="print only this many rows")
    return parser


def print_rows(df: DataFrame) -> None:
    """Print a header and all rows, fetching partitions to the driver one at a time."""
    print("", *df.columns, "", sep="|")
    renamed_df = df.toDF(*(f"column{i}" for i in range(len(df.columns))))
    string_df = renamed_df.selectExpr(
        *(f"coalesce(string({name}), 'NULL')" for name in renamed_df.columns)
    )
    for row in string_df.toLocalIterator(prefetchPartitions=True):
        print("", *row, "", sep="|")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    handler, _ = COMMANDS[options.pop("command")]
    output, file_format, row_limit = (
        options.pop(name, None) for name in ("output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickbook").setLevel(logging.INFO)

    spark = start_session()
    store_or_session = (
        TickStore.open(spark, options.pop("store")) if "store" in options else spark
    )
    result = handler(store_or_session, **options)
    if output:
        write_rows(result, output, file_format or "parquet")
    elif isinstance(result, DataFrame):
        print_rows(result if row_limit is None else result.limit(row_limit))
    elif result:
        print(result)
