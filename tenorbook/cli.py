"""Credit analytics for pay-as-you-go loan books."""

import argparse
import dataclasses
import inspect
import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tenorbook.jobs import reports
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.catalog import QUERIES
from tenorbook.schemas import MissingColumnsError
from tenorbook.session import build_session
from tenorbook.sources.csv_files import read_lines
from tenorbook.sources.sinks import FORMATS, write_dataset


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of what is written"
    )
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"last closed month end ({DEFAULT_OPTIONS.as_of})",
    )
    shared.add_argument(
        "--discount-rate",
        type=float,
        help=f"yearly rate ({DEFAULT_OPTIONS.discount_rate})",
    )
    shared.add_argument(
        "--projection-months",
        type=int,
        help=f"months to value ({DEFAULT_OPTIONS.projection_months})",
    )
    shared.add_argument(
        "--fpd-cutoff-day",
        type=int,
        help="last day of sale that is tested in the next month",
    )
    shared.add_argument(
        "--date-formats",
        nargs="+",
        metavar="PATTERN",
        help="date patterns to try, in order",
    )
    shared.add_argument("--target", help="the company under review, in benchmarks")
    shared.add_argument("--peer", help="the company that it is compared with")

    parser = argparse.ArgumentParser(prog="tenorbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query = subparsers.add_parser(
        "query", parents=[shared], help="run one query on a loan book's folder"
    )
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that `list` prints",
    )
    query.add_argument(
        "data_dir",
        help="folder with loan_contracts.parquet, loan_payments.parquet and so on",
    )
    query.add_argument(
        "--output",
        help="write the result to OUTPUT/NAME instead of showing its first rows",
    )
    query.set_defaults(run=_run_query)

    run = subparsers.add_parser(
        "reports", parents=[shared], help="publish the eleven credit reports"
    )
    run.add_argument("contracts", help="file, folder or glob of the contract export")
    run.add_argument("payments", help="file, folder or glob of the payment export")
    run.add_argument("output", help="folder to publish to")
    run.add_argument("--input-format", choices=FORMATS, default="parquet")
    run.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )
    run.add_argument(
        "--keep-unknown-columns",
        action="store_true",
        help="carry other CSV columns into the exports",
    )
    run.set_defaults(run=_run_reports)
    return parser


def _options_from_args(args: argparse.Namespace) -> Options:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(Options)
    }
    overrides["date_formats"] = args.date_formats and tuple(args.date_formats)
    return Options(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _run_query(spark: SparkSession, args: argparse.Namespace, options: Options) -> None:
    if args.output:
        options = dataclasses.replace(
            options, output_dir=posixpath.join(args.output, f"{args.name}_tables")
        )
        write_dataset(
            QUERIES[args.name](spark, args.data_dir, options),
            args.output,
            args.name,
            args.format,
        )
    else:
        QUERIES[args.name](spark, args.data_dir, options).show(truncate=False)


def _run_reports(
    spark: SparkSession, args: argparse.Namespace, options: Options
) -> None:
    if args.input_format == "csv":
        lines = [
            read_lines(spark, path, args.multiline)
            for path in (args.contracts, args.payments)
        ]
        summary = reports.run_from_csv(*lines, args.output, args.format, options)
    else:
        summary = reports.run_from_parquet(
            spark, args.contracts, args.payments, args.output, args.format, options
        )
    summary.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, defaulting to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(query)}" for name, query in QUERIES.items()
            )
        )
        return
    try:
        options = _options_from_args(args)
    except ValueError as error:
        parser.error(str(error))
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args, options)
    except MissingColumnsError as error:
        parser.exit(1, f"tenorbook: {error}\n")
