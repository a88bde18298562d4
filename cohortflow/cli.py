"""Command-line interface: list the queries, or run one and show or save its result."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from cohortflow.catalog import Query, discover_queries
from cohortflow.session import build_session
from cohortflow.streaming.runner import TriggerConfig

# CLI flag and argparse settings for each query parameter other than spark and data_dir.
_OPTIONS = {
    "output": ("--output", {"required": True, "help": "folder for the job's tables"}),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "the day to report for, as yyyy-mm-dd"},
    ),
    "database": (
        "--database",
        {"help": "catalog database in which to create a view per relation"},
    ),
    "refit": (
        "--no-refit",
        {"action": "store_false", "help": "score with the model already in the output"},
    ),
    "pace": (
        "--every",
        {
            "type": TriggerConfig,
            "help": "keep running at this interval, such as '5 minutes'",
        },
    ),
}


def _get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortflow", description="Mortgage engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        command = subparsers.add_parser(
            name,
            help=_get_query_summary(query).replace("%", "%%"),
            description=inspect.getdoc(query),
        )
        command.add_argument("data_dir", help="folder that holds the extracts")
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "csv", "json"],
            help="for --save",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for parameter in inspect.signature(query).parameters:
            if parameter in _OPTIONS:
                option, option_kwargs = _OPTIONS[parameter]
                command.add_argument(
                    option, dest=parameter, default=argparse.SUPPRESS, **option_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries = discover_queries()
    args = _build_parser(queries).parse_args(argv)
    query_kwargs = {
        name: value for name, value in vars(args).items() if name in _OPTIONS
    }
    result_df = queries[args.query](build_session(), args.data_dir, **query_kwargs)
    if args.save:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result_df.write.save(
            args.save, args.format, header=True, escape='"', **whitespace_options
        )
    else:
        result_df.show(args.rows, truncate=40)
