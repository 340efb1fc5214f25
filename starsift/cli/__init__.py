"""Command-line interface. Each public function in the command modules becomes a subcommand.

The subcommand's name, options and help come from the function's name, parameters and docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from starsift.cli import models, reports, streams, tables
from starsift.registry import discover_queries, get_public_functions
from starsift.session import build_session

_HELP = {
    "ratings": "rating files, folders or globs",
    "movies": "the movie file",
    "users": "the user file",
    "reviews": "the review file",
    "stopwords": "the stopword list, one entry per line",
    "tokens": "the folder that review-tokens wrote",
    "output": "the folder to write",
    "tables": "the folder of the stored Parquet tables",
    "state": "the folder in which the job keeps its tables from run to run",
    "state_partitions": "how many parts the state has; keep it the same from run to run",
    "inbox": "the folder in which new files appear",
    "index": "the folder that index-reviews wrote",
    "terms": "searches, each of one or more words",
    "name": "the name of a query, as shown by the list command",
    "min_ratings": "how many ratings the best title needs",
    "threshold": "a word is frequent if it occurs more often than this",
    "top": "how many rows a ranking has",
    "strict": "fail on a bad number instead of setting its line aside",
    "follow": "keep watching the inbox instead of stopping when it is processed",
}
_MULTI_VALUE_OPTIONS = ("ratings", "terms")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="starsift", description="Rating and review jobs."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for module in (reports, tables, streams, models):
        for name, function in get_public_functions(module).items():
            summary = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subparser.set_defaults(command=function)
            _add_options(subparser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        option = {"help": _HELP[parameter.name]}
        if parameter.name in _MULTI_VALUE_OPTIONS:
            option.update(nargs="+")
        if parameter.default is parameter.empty:
            option.update(required=True)
        elif parameter.annotation is bool:
            option.update(action="store_true")
        elif parameter.annotation is int:
            option.update(type=int, default=parameter.default)
            option["help"] += " (default: %(default)s)"
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        command(build_session(), **options)
    except (OSError, ValueError) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    return 0
