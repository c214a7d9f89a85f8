"""Command-line interface. Each command validates its settings before starting Spark."""

import argparse
import logging
from collections.abc import Sequence

from vanelake.cli import flow, live, queries, upkeep
from vanelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        job = args.prepare(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        result_df = job(build_session())
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vanelake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for prepare, options in (
        *flow.COMMANDS,
        *live.COMMANDS,
        *upkeep.COMMANDS,
        *queries.COMMANDS,
    ):
        help_text = prepare.__doc__
        subparser = subparsers.add_parser(
            prepare.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(prepare=prepare)
        for add_option in options:
            add_option(subparser)
    return parser
