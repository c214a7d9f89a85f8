"""Helpers for declaring CLI commands and their shared options."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vanelake.operators.curation import DECLARED_SHAPE, PayloadShape
from vanelake.schemas import READING_COLUMNS
from vanelake.sinks.tables import CITY_PARTITIONING, TARGET_FILE_BYTES, Table
from vanelake.streaming.batches import StreamConfig

# A job may return a DataFrame, which is then printed or written out.
Job = Callable[[SparkSession], DataFrame | None]
Option = Callable[[ArgumentParser], object]


class Command(NamedTuple):
    """A CLI command. ``prepare`` builds a job from the parsed ``options`` or raises ``ValueError``."""

    prepare: Callable[[Namespace], Job]
    options: Sequence[Option]


def command(*options: Option) -> Callable[[Callable[[Namespace], Job]], Command]:
    """Declare a command that is named after its function and described by its docstring."""
    return lambda prepare: Command(prepare, options)


def option(flag: str, **kwargs: object) -> Option:
    """Declare an option, forwarding ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, **kwargs)


def mutually_exclusive(*options: Option, required: bool = False) -> Option:
    """Declare a group of mutually exclusive options."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for add_option in options:
            add_option(group)

    return add_group


def table_option(flag: str, help_text: str) -> Option:
    """Declare an option for a table name and location. If the location is omitted, the catalog picks it."""
    return option(flag, required=True, metavar="NAME[=FOLDER]", help=help_text)


def table_from_args(
    args: Namespace, option_name: str, partition_by: Mapping[str, str] | None = None
) -> Table:
    """Build a ``Table`` from the ``table_option`` called ``option_name``."""
    table_name, _, location = getattr(args, option_name).partition("=")
    settings = dict(args.table_property), dict(args.write_option)
    return Table(
        table_name, location or None, partition_by or {}, args.format, *settings
    )


def curated_table_from_args(args: Namespace) -> Table:
    """Build the curated ``Table`` from the parsed ``CURATED_OPTIONS``."""
    return table_from_args(
        args, "table", None if args.unpartitioned else CITY_PARTITIONING
    )


def stream_run_from_args(args: Namespace) -> StreamConfig:
    """Build the checkpoint and trigger configuration from the parsed ``STREAM_OPTIONS``."""
    return StreamConfig(args.checkpoint, args.every)


def positive(text: str) -> int:
    """Parse a positive integer."""
    if not text.isdigit() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def payload_shape(path: str) -> PayloadShape:
    """Load a ``PayloadShape`` from a JSON file of its attributes."""
    try:
        shape = PayloadShape(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(f"no payload shape in {path}: {error}") from error
    if unmapped := [name for name in READING_COLUMNS if name not in shape.fields]:
        raise ArgumentTypeError(f"{path} does not map {', '.join(unmapped)}")
    return shape


def _add_storage_options(parser: ArgumentParser) -> None:
    key_value_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    parser.add_argument(
        "--format", default="parquet", help="of the tables (default: %(default)s)"
    )
    parser.add_argument(
        "--table-property", **key_value_kwargs, help="recorded for each new table"
    )
    parser.add_argument(
        "--write-option", **key_value_kwargs, help="passed to each write"
    )


TOPIC_OPTION = option(
    "--topic", required=True, help="kafka://host:port/name, or a folder"
)
STORAGE_OPTIONS = _add_storage_options
SHAPE_OPTION = option(
    "--shape", type=payload_shape, default=DECLARED_SHAPE, help="a JSON field mapping"
)
CURATED_OPTIONS = (
    table_option("--table", "the curated table"),
    option(
        "--unpartitioned",
        action="store_true",
        help="that table is not laid out by city",
    ),
    STORAGE_OPTIONS,
)
DEAD_LETTERS_OPTION = table_option("--dead-letters", "the table of rejected messages")
FILE_BYTES_OPTION = option(
    "--file-bytes",
    type=positive,
    default=TARGET_FILE_BYTES,
    help="the target file size",
)
STREAM_OPTIONS = (
    option("--checkpoint", required=True, help="a folder for this job's progress"),
    option("--every", help="keep running at this interval, such as '30 seconds'"),
)
OUTPUT_OPTIONS = (
    option("--show", type=positive, default=20, help="how many rows to print"),
    option("--output", help="write the whole result to this new folder instead"),
)
