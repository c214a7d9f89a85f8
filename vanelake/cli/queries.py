"""Commands that query tables and topics or run predefined plans."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from vanelake.cli.options import (
    CURATED_OPTIONS,
    STORAGE_OPTIONS,
    OUTPUT_OPTIONS,
    TOPIC_OPTION,
    Job,
    command,
    curated_table_from_args,
    instant,
    option,
    positive,
    table_from_args,
    table_option,
)
from vanelake.operators.inference import infer_paths
from vanelake.operators.parsing import parse_json_objects
from vanelake.plans.index import all_plans
from vanelake.reports.lookups import (
    get_latest_readings,
    filter_raw_by_city_and_time,
    run_sql,
)
from vanelake.sinks.tables import CITY_HOUR_PARTITIONING
from vanelake.sources.topic import topic_at

_CITY_OPTION = option("--city", required=True, help="the exact name")


@command(
    *CURATED_OPTIONS,
    _CITY_OPTION,
    option("--count", type=positive, default=5),
    *OUTPUT_OPTIONS,
)
def latest(args: Namespace) -> Job:
    """Show one city's latest readings."""
    table = curated_table_from_args(args)

    def job(spark: SparkSession) -> DataFrame:
        table.require_existing(spark)
        return get_latest_readings(spark, table.name, args.city, args.count)

    return job


@command(
    *CURATED_OPTIONS, option("statement", help="a query in Spark SQL"), *OUTPUT_OPTIONS
)
def sql(args: Namespace) -> Job:
    """Run SQL that refers to the curated table by its name."""
    table = curated_table_from_args(args)

    def job(spark: SparkSession) -> DataFrame:
        table.require_existing(spark)
        return run_sql(spark, table.name, args.statement)

    return job


@command(
    table_option("--table", "the raw table"),
    STORAGE_OPTIONS,
    _CITY_OPTION,
    option("--start", type=instant, required=True, help="included"),
    option("--end", type=instant, required=True, help="not included"),
    *OUTPUT_OPTIONS,
)
def payloads(args: Namespace) -> Job:
    """Show one city's raw payloads for a time range."""
    raw_table = table_from_args(args, "table", CITY_HOUR_PARTITIONING)
    return lambda spark: filter_raw_by_city_and_time(
        raw_table.read(spark), args.city, args.start, args.end
    )


@command(TOPIC_OPTION, *OUTPUT_OPTIONS)
def crawl(args: Namespace) -> Job:
    """List the field paths and types inferred from the topic's payloads."""
    topic = topic_at(args.topic)
    return lambda spark: infer_paths(parse_json_objects(topic.read(spark))).orderBy(
        "path"
    )


def _add_plan_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in all_plans().items():
        summary = plan.__doc__.splitlines()[0].replace("%", "%%")
        plan_parser = subparsers.add_parser(
            name, help=summary, description=plan.__doc__
        )
        plan_parser.set_defaults(plan=plan)
        for add_option in (
            option("--data", required=True, help="the data folder"),
            *OUTPUT_OPTIONS,
        ):
            add_option(plan_parser)


@command(_add_plan_subparsers)
def run(args: Namespace) -> Job:
    """Run a predefined plan on a data directory."""
    return lambda spark: args.plan(spark, args.data)


COMMANDS = (latest, sql, payloads, crawl, run)
