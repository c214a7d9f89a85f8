"""Build a slowly changing dimension (SCD Type 2) of the city attributes reported by the service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.times import DAY_MS, SECOND_MS, floor_div
from vanelake.operators.parsing import parse_valid_payloads
from vanelake.operators.ranking import first_per_key
from vanelake.operators.series import (
    repartition_by_slice,
    aggregate_runs,
    estimate_task_count,
    with_running_aggregates,
)
from vanelake.schemas import POSITION_COLUMNS
from vanelake.sinks.tables import Table
from vanelake.storage import cached

_DAY_SECONDS = DAY_MS // SECOND_MS


def write_city_history(messages: DataFrame, target: Table) -> None:
    """Write one row per period in which a city's country, coordinates and UTC offset were unchanged.

    Periods use observation time and run from ``valid_from`` to the start of the next version.
    The current version has a null ``valid_to``. If messages conflict for the same city and
    observation time, the last one by partition and offset is used.
    """
    target.require_empty(messages.sparkSession)
    observations = parse_valid_payloads(messages, ["sys.country"]).select(
        *POSITION_COLUMNS,
        F.col("payload.id").alias("city_id"),
        "payload.dt",
        F.struct(
            "payload.sys.country",
            F.col("payload.coord.lat").alias("latitude"),
            F.col("payload.coord.lon").alias("longitude"),
            F.col("payload.timezone").alias("utc_offset_seconds"),
        ).alias("state"),
    )
    dedup_keys = ["city_id", "dt"]
    states = first_per_key(
        observations.dropna(subset=dedup_keys),
        dedup_keys,
        [F.desc(name) for name in POSITION_COLUMNS],
    )
    n_tasks = estimate_task_count(messages)
    states = repartition_by_slice(
        states, ["city_id"], floor_div("dt", _DAY_SECONDS), n_tasks
    )
    periods = aggregate_runs(
        states, ["city_id"], "dt", F.col("slice"), "state", n_tasks=n_tasks
    ).select(
        "city_id",
        F.lit(1).alias("version"),
        "state.*",
        F.col("start").alias("valid_from"),
        F.col("next.start").alias("valid_to"),
    )
    with cached(periods):
        day = floor_div("valid_from", _DAY_SECONDS)
        running_aggs = {"earlier": (F.sum, "version")}
        periods_with_counts = with_running_aggregates(
            periods, ["city_id"], "valid_from", day, running_aggs
        )
        version = (F.zeroifnull("earlier") + 1).cast("int")
        target.append(
            periods_with_counts.withColumn("version", version).drop("earlier")
        )
