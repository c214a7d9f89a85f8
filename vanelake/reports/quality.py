"""Data quality reports on stored readings: nulls, out-of-range values, gaps, stuck feeds and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.ranges import VALID_RANGES, is_in_valid_range
from vanelake.functions.times import (
    HOUR_MS,
    MAX_GAP_MS,
    POLL_INTERVAL_MS,
    elapsed,
    floor_div,
    unix_millis_ceil,
)
from vanelake.operators.joins import prepare_lookup
from vanelake.operators.quantiles import compute_exact_medians
from vanelake.operators.readings import (
    filter_with_city_and_time,
    filter_valid_temperature,
)
from vanelake.operators.series import (
    repartition_by_slice,
    aggregate_runs,
    estimate_task_count,
    time_slice,
)
from vanelake.schemas import READING_COLUMNS


def city_profile(readings: DataFrame, stale_after_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Count incomplete and out-of-range rows per city, and flag cities that lag the latest batch."""
    is_incomplete = F.lit(False)
    is_out_of_range = F.lit(False)
    for name in READING_COLUMNS[1:]:
        is_incomplete |= F.col(name).isNull()
    for name in VALID_RANGES:
        is_out_of_range |= ~is_in_valid_range(name)
    city_stats = readings.groupBy("city_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_incomplete).alias("n_incomplete"),
        F.count_if(is_out_of_range).alias("n_implausible"),
        F.max("event_timestamp_ms").alias("last_event_ms"),
    )
    latest_batch_ms = readings.agg(
        unix_millis_ceil(F.max("processing_timestamp"))
    ).scalar()
    is_stale = F.col("last_event_ms") < latest_batch_ms - stale_after_ms
    return city_stats.withColumn("stale", F.coalesce(is_stale, F.lit(True)))


def reporting_gaps(readings: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Find gaps longer than ``max_gap_ms`` between a city's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled: 16 rows per city and day by default, regardless of polling frequency.
    """
    timestamp_col = "event_timestamp_ms"
    buckets = (
        filter_with_city_and_time(readings)
        .groupBy("city_name", floor_div(timestamp_col, max_gap_ms).alias("slot"))
        .agg(
            F.min(timestamp_col).alias("first_ms"),
            F.max(timestamp_col).alias("gap_start_ms"),
        )
    )
    next_reading_ms = F.lead("first_ms").over(
        Window.partitionBy("city_name").orderBy("slot")
    )
    gap_ms = F.col("gap_end_ms").cast("decimal(20)") - F.col("gap_start_ms")
    return (
        buckets.select("city_name", "gap_start_ms", next_reading_ms.alias("gap_end_ms"))
        .filter(elapsed("gap_start_ms", "gap_end_ms") > max_gap_ms)
        .withColumn("missed_polls", floor_div(gap_ms, POLL_INTERVAL_MS) - 1)
    )


def stuck_feeds(
    readings: DataFrame, min_timestamps: int = 4, min_duration_ms: int = 3 * HOUR_MS
) -> DataFrame:
    """Find periods in which a city's temperature stayed constant."""
    timestamp_col = "event_timestamp_ms"
    temperature_col = "temperature_celsius"
    key_cols = ["city_name"]
    n_tasks = estimate_task_count(readings)
    points = (
        repartition_by_slice(
            filter_valid_temperature(readings),
            key_cols,
            time_slice(timestamp_col),
            n_tasks,
        )
        .groupBy(*key_cols, "slice", timestamp_col)
        .agg(F.max(temperature_col).alias(temperature_col))
    )
    meets_thresholds = (F.col("n") >= min_timestamps) & (
        elapsed("start", "end") >= min_duration_ms
    )
    constant_runs = aggregate_runs(
        points,
        key_cols,
        timestamp_col,
        F.col("slice"),
        temperature_col,
        where=meets_thresholds,
        n_tasks=n_tasks,
    )
    return constant_runs.select(
        "city_name",
        F.col("start").alias("start_ms"),
        F.col("end").alias("end_ms"),
        F.col("n").alias("n_times"),
        temperature_col,
    )


def temperature_spikes(
    readings: DataFrame, max_deviation: float = 8.0, block_ms: int = 3 * HOUR_MS
) -> DataFrame:
    """Find readings over ``max_deviation`` degrees from the median for their city and time block.

    A block needs at least three readings for a meaningful median. Medians are computed from counts
    per temperature and joined back as a lookup, which avoids shuffling the readings.
    """
    temperature_col = "temperature_celsius"
    group_cols = ["city_name", "block"]
    valid_readings = filter_valid_temperature(readings).withColumn(
        "block", floor_div("event_timestamp_ms", block_ms)
    )
    may_have_spike = (F.col("n_group") >= 3) & (F.col("spread") > max_deviation)
    # Weather services report temperatures to at most two decimal places.
    medians = compute_exact_medians(
        valid_readings,
        group_cols,
        temperature_col,
        resolution=1 / 128,
        wanted=may_have_spike,
    )
    return (
        valid_readings.join(
            prepare_lookup(medians.withColumnRenamed("median", "block_median")),
            group_cols,
        )
        .withColumn("deviation", F.col(temperature_col) - F.col("block_median"))
        .filter(
            (F.abs("deviation") > max_deviation)
            & (F.round(F.abs("deviation"), 6) > max_deviation)
        )
        .select(
            "city_name",
            "event_timestamp_ms",
            temperature_col,
            "block_median",
            "deviation",
        )
        .distinct()
    )
