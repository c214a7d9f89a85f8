"""Topic health reports: message delivery, partition and key distribution, and consumer progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.text import fingerprint, try_decode_utf8
from vanelake.functions.times import HOUR_MS, floor_div, hour_bucket
from vanelake.operators.bloom import apply_bloom_filter
from vanelake.operators.curation import curate
from vanelake.operators.joins import prepare_lookup, prune_to_matching_ranges
from vanelake.operators.offsets import get_committed_offsets
from vanelake.operators.parsing import parse_valid_payloads
from vanelake.operators.readings import filter_with_city_and_time
from vanelake.operators.series import with_running_aggregates
from vanelake.schemas import (
    POSITION_COLUMNS,
    READING_KEY_COLUMNS,
    INGESTION_TIMESTAMP_COLUMN,
)
from vanelake.storage import materialize

_OFFSETS_PER_SLICE = 100_000

# A sketch of 2**14 hashes is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14


def delivery_report(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Count delivered sends per partition, with their offset range, and failed sends per topic.

    A send is delivered if the topic has a byte-identical message, and is attributed to the first
    match. A Bloom filter drops most unmatched messages at the scan. The rest are matched to sends
    in a single hash aggregation, which avoids sorting duplicates or joining them many-to-many.
    """
    content_hash = fingerprint("msg_key", "msg_value").alias("content")
    hashed_sends = sends.select("topic", content_hash, F.lit(1).alias("sends"))
    candidates = apply_bloom_filter(messages, sends, "topic", "msg_key", "msg_value")
    # Pack partition and offset into a single sort key; an offset has at most 19 digits.
    sort_key = F.expr(f"CAST(msg_partition AS DECIMAL(19, 0)) * {10**19} + msg_offset")
    matched = (
        hashed_sends.unionByName(
            candidates.select("topic", content_hash, *POSITION_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy("content", "topic")
        .agg(
            F.sum("sends").alias("sends"),
            *(F.min_by(c, sort_key).alias(c) for c in POSITION_COLUMNS),
        )
        .filter(F.col("sends") > 0)
    )
    status = (
        F.when(F.col("msg_offset").isNull(), "failed")
        .otherwise("delivered")
        .alias("status")
    )
    return matched.groupBy("topic", "msg_partition", status).agg(
        F.sum("sends").alias("n"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )


def partition_audit(messages: DataFrame) -> DataFrame:
    """Report each partition's size, offset gaps and out-of-order timestamps."""
    offset = F.col("msg_offset")
    message_metadata = messages.select(
        *POSITION_COLUMNS,
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("bytes"),
        F.unix_millis("msg_timestamp").alias("ms"),
    )
    running_aggs = {
        "previous_offset": (F.max, "msg_offset"),
        "latest_ms": (F.max, "ms"),
    }
    slice_id = floor_div(offset, _OFFSETS_PER_SLICE)
    lateness = F.greatest(F.col("latest_ms") - F.col("ms"), F.lit(0))
    return (
        with_running_aggregates(
            message_metadata, ["msg_partition"], "msg_offset", slice_id, running_aggs
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("bytes").alias("value_bytes"),
            F.min(offset).alias("min_offset"),
            F.max(offset).alias("max_offset"),
            F.count_if(offset > F.col("previous_offset") + 1).alias("n_gaps"),
            (F.max(offset) - F.min(offset) - (F.count("*") - 1)).alias(
                "missing_offsets"
            ),
            F.count_if(lateness > 0).alias("n_late"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Report the unread message count and oldest unread timestamp per consumer and partition.

    Offsets have gaps, so lag cannot be found by subtraction. A single pass counts the messages in
    each range between committed offsets, then the ranges after each consumer's offset are summed.
    """
    offset_entry = F.struct("consumer", "committed_offset")
    offsets_by_partition = prepare_lookup(
        get_committed_offsets(commits)
        .groupBy("msg_partition")
        .agg(F.map_from_entries(F.collect_list(offset_entry)).alias("positions"))
    )
    preceding_offsets = F.filter(
        F.map_values("positions"), lambda offset: offset < F.col("msg_offset")
    )
    offset_ranges = (
        messages.join(offsets_by_partition, "msg_partition", "left")
        .groupBy("msg_partition", F.array_max(preceding_offsets).alias("after_offset"))
        .agg(
            F.count("*").alias("n"),
            F.max("msg_offset").alias("end_offset"),
            F.min("msg_timestamp").alias("oldest"),
        )
    )
    consumers = commits.agg(F.collect_set("consumer")).scalar()
    committed_offset = F.col("committed_offset")
    is_unread = committed_offset.isNull() | (F.col("after_offset") >= committed_offset)
    return (
        offset_ranges.join(offsets_by_partition, "msg_partition", "left")
        .withColumn("consumers", consumers)
        .withColumn("consumer", F.explode("consumers"))
        .withColumn("committed_offset", F.try_element_at("positions", "consumer"))
        .groupBy("consumer", "msg_partition", "committed_offset")
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.sum(F.when(is_unread, F.col("n")).otherwise(0)).alias("unread_messages"),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread"),
        )
    )


def reconcile(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count stored and missing topic readings per city, with last stored and first missing times.

    Retries are deduplicated. The table scan is pruned to the time ranges still on the topic.
    """
    key_cols = list(READING_KEY_COLUMNS)
    published = materialize(
        filter_with_city_and_time(curate(messages)).select(*key_cols).distinct()
    )
    stored = prune_to_matching_ranges(
        readings, published, "event_timestamp_ms", HOUR_MS
    ).select(*key_cols)
    joined = published.join(
        stored.distinct().withColumn("stored", F.lit(True)), key_cols, "left"
    )
    event_ms = F.col("event_timestamp_ms")
    is_missing = F.col("stored").isNull()
    return joined.groupBy("city_name").agg(
        F.count("*").alias("n_readings"),
        F.count("stored").alias("n_stored"),
        F.count_if(is_missing).alias("n_missing"),
        F.max(F.when(~is_missing, event_ms)).alias("last_stored_ms"),
        F.min(F.when(is_missing, event_ms)).alias("first_missing_ms"),
    )


def heavy_keys(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find hot keys that account for at least ``min_percent`` of all keyed messages.

    Keys are cities, so cardinality is low and exact map-side counting is as cheap as a sketch.
    """
    key_counts = (
        messages.filter(F.col("msg_key").isNotNull()).groupBy("msg_key").count()
    )
    counts_with_total = key_counts.select(
        F.hex("msg_key").alias("key_hex"),
        try_decode_utf8("msg_key").alias("city"),
        F.col("count").alias("estimated_messages"),
        key_counts.agg(F.sum("count")).scalar().alias("total_messages"),
    )
    return counts_with_total.filter(
        F.col("estimated_messages") * 100 >= F.col("total_messages") * min_percent
    )


def distinct_observations(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct observations per ingestion hour.

    The row with a null hour is the total, merged from the hourly sketches. Theta sketches depend
    only on the set of values, so duplicates and message order do not affect the estimates.
    """
    observations = parse_valid_payloads(messages).select(
        hour_bucket(F.col("payload")[INGESTION_TIMESTAMP_COLUMN]).alias(
            "ingestion_hour"
        ),
        F.col("payload.id").alias("city_id"),
        F.col("payload.sys.id").alias("station_id"),
        "payload.dt",
    )
    observation_hash = F.xxhash64("city_id", "station_id", "dt")
    hourly_sketches = (
        observations.dropna()
        .groupBy("ingestion_hour")
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(observation_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    return hourly_sketches.rollup("ingestion_hour").agg(
        F.sum("n").alias("n_messages"), estimate.alias("n_observations")
    )
