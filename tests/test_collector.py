"""Tests for the collector using HTTP service stubs. All keys and addresses are fake."""

import json
import time
from collections import Counter
from urllib.error import URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext

from tests.awkward_data import timestamp_from_ms
from tests.building import create_df, create_messages_df, payload
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    parse_json_object,
    read_records,
    collect_sorted_rows,
)
from vanelake.functions.times import epoch_ms
from vanelake.jobs.collector import (
    fetch_payloads,
    fetch_with_fallback,
    poll,
    publish_calls,
)
from vanelake.plans.collection.queries import collect_and_publish
from vanelake.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, struct_of
from vanelake.sources.datasets import SCHEMAS
from vanelake.sources.service import HttpService
from vanelake.sources.topic import FolderTopic, from_kafka, topic_at

URL = "https://weather.invalid/now"
KEY = "made-up-key"

_call_counts = Counter()


def unreliable_service(url: str, timeout: float) -> tuple[int, bytes]:
    query = dict(parse_qsl(urlsplit(url).query, keep_blank_values=True))
    outcome = {
        "slow": TimeoutError(url),
        "slow to connect": URLError(TimeoutError(url)),
        "unreachable": URLError(url),
        "refused": (401, json.dumps({"error": url}).encode()),
        "html": (200, b"<html>"),
        "binary": (200, b"\xff"),
        "empty": (200, b"{}"),
    }.get(query["q"])
    if isinstance(outcome, Exception):
        raise outcome
    echo_body = {**query, "key": query["key"] == KEY, "timeout": timeout}
    return outcome or (200, json.dumps(echo_body).encode())


def timing_service(url: str, timeout: float) -> tuple[int, bytes]:
    start_time = time.time()
    time.sleep(0.1)
    return (
        200,
        json.dumps([start_time, time.time(), TaskContext.get().partitionId()]).encode(),
    )


def recovering_service(url: str, timeout: float) -> tuple[int, bytes]:
    """Return the next HTTP status code listed in the city name on each call."""
    statuses = dict(parse_qsl(urlsplit(url).query))["q"].split()
    _call_counts[url] += 1
    return int(statuses[_call_counts[url] - 1]), b'{"fresh": true}'


def targets(spark, cities, api_keys=None):
    rows = zip(range(len(cities)), cities, api_keys or [KEY] * len(cities))
    return create_df(spark, "target_id BIGINT, city STRING, api_key STRING", rows)


def test_poll_tolerates_failures_and_publishes_valid_payloads(spark, work):
    expected_errors = {
        "São Paulo & more": None,
        "empty": None,
        "slow": "timeout",
        "slow to connect": "timeout",
        **dict.fromkeys(["unreachable", "refused", "html", "binary"], "request_error"),
    }
    service = HttpService(URL, get=unreliable_service)
    start_ms = time.time_ns() // 1_000_000
    result_df = poll(targets(spark, list(expected_errors)), service, work.topic())

    assert_same_rows(result_df.select("city", "error"), list(expected_errors.items()))
    [(key, value)] = collect_sorted_rows(
        work.topic().read(spark).select("msg_key", "msg_value")
    )
    published = json.loads(value)
    assert start_ms <= published.pop("ingestion_timestamp_ms") <= time.time() * 1_000
    assert published == {"key": True, "q": key.decode(), "aqi": "no", "timeout": 10}
    assert KEY not in repr(collect_sorted_rows(result_df))


def test_skips_request_for_target_without_api_key(spark):
    missing_key_df = targets(spark, ["slow", None], [None, ""])
    result_df = fetch_payloads(missing_key_df, HttpService(URL, get=unreliable_service))
    assert (
        collect_sorted_rows(result_df.select("payload", "error"))
        == [(None, "missing_key")] * 2
    )


@pytest.mark.parametrize("limit", [3, HttpService.max_in_flight])
def test_requests_run_concurrently_across_tasks_within_limit(spark, limit):
    result_df = fetch_payloads(
        targets(spark, ["Oslo"] * 60), HttpService(URL, limit, get=timing_service)
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    calls = [
        json.loads(text) for (text,) in collect_sorted_rows(result_df.select("payload"))
    ]
    in_flight = [
        sum(start <= now < end for start, end, _ in calls) for now, _, _ in calls
    ]
    assert (
        1 < max(in_flight) <= limit
        and len({partition_id for _, _, partition_id in calls}) > 1
    )


def test_retries_only_transient_failures_before_fallback(spark):
    expected = {
        "503 429 200": (3, "service", '{"fresh": true}'),
        "500 500 500 200": (3, "last_known", payload().decode()),
        "404 200": (1, "none", None),
    }
    service = HttpService(URL, get=recovering_service, backoff_ms=1)
    published_df = create_messages_df(
        spark, [payload(temp=1), payload(), b"{}"], key=b"500 500 500 200"
    )
    result_df = fetch_with_fallback(
        targets(spark, list(expected)), service, published_df, retries=2
    )
    assert {row.city: row[2:] for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    "url", ["file:///etc/hosts", "weather.invalid", f"{URL}?key={KEY}"]
)
def test_rejects_invalid_service_url(url):
    with pytest.raises(ValueError, match="service URL"):
        HttpService(url)


def test_validates_target_columns_before_fetching(spark):
    with pytest.raises(ValueError, match="lacks the columns api_key"):
        fetch_payloads(targets(spark, ["Oslo"]).drop("api_key"), HttpService(URL))


def test_published_payloads_match_logged_bodies_except_ingestion_timestamp(
    spark, awkward_data
):
    target_ids_with_key = {
        row["target_id"]
        for row in read_records(awkward_data, "poll_targets")
        if row["api_key"]
    }
    expected = {}
    for call in read_records(awkward_data, "api_responses"):
        body = parse_json_object(call["body"])
        status = call["http_status"]
        if (
            body
            and call["target_id"] in target_ids_with_key
            and status is not None
            and status < 400
        ):
            timestamp_ms = epoch_ms(call["requested_at"]) + call["elapsed_ms"]
            expected[call["response_id"]] = {
                **body,
                "ingestion_timestamp_ms": timestamp_ms,
            }

    def canonicalize(documents):
        return sorted(json.dumps(document, sort_keys=True) for document in documents)

    published = collect_sorted_rows(
        collect_and_publish(spark, awkward_data).select("payload")
    )
    expected_json = canonicalize(expected.values())
    assert (
        expected_json
        and canonicalize(json.loads(text) for (text,) in published) == expected_json
    )


def test_body_is_not_published_when_timestamp_cannot_be_set(spark, work):
    body = '{"name": "a", "name": "b", "ingestion_timestamp_ms": 1}'
    calls_df = create_df(
        spark,
        SCHEMAS["api_responses"],
        [(1, 1, "Oslo", timestamp_from_ms(5), 7, 200, body)],
    )
    publish_calls(calls_df, work.topic())
    assert work.topic().read(spark).isEmpty()


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, work):
    topic = work.topic()
    batch_df = create_df(spark, "msg_key BINARY, msg_value BINARY", [(None, b"x")] * 9)
    topic.publish(batch_df)
    topic.publish(batch_df)
    assert (
        len(set(collect_sorted_rows(topic.read(spark).select(*POSITION_COLUMNS)))) == 18
    )


def test_topic_address_resolves_to_folder_or_kafka_topic(spark):
    assert topic_at("/data/topic") == FolderTopic("/data/topic")
    topic = topic_at(
        "kafka://one.invalid:9092,two.invalid:9092/weather?minPartitions=99"
    )
    reader_options = topic.reader_options(spark)
    writer_options = topic.writer_options()
    assert (
        reader_options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    )
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "weather",
        "earliest",
    )
    assert reader_options["minPartitions"] == "99"
    starting_offsets = json.loads(topic.starting_offsets({1: 41}, n_partitions=3))
    assert starting_offsets == {"weather": {"0": -2, "1": 42, "2": -2}}
    required_options = {"topic": "weather", "kafka.acks": "all", "kafka.retries": "3"}
    assert writer_options.items() >= required_options.items()
    with pytest.raises(ValueError, match="needs bootstrap servers and a name"):
        topic_at("kafka://one.invalid:9092")


def test_converts_kafka_records_to_message_schema(spark):
    schema = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP, timestampType INT"""
    messages_df = from_kafka(
        create_df(
            spark, schema, [(b"k", b"v", "weather", 3, 7, timestamp_from_ms(5), 0)]
        )
    )
    assert messages_df.schema == struct_of(MESSAGE_SCHEMA)
    assert collect_sorted_rows(messages_df) == [
        (3, 7, "weather", b"k", b"v", timestamp_from_ms(5), 0)
    ]
