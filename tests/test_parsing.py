import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_data import MARCH_15, timestamp_from_ms
from tests.building import create_messages_df, payload, readings
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.operators.curation import (
    DECLARED_SHAPE,
    SECOND_SHAPE,
    PayloadShape,
    curate,
    curate_shapes,
    encode_readings,
    with_processing_time,
)
from vanelake.operators.parsing import classify_messages, flatten_payloads, split_valid
from vanelake.operators.repair import unquote_numbers

ALL_NULLS = (None, None, None, None)

# Synthetic payloads, many deliberately corrupted, each with its expected rejection reason and the
# city, temperature, humidity and description that can still be parsed.
CASES = [
    (
        b'{"weather":[{"description":"mist"},{"description":"x"}]}',
        None,
        (None, None, None, "mist"),
    ),
    (b'{"name":"Oslo","weather":[]}', None, ("Oslo", None, None, None)),
    (
        b'{"name":"Oslo","weather":[null,{"description":"x"}]}',
        None,
        ("Oslo", None, None, None),
    ),
    (b'{"name":"Oslo","main":null}', None, ("Oslo", None, None, None)),
    (b'{"main":{"temp":7,"humidity":80}}', None, (None, 7.0, 80, None)),
    ('{"name":"Tromsø \\u00e9","uv":3}'.encode(), None, ("Tromsø é", None, None, None)),
    (b'{"name":12}', None, ("12", None, None, None)),
    (b'{"name":""}', None, ALL_NULLS),
    (b'{"Name":"Oslo"}', None, ALL_NULLS),
    (b'{"place":{"name":"Oslo"}}', None, ALL_NULLS),
    (b"{}", None, ALL_NULLS),
    (
        b'{"name":"Oslo","main":{"temp":"7","humidity":8}}',
        "type_mismatch",
        ("Oslo", None, 8, None),
    ),
    (
        b'{"main":{"temp":1.5,"humidity":80.5}}',
        "type_mismatch",
        (None, 1.5, None, None),
    ),
    (
        b'{"main":{"temp":1.5,"humidity":3000000000}}',
        "type_mismatch",
        (None, 1.5, None, None),
    ),
    (
        b'{"main":[{"temp":1}],"name":"Oslo"}',
        "type_mismatch",
        ("Oslo", None, None, None),
    ),
    (
        b'{"weather":[{"description":"mist"},5]}',
        "type_mismatch",
        (None, None, None, "mist"),
    ),
    (b'{"cod":"200","name":"Oslo"}', "type_mismatch", ("Oslo", None, None, None)),
    (b'{"name":"Oslo","main":{', "malformed_json", ALL_NULLS),
    (b'[{"name":"Oslo"}]', "malformed_json", ALL_NULLS),
    (b"null", "malformed_json", ALL_NULLS),
    (None, "empty_value", ALL_NULLS),
    (b"", "empty_value", ALL_NULLS),
    (b" \r\n", "empty_value", ALL_NULLS),
    (b'{"name":"\xff"}', "invalid_utf8", ALL_NULLS),
]


@pytest.fixture(scope="module")
def cases(spark):
    return create_messages_df(spark, [value for value, _, _ in CASES])


def test_curate_extracts_parseable_fields_from_every_message(cases):
    result_df = curate(cases, keep=["msg_offset"]).drop(
        "wind_speed_mps", "event_timestamp_ms"
    )
    assert_same_rows(
        result_df, [(offset, *case[2]) for offset, case in enumerate(CASES)]
    )


def test_each_message_is_accepted_or_rejected_with_reason(cases):
    valid_df, rejected_df = split_valid(classify_messages(cases))
    assert valid_df.columns == cases.columns
    combined_df = rejected_df.unionByName(valid_df, allowMissingColumns=True)
    assert_same_rows(
        combined_df.select("msg_value", "reason"), [case[:2] for case in CASES]
    )


def test_flattening_counts_null_elements_and_preserves_empty_strings(spark):
    flattened_df = flatten_payloads(
        create_messages_df(spark, [payload("", weather=[None, {"id": 3}])], key=b"\xff")
    )
    result_df = flattened_df.select(
        "city", "name", "weather_count", "weather_id", "main_pressure"
    )
    assert collect_sorted_rows(result_df) == [(None, "", 2, None, 1012)]


def test_new_payload_shape_needs_only_a_field_mapping(spark):
    field_mapping = {"city_name": "site.label", "temperature_celsius": "tenths[1]"}
    schema = "site STRUCT<label: STRING>, tenths ARRAY<DOUBLE>"
    third_shape = PayloadShape(
        "third", schema, field_mapping, {"temperature_celsius": 10}, marker="site"
    )
    payloads = [
        payload("A", 1.0),
        b'{"place": {"name": "B"}, "now": {"temp_c": 2, "wind_kph": 36}}',
        b'{"site": {"label": "C"}, "tenths": [0, 30]}',
        b"[]",
    ]
    result_df = curate_shapes(
        create_messages_df(spark, payloads), DECLARED_SHAPE, [SECOND_SHAPE, third_shape]
    )
    assert_same_rows(
        result_df.select("shape", "city_name", "temperature_celsius", "wind_speed_mps"),
        [
            ("declared", "A", 1.0, None),
            ("second", "B", 2.0, 10.0),
            ("third", "C", 3.0, None),
        ],
    )


def test_mapping_to_unknown_field_raises(cases):
    with pytest.raises(ValueError, match="no member 'presure'"):
        curate(cases, DECLARED_SHAPE.with_fields(pressure_hpa="main.presure"))


def test_only_valid_json_numbers_are_unquoted(spark):
    expected = {
        "7.5": 7.5,
        "-1e1": -10.0,
        " 7": None,
        "7 C": None,
        "7,5": None,
        "07": None,
    }
    repaired_df = unquote_numbers(
        create_messages_df(spark, [payload(temp=text) for text in expected])
    )
    result_df = repaired_df.select(
        "msg_offset", "payload.main.temp", F.isnull("payload")
    )
    assert_same_rows(
        result_df,
        [(offset, temp, temp is None) for offset, temp in enumerate(expected.values())],
    )


def test_processing_time_uses_given_timestamp_or_single_current_timestamp(cases):
    def collect_timestamps(df):
        return set(collect_sorted_rows(df.select("processing_timestamp")))

    assert collect_timestamps(
        with_processing_time(cases, timestamp_from_ms(MARCH_15))
    ) == {(timestamp_from_ms(MARCH_15),)}
    start_time = datetime.now(timezone.utc)
    [(processing_time,)] = collect_timestamps(with_processing_time(cases))
    assert start_time <= processing_time <= datetime.now(timezone.utc)


_NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)
_READINGS = st.tuples(
    st.none() | st.text(min_size=1),
    _NUMBERS,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    _NUMBERS,
    st.none() | st.text(),
    st.none() | st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_READINGS, min_size=5, max_size=25))
def test_readings_round_trip_through_encode_and_curate(spark, rows):
    readings_df = readings(spark, [(*row, timestamp_from_ms(0)) for row in rows])
    assert collect_sorted_rows(
        curate(encode_readings(readings_df))
    ) == collect_sorted_rows(readings_df.drop("processing_timestamp"))


def test_encoding_writes_explicit_nulls(spark):
    readings_df = readings(
        spark,
        [(None, float("nan"), None, float("inf"), None, None, timestamp_from_ms(0))],
    )
    [(key, value)] = collect_sorted_rows(encode_readings(readings_df))
    assert key is None
    assert json.loads(value) == {
        "name": None,
        "main": {"temp": None, "humidity": None},
        "wind": {"speed": None},
        "weather": [{"description": None}],
        "ingestion_timestamp_ms": None,
    }
