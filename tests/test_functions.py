import json
import math

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import HOUR, timestamp_from_ms
from tests.building import create_df
from tests.comparing import collect_sorted_rows
from vanelake.functions.columns import row_bytes
from vanelake.functions.documents import (
    is_nonempty_json_object,
    is_json,
    is_json_object,
    set_json_timestamp,
)
from vanelake.functions.geo import distance_km
from vanelake.functions.text import fingerprint, try_decode_utf8
from vanelake.functions.times import elapsed, event_time, hour_bucket
from vanelake.session import session_settings

LEAST, GREATEST = -(2**63), 2**63 - 1


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Evaluate a column expression over rows, preserving input order, with ANSI mode on and off."""

    def evaluate_column(column, schema, rows):
        indexed_df = create_df(
            spark, f"n INT, {schema}", [(i, *row) for i, row in enumerate(rows)]
        )
        return [
            value
            for _, value in sorted(
                collect_sorted_rows(indexed_df.select("n", column.alias("value")))
            )
        ]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_column


def test_hour_bucket_floors_across_bigint_range(evaluate):
    times = [0, 1, -1, HOUR - 1, HOUR, -HOUR, -HOUR - 1, LEAST, GREATEST]
    assert evaluate(hour_bucket("ms"), "ms BIGINT", zip(times)) == [
        ms // HOUR for ms in times
    ]


def test_event_time_truncates_toward_zero_and_is_null_out_of_range(evaluate):
    times = [1_999, -1_999, None, 253_402_300_800_000, LEAST]
    expected = [timestamp_from_ms(1_000), timestamp_from_ms(-1_000), None, None, None]
    assert evaluate(event_time("ms"), "ms BIGINT", zip(times)) == expected


def test_elapsed_clamps_negative_and_overflowing_durations(evaluate):
    intervals = [(3, 10), (10, 3), (LEAST, GREATEST), (-1, GREATEST), (None, 1)]
    expected = [7, 0, GREATEST, GREATEST, None]
    assert evaluate(elapsed("a", "b"), "a BIGINT, b BIGINT", intervals) == expected


def test_try_decode_utf8_returns_null_for_invalid_bytes(evaluate):
    data = ["é".encode(), b"", b"\xe9", b"\xed\xa0\x80", None]
    assert evaluate(try_decode_utf8("data"), "data BINARY", zip(data)) == [
        "é",
        "",
        None,
        None,
        None,
    ]


def test_fingerprint_avoids_concatenation_collisions(evaluate):
    pairs = [
        (b"ab", b"c"),
        (b"a", b"bc"),
        (None, b"abc"),
        (b"", b"abc"),
        (b"abc", None),
    ]
    pairs += [(b"\xff", b""), (b"\xfe", b"")]
    digests = evaluate(fingerprint("a", "b"), "a BINARY, b BINARY", [*pairs, pairs[0]])
    assert len(set(digests)) == len(pairs) and digests[0] == digests[-1]


def test_json_predicates_classify_text(evaluate):
    expected = {
        ' {\n"a": null}': [True, True, True],
        "{ }": [True, True, False],
        '[{"a": 1}]': [True, False, False],
        "null": [True, False, False],
        '{"a": ': [False, False, False],
        "": [False, False, False],
        None: [False, False, False],
    }
    predicates = F.array(
        is_json("text"), is_json_object("text"), is_nonempty_json_object("text")
    )
    assert evaluate(predicates, "text STRING", zip(expected)) == list(expected.values())


def test_set_json_timestamp_replaces_only_top_level_field(evaluate):
    bodies = [
        ' {"name": "Tromsø", "unknown": [1, {"a": null}], "none": null}',
        '{"ingestion_timestamp_ms": "old", "none": null, "temp": 1.25}',
        '{"ingestion\\u005ftimestamp_ms": 1}',
        '{"inner": {"ingestion_timestamp_ms": 1}}',
    ]
    results = evaluate(set_json_timestamp("body", F.lit(5)), "body STRING", zip(bodies))
    for body, result in zip(bodies, results):
        expected = {**json.loads(body), "ingestion_timestamp_ms": 5}
        assert json.loads(result) == expected
        assert len(json.loads(result, object_pairs_hook=list)) == len(expected)


def test_set_json_timestamp_preserves_surrounding_text(evaluate):
    template = (
        '{"a": 80.0, "b": [1e400, {"ingestion_timestamp_ms": 1}], "c": "ingestion_timestamp_ms",'
        ' "d": "é\\"},", "ingestion_timestamp_ms"%s, "e": -0.10}'
    )
    bodies = [
        template % old for old in (":1", ' : {"x": [1, "}"]}', ':"a,b"', ": null ")
    ]
    results = evaluate(set_json_timestamp("body", F.lit(5)), "body STRING", zip(bodies))
    assert results == [template % ": 5"] * len(bodies)


def test_distance_km_handles_antimeridian_crossing(evaluate):
    coordinates = [
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 10.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    actual = evaluate(
        distance_km(*"abcd"), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", coordinates
    )
    assert actual == pytest.approx([6371 * math.pi / 180, 6371 * math.pi, 0])


def test_row_bytes_includes_string_byte_length(spark):
    df = create_df(spark, "n INT, text STRING", [(1, "é" * 50), (2, None)])
    assert collect_sorted_rows(df.select("n", row_bytes(df.schema))) == [
        (1, 116),
        (2, 16),
    ]
