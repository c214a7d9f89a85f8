"""Every plan with reference SQL must return the same results as that SQL."""

import json

import pytest

from tests.comparing import (
    assert_same_rows,
    parse_json_object,
    read_records,
    collect_sorted_rows,
)
from vanelake.functions.times import epoch_ms
from vanelake.plans.index import all_plans, sql_for
from vanelake.schemas import INGESTION_TIMESTAMP_COLUMN

PLANS = all_plans()
STATEMENTS = {name: sql for name, plan in PLANS.items() if (sql := sql_for(plan))}


def test_encoded_messages_decode_to_response_bodies_with_ingestion_timestamp(
    spark, awkward_data
):
    def canonicalize(key, document):
        return key, json.dumps(document, sort_keys=True)

    expected = {}
    for response in read_records(awkward_data, "api_responses"):
        body = parse_json_object(response["body"])
        status = response["http_status"]
        if body and status is not None and status < 400:
            ingestion_ms = epoch_ms(response["requested_at"]) + response["elapsed_ms"]
            expected[response["response_id"]] = canonicalize(
                response["city"], {**body, INGESTION_TIMESTAMP_COLUMN: ingestion_ms}
            )
    decoded = [
        canonicalize(
            key and bytes.fromhex(key).decode(), parse_json_object(bytes.fromhex(value))
        )
        for key, value in collect_sorted_rows(
            PLANS["encoded_messages"](spark, awkward_data)
        )
    ]
    assert_same_rows(decoded, list(expected.values()))
