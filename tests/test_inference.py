import json
from dataclasses import replace
from functools import reduce

import pytest

from tests.building import create_messages_df
from tests.comparing import assert_same_rows
from vanelake.jobs.auto_load import column_report, load_payloads
from vanelake.operators.inference import infer_paths
from vanelake.operators.parsing import parse_json_objects


def create_json_messages(spark, *documents):
    return create_messages_df(
        spark, [json.dumps(document).encode() for document in documents]
    )


def test_infers_common_type_for_each_json_path(spark):
    messages_df = create_json_messages(
        spark,
        {
            "n": 1,
            "x": 1,
            "big": 2**63,
            "mixed": {"below": 1},
            "never": None,
            "list": [],
        },
        {"N": True, "x": 1.0, "mixed": 2, "rows": [{"a": None}, {"a": [1]}]},
        ["no object"],
    )
    expected = {
        "n": "bigint",
        "N": "boolean",
        "x": "double",
        "big": "double",
        "mixed": "string",
        "never": "string",
        "list": "array",
        "list[]": "string",
        "rows": "array",
        "rows[]": "object",
        "rows[].a": "array",
        "rows[].a[]": "bigint",
    }
    assert_same_rows(
        infer_paths(parse_json_objects(messages_df)), list(expected.items())
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_load_evolves_schema_and_preserves_mixed_type_values(spark, work, file_format):
    table = replace(work.table("payloads"), format=file_format)
    load_payloads(
        create_json_messages(spark, {"id": 1, "v": 1, "Name": "a", "name": None}),
        table,
        1,
    )
    evolved_document = {"id": "two", "v": 2.5, "NAME": "b", "uv": {"index": []}}
    load_payloads(
        create_json_messages(spark, evolved_document, "no object", {"v": None}),
        table,
        2,
    )

    stored_df = table.read(spark)
    assert_same_rows(
        stored_df.select(
            [stored_df[name].cast("string") for name in ("id", "v", "name", "uv")]
        ),
        [("1", "1", "a", None), ("two", "2.5", "b", '{"index":[]}'), (None,) * 4],
    )
    expected_report = [
        ("id", 1, 2, 3),
        ("v", 1, 2, 3),
        ("name", 1, 2, 3),
        ("uv", 2, 1, 3),
    ]
    assert_same_rows(column_report(spark, table), expected_report)


def test_wide_and_deeply_nested_payloads_load_without_affecting_other_columns(
    spark, work
):
    wide = {f"m{i}": i for i in range(2_001)}
    nested = reduce(lambda acc, _: {"a": acc}, range(12), 7)
    table = work.table("payloads")
    load_payloads(
        create_json_messages(
            spark, wide, nested, {"main": {"temp": 1.5}, "inner": wide}
        ),
        table,
        1,
    )
    field_exprs = [
        "m2000::int",
        "inner:m2000::int",
        f"a:a{'.a' * 10}::int",
        "main:temp::double",
    ]
    totals_df = table.read(spark).selectExpr([f"sum({expr})" for expr in field_exprs])
    assert totals_df.first() == (2_000, 2_000, 7, 1.5)


def test_empty_objects_are_loaded_as_rows(spark, work):
    table = work.table("payloads")
    for load_number, document in enumerate([{}, {"a": 1}, {}], 1):
        load_payloads(create_json_messages(spark, document), table, load_number)
    assert_same_rows(column_report(spark, table), [("a", 2, 1, 3)])


def test_arbitrary_field_names_become_columns_without_sql_injection(spark, work):
    names = ["a` int) using csv --", "${system:user.name}", "a.b", "", "温度", "οδος"]
    names += ["_rescued", "__unconverted__", "json_value", "member_1", "_metadata"]
    table = work.table("payloads")
    load_payloads(create_json_messages(spark, dict.fromkeys(names, 1)), table, 1)
    assert_same_rows(column_report(spark, table), [(name, 1, 1, 1) for name in names])
