"""End-to-end tests for CLI workflows. All payloads, keys and addresses are fake."""

import json
import shlex
import uuid
from dataclasses import asdict
from functools import partial

import pytest

from tests.awkward_data import MARCH_8, MARCH_15
from tests.building import append_to_topic, create_messages_df, payload
from tests.comparing import collect_sorted_rows
from tests.test_collector import KEY, URL, unreliable_service
from vanelake import cli
from vanelake.cli.flow import API_KEY_ENV_VAR
from vanelake.operators.curation import SECOND_SHAPE
from vanelake.plans.collection.queries import collect_and_publish
from vanelake.sources import datasets
from vanelake.sources.service import HttpService

PAYLOADS = [
    payload(temp=1, ms=MARCH_8 - 1),
    payload(temp=-2, weather=[{"description": "rain"}], wind={"speed": 4}),
    payload("Oslo", 3),
    payload("Oslo", 3),
    payload(temp="4", ms=MARCH_15 - 1),
]


@pytest.fixture
def vanelake(spark, work, monkeypatch):
    """Return a CLI runner that expands ``@label`` to a test table and ``/label`` to a test path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_to_topic(work.topic(), create_messages_df(spark, PAYLOADS))

    def expand_arg(arg):
        if arg.startswith("@"):
            table = work.table(arg[1:])
            return f"{table.name}={table.location}"
        return work.path(arg[1:]) if arg.rfind("/") == 0 else arg

    return lambda line: cli.main([expand_arg(arg) for arg in shlex.split(line)])


@pytest.fixture
def answer(spark, work, vanelake):
    """Return a function that runs a command and reads its output as a DataFrame."""

    def run(line):
        output_path = work.path(uuid.uuid4().hex)
        vanelake(f"{line} --output {output_path}")
        return spark.read.parquet(output_path)

    return run


@pytest.fixture
def sizes(spark, work):
    return lambda *labels: [work.table(label).read(spark).count() for label in labels]


def test_ingest_supports_alternate_schema_via_mapping_file(
    spark, work, vanelake, tmp_path
):
    append_to_topic(
        work.topic(),
        create_messages_df(spark, [b'{"place": {"name": "Bergen"}}'], first_offset=9),
    )
    mapping_path = tmp_path / "shape.json"
    mapping_path.write_text(json.dumps(asdict(SECOND_SHAPE)))
    vanelake(
        f"ingest --topic /topic --table @curated --checkpoint /progress --shape {mapping_path}"
    )
    assert collect_sorted_rows(
        work.table("curated").read(spark).select("city_name").dropna()
    ) == [("Bergen",)]


def test_raw_ingestion_validates_alternate_schema_or_accepts_any_object(
    spark, work, vanelake, sizes, tmp_path
):
    append_to_topic(
        work.topic(),
        create_messages_df(spark, [b'{"now": {"temp_c": 2}}', b'{"now": 1}'], 9),
    )
    mapping_path = tmp_path / "shape.json"
    mapping_path.write_text(json.dumps(asdict(SECOND_SHAPE)))
    source_args = f"--topic /topic --shape {mapping_path}"
    vanelake(
        f"land {source_args} --table @raw --dead-letters @dead --checkpoint /landed"
    )
    vanelake(
        f"route {source_args} --table @fit --dead-letters @unfit --checkpoint /routed"
    )
    vanelake(
        "land --topic /topic --any-object --table @all --dead-letters @none --checkpoint /any"
    )
    vanelake("compact --raw --table @raw --into @merged --table-property tier cold")
    assert sizes("merged", "dead", "fit", "unfit", "all", "none") == [6, 1, 6, 1, 7, 0]
    compacted_table = work.table("merged")
    assert collect_sorted_rows(
        compacted_table.read(spark).select("now.temp_c").dropna()
    ) == [(2.0,)]
    assert collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {compacted_table.name}")
    ) == [("tier", "cold")]


def test_poll_lists_failed_locations(answer, monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, KEY)
    monkeypatch.setattr(
        cli.flow, "HttpService", partial(HttpService, get=unreliable_service)
    )
    cities = "Oslo slow refused empty"
    failed_df = answer(
        f"poll --service-url {URL} --cities {cities} --topic /polled --list-failed"
    )
    assert collect_sorted_rows(failed_df) == [
        (1, "slow", "timeout"),
        (2, "refused", "unauthorized"),
        (3, "empty", "unusable_body"),
    ]


def test_payloads_are_landed_and_dead_letters_replayed(vanelake, answer, sizes):
    vanelake(
        "land --topic /topic --table @raw --dead-letters @dead --checkpoint /progress"
    )
    vanelake("replay --dead-letters @dead --table @curated")
    payloads_df = answer(
        "payloads --table @raw --city London --start 2025-03-15 --end 2025-03-16"
    )
    assert (payloads_df.count(), *sizes("raw", "dead", "curated")) == (3, 4, 1, 1)


def test_topic_is_routed_deduplicated_validated_and_loaded(vanelake, answer, sizes):
    vanelake(
        "route --topic /topic --table @accepted --dead-letters @dead --checkpoint /routed"
    )
    vanelake("unique --topic /topic --table @unique --checkpoint /seen")
    vanelake("validate --topic /topic --table @sound --quarantine @quarantine")
    vanelake("load --topic /topic --table @payloads")
    assert sizes("accepted", "dead", "unique") == [4, 1, 3]
    # The week-old timestamp and the string-typed temperature each fail a validation rule.
    assert sizes("sound", "quarantine", "payloads") == [3, 2, 5]
    assert ("main.pressure", "bigint") in collect_sorted_rows(
        answer("crawl --topic /topic")
    )


def test_curated_table_maintenance_workflow(vanelake, answer, sizes):
    assert answer("backfill --topic /topic --table @curated").count() == 3
    vanelake("republish --table @curated --topic /history")
    vanelake("ingest --topic /history --table @curated --checkpoint /progress")
    vanelake("compact --table @curated --into @compacted")
    vanelake("deduplicate --table @compacted --into @unique")
    vanelake(
        "expire --table @unique --before 2025-03-08 --archive @archive --into @recent"
    )
    vanelake("refresh --table @recent --summary @daily")
    assert sizes("compacted", "unique", "archive", "recent", "daily") == [6, 3, 1, 2, 2]


@pytest.mark.parametrize(
    ("subject", "rows"), [("current", 2), ("wind", 3), ("rain", 1), ("frost", 1)]
)
def test_live_table_is_updated_compacted_and_queried(
    vanelake, answer, empty_data, subject, rows
):
    source_args = (
        f"--topic /topic --directory {datasets.path(empty_data, 'city_directory')}"
    )
    vanelake(f"watch {subject} --table @live {source_args} --checkpoint /progress")
    vanelake(f"squash {subject} --table @live --into @squashed")
    assert answer(f"state {subject} --table @squashed").count() == rows


@pytest.mark.parametrize(("subject", "figure"), [("rain", 2), ("frost", -5.0)])
def test_watch_resumes_from_checkpoint_after_compaction(
    spark, work, vanelake, answer, subject, figure
):
    vanelake(f"watch {subject} --table @live --topic /topic --checkpoint /progress")
    vanelake(f"squash {subject} --table @live --into @squashed")
    new_payload = payload(temp=-5, ms=MARCH_15 + 1, weather=[{"description": "rain"}])
    append_to_topic(
        work.topic(), create_messages_df(spark, [new_payload], first_offset=9)
    )
    vanelake(f"watch {subject} --table @squashed --topic /topic --checkpoint /progress")
    [(_, start_ms, _, metric)] = collect_sorted_rows(
        answer(f"state {subject} --table @squashed")
    )
    assert (start_ms, metric) == (MARCH_15, figure)


def test_publishes_api_call_log(spark, work, vanelake, awkward_data):
    calls_path, targets_path = (
        datasets.path(awkward_data, n) for n in ("api_responses", "poll_targets")
    )
    vanelake(
        f"publish --calls {calls_path} --targets {targets_path} --topic /published"
    )
    expected = collect_and_publish(spark, awkward_data).count()
    assert spark.read.parquet(work.path("published")).count() == expected


def test_missing_table_prints_single_line_error(vanelake, capsys):
    with pytest.raises(SystemExit):
        vanelake("latest --table absent --city Oslo")
    assert capsys.readouterr().err == "vanelake: error: there is no table absent\n"


def test_runs_plan_by_name(answer, awkward_data):
    assert answer(f"run latest_city_readings --data {awkward_data}").count() == 5


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "poll --service-url https://weather.invalid --cities Oslo --topic t",
            API_KEY_ENV_VAR,
        ),
        ("poll --service-url weather.invalid --targets list --topic t", "service URL"),
        (
            "ingest --topic kafka://broker.invalid --table t --checkpoint c",
            "and a name",
        ),
        ("ingest --topic t --table 'a b' --checkpoint c", "not a table name"),
        (
            "ingest --topic t --table t --checkpoint c --shape absent.json",
            "no payload shape",
        ),
        ("watch wind --topic t --table t --checkpoint c", "needs --directory"),
        ("latest --table t --city Oslo --count 0", "positive"),
    ],
)
def test_rejects_invalid_settings_before_spark_starts(
    monkeypatch, capsys, line, complaint
):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit):
        cli.main(shlex.split(line))
    assert complaint in capsys.readouterr().err


def test_stored_readings_are_corrected_merged_and_rebuilt(spark, work, vanelake):
    def read_column_values(column):
        return sorted(
            row[0]
            for row in collect_sorted_rows(
                table.read_with_files(spark).selectExpr(column)
            )
        )

    table = work.curated_table()
    vanelake("ingest --topic /topic --table @curated --checkpoint /ingest")
    append_to_topic(
        work.topic(), create_messages_df(spark, [payload(temp=273.15)], len(PAYLOADS))
    )
    vanelake("ingest --topic /topic --table @curated --checkpoint /ingest")
    vanelake("merge --table @curated")
    assert len(set(read_column_values("_file.file_path"))) == 2

    vanelake("land --topic /topic --table @raw --dead-letters @dead --checkpoint /land")
    vanelake(
        "rebuild --table @curated --raw-table @raw --start 2025-03-14 --end 2025-03-16"
    )
    vanelake("correct --table @curated")
    assert read_column_values("temperature_celsius") == [-2, 0, 1, 3, 3]
