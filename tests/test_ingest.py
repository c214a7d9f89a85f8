"""Test streaming topic-to-table ingestion across restarts and crashes. All payloads are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.awkward_data import DAY, HOUR, MARCH_15, timestamp_from_ms
from tests.building import (
    INVALID_PARTITION_VALUES,
    append_to_topic,
    create_df,
    create_messages_df,
    payload,
    reading,
    readings,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.operators.curation import DECLARED_SHAPE
from vanelake.operators.raw import RawLayout, extract_raw_number
from vanelake.schemas import (
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
    struct_of,
)
from vanelake.session import session_settings
from vanelake.sinks.tables import CITY_HOUR_PARTITIONING
from vanelake.sources.datasets import SCHEMAS
from vanelake.sources.files import stream_parquet
from vanelake.sources.topic import KafkaTopic
from vanelake.storage import materialize
from vanelake.streaming.ingest import (
    EVENT_HOUR_PARTITIONING,
    start_deduplicated_ingest,
    start_ingest,
    start_ingest_from_commits,
)
from vanelake.streaming.loading import start_load
from vanelake.streaming.routing import start_routing

# Deliberately corrupted message values, mapped to their expected rejection reasons.
BAD_VALUES = {
    None: "empty_value",
    b"\xff\xfe": "invalid_utf8",
    b'{"name": "Lon': "malformed_json",
    payload(temp="7.5"): "type_mismatch",
}


def test_each_run_appends_only_new_messages(spark, work):
    table, topic = work.curated_table(), work.topic()
    for first_offset, values in (
        (0, [payload(), b"broken"]),
        (2, [payload(), payload("Oslo")]),
    ):
        stream = append_to_topic(topic, create_messages_df(spark, values, first_offset))
        start_ingest(stream, table, work.run()).awaitTermination()
    start_ingest(topic.stream(spark), table, work.run()).awaitTermination()

    stored_df = table.read(spark)
    assert set(stored_df.columns) == set(CURATED_COLUMNS)
    assert_same_rows(
        stored_df.select("city_name"), [("London",), (None,), ("London",), ("Oslo",)]
    )
    assert collect_sorted_rows(
        stored_df.groupBy("processing_timestamp").count().select("count")
    ) == [(2,), (2,)]


def test_running_stream_ingests_new_messages(spark, work):
    table, topic = work.curated_table(), work.topic()
    stream = append_to_topic(topic, create_messages_df(spark, [payload()]))
    query = start_ingest(stream, table, replace(work.run(), every="100 milliseconds"))
    try:
        query.processAllAvailable()
        append_to_topic(
            topic, create_messages_df(spark, [payload("Oslo")], first_offset=1)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(spark).select("city_name")) == [
        ("London",),
        ("Oslo",),
    ]


@pytest.mark.parametrize(
    "keep", [(), POSITION_COLUMNS], ids=["readings only", "with positions"]
)
@pytest.mark.parametrize(
    "stored_rows", [2, None], ids=["partly stored", "wholly stored"]
)
def test_batch_replay_after_crash_is_idempotent(spark, work, crash, keep, stored_rows):
    table = work.curated_table()
    values = [payload(INVALID_PARTITION_VALUES[0]), payload(), b"broken"] * 3
    stream = append_to_topic(work.topic(), create_messages_df(spark, values))
    with crash(table, stored_rows):
        start_ingest(stream, table, work.run(), keep=keep).awaitTermination()
    start_ingest(stream, table, work.run(), keep=keep).awaitTermination()
    expected = [(INVALID_PARTITION_VALUES[0], 3), ("London", 3), (None, 3)]
    assert_same_rows(table.read(spark).groupBy("city_name").count(), expected)


def test_load_replay_preserves_identical_rows_from_other_batches(spark, work, crash):
    table = work.curated_table()
    rows = [reading()] * 2 + [reading(""), reading(stored_ms=0)]

    def run_load():
        stream = stream_parquet(spark, work.path("input"), CURATED_SCHEMA)
        start_load(stream, table, work.run()).awaitTermination()

    for _ in range(2):
        readings(spark, rows).write.mode("append").parquet(work.path("input"))
        with crash(table, rows=2):
            run_load()
        run_load()
    run_load()
    expected = [reading()] * 2 + [reading(None), reading(stored_ms=0)]
    assert_same_rows(table.read(spark).select(*CURATED_COLUMNS), expected * 2)


def test_restart_can_add_column(spark, work):
    table = work.curated_table()
    shapes = (DECLARED_SHAPE, DECLARED_SHAPE.with_fields(pressure_hpa="main.pressure"))
    for offset, shape in enumerate(shapes):
        stream = append_to_topic(
            work.topic(), create_messages_df(spark, [payload()], offset)
        )
        start_ingest(
            stream, table, work.run(), shape, POSITION_COLUMNS
        ).awaitTermination()
    assert collect_sorted_rows(
        table.read(spark).select("msg_offset", "pressure_hpa")
    ) == [(0, None), (1, 1012)]


def test_resumes_from_latest_offset_commit_when_checkpoint_is_missing(spark, work):
    rewound_commits = [
        (1, "stream", 0, 3, timestamp_from_ms(1)),
        (2, "stream", 0, 1, timestamp_from_ms(2)),
    ]
    commits_df = create_df(
        spark,
        SCHEMAS["offset_commits"],
        [*rewound_commits, (3, "other", 0, 9, timestamp_from_ms(3))],
    )
    table, topic = work.curated_table(), work.topic()
    append_to_topic(topic, create_messages_df(spark, [payload()] * 4))
    for _ in range(2):
        start_ingest_from_commits(
            topic, commits_df, "stream", table, work.run()
        ).awaitTermination()
    assert collect_sorted_rows(table.read(spark).select("msg_offset")) == [(2,), (3,)]


def test_resuming_large_backlog_writes_one_file_per_city(spark, work, monkeypatch):
    monkeypatch.setattr("vanelake.sources.files._BATCH_BYTES_PER_CORE", 1)
    commits_df = create_df(
        spark, SCHEMAS["offset_commits"], [(1, "stream", 0, 0, timestamp_from_ms(1))]
    )
    table = work.curated_table()
    topic = work.topic()
    cities = ["London", "Oslo", "", None]
    for first_offset in (0, 4, 8):
        append_to_topic(
            topic, create_messages_df(spark, map(payload, cities), first_offset)
        )
    for _ in range(2):
        start_ingest_from_commits(
            topic, commits_df, "stream", table, work.run()
        ).awaitTermination()

    stored_df = table.read_whole(spark)
    expected = [(offset, cities[offset % 4] or None) for offset in range(1, 12)]
    assert_same_rows(stored_df.select("msg_offset", "city_name"), expected)
    assert len(stored_df.inputFiles()) == 3


def test_oversized_batch_writes_one_file_per_low_volume_city(spark, work):
    table = work.curated_table()
    topic = work.topic()
    n_cities = 24
    values = [payload(f"Town {i}") for i in range(n_cities)] * 800
    writer = create_messages_df(spark, values).coalesce(1).write
    writer.option("maxRecordsPerFile", len(values) // 8).parquet(topic.path)
    small_task_conf = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "48k",
    }
    with session_settings(spark, small_task_conf):
        start_ingest(
            topic.stream(spark), table, work.run(), keep=POSITION_COLUMNS
        ).awaitTermination()

    stored_df = table.read_whole(spark)
    assert (stored_df.count(), len(stored_df.inputFiles())) == (len(values), n_cities)


def test_explicit_topic_batch_size_applies_to_whole_backlog(spark, work):
    topic = replace(work.topic(), files_per_batch=1)
    for offset in range(2):
        append_to_topic(topic, create_messages_df(spark, [payload()], offset))
    stream = topic.stream(spark, whole_backlog=True)
    start_ingest(stream, work.table("unpartitioned"), work.run()).awaitTermination()
    assert work.run().batches_begun(spark) == 2

    for options in ({}, {"maxOffsetsPerTrigger": "5"}):
        reader_options = KafkaTopic("broker:9092", options=options).reader_options(
            spark, whole_backlog=True
        )
        assert reader_options.get("maxOffsetsPerTrigger") == options.get(
            "maxOffsetsPerTrigger"
        )


@pytest.mark.parametrize("n_partitions", [3, 300])
def test_consumed_offset_filter_is_pushed_down_to_scan(
    spark, work, capsys, n_partitions
):
    partitions = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions)))
    append_to_topic(
        work.topic(),
        create_messages_df(spark, [b"{}"] * 7).withColumn("msg_partition", partitions),
    )
    last_offsets = {partition: partition % 7 for partition in range(n_partitions)}
    writer = (
        work.topic().stream(spark, last_offsets).writeStream.trigger(availableNow=True)
    )
    query = writer.start(work.path("unread"), checkpointLocation=work.run().checkpoint)
    query.awaitTermination()

    query.explain()
    assert re.search(
        r"PushedFilters: \[[^\]]*msg_partition.*msg_offset", capsys.readouterr().out
    )
    expected = [
        (p, o)
        for p in range(n_partitions + 1)
        for o in range(last_offsets.get(p, -1) + 1, 7)
    ]
    assert_same_rows(
        spark.read.parquet(work.path("unread")).select(*POSITION_COLUMNS), expected
    )


def test_deduplicates_retries_across_restarts_and_crashes(spark, work, crash):
    table = work.table("unique", EVENT_HOUR_PARTITIONING)
    topic = work.topic()
    old_payload = payload(ms=MARCH_15 - 30 * DAY)
    new_payload = payload()

    def run_ingest(messages_df):
        start_deduplicated_ingest(
            append_to_topic(topic, messages_df), table, work.run()
        ).awaitTermination()

    with crash(table, rows=1):
        run_ingest(create_messages_df(spark, [old_payload, new_payload, new_payload]))
    run_ingest(
        create_messages_df(
            spark, [old_payload, payload(cod=200), new_payload], first_offset=3
        )
    )
    run_ingest(create_messages_df(spark, [new_payload], first_offset=6, key=None))
    assert collect_sorted_rows(table.read(spark).select("msg_offset")) == [
        (0,),
        (1,),
        (4,),
        (6,),
    ]


def test_crash_between_routed_writes_creates_no_duplicates(spark, work, crash):
    accepted = work.table("accepted")
    dead_letters = work.table("dead_letters")
    messages_df = create_messages_df(
        spark, [b"{}", payload(), *BAD_VALUES], key=b"\xff"
    )
    stream = append_to_topic(work.topic(), messages_df)
    with crash(accepted):
        start_routing(stream, accepted, dead_letters, work.run()).awaitTermination()
    start_routing(stream, accepted, dead_letters, work.run()).awaitTermination()

    rejected_df = dead_letters.read(spark)
    assert_same_rows(
        rejected_df.select("msg_value", "reason"), list(BAD_VALUES.items())
    )
    assert_same_rows(
        accepted.read(spark).unionByName(rejected_df.drop("reason")), messages_df
    )


def test_raw_sink_writes_complete_payloads_partitioned_by_key_and_hour(
    spark, work, caplog
):
    sink = work.raw_sink()
    valid = [payload("Soho", wind={"gust": 9.5}, uv=3), payload(ms=None)]
    stream = append_to_topic(
        work.topic(), create_messages_df(spark, [*valid, *BAD_VALUES])
    )
    sink.start(stream, work.run()).awaitTermination()

    raw_df = sink.table.read(spark)
    assert_same_rows(
        raw_df.select(
            "json_value", "name", extract_raw_number(raw_df, "wind.gust"), "uv"
        ),
        [
            (valid[0].decode(), "Soho", 9.5, "3"),
            (valid[1].decode(), "London", None, None),
        ],
    )
    partitions = {tuple(file.split("/")[-3:-1]) for file in raw_df.inputFiles()}
    assert ("city=London", f"ingestion_hour={MARCH_15 // HOUR}") in partitions and len(
        partitions
    ) == 2
    rejected_df = sink.dead_letters.read(spark).select("msg_value", "reason")
    assert_same_rows(rejected_df, list(BAD_VALUES.items()))
    errors = collect_sorted_rows(sink.error_log.read(spark).select("reason", "value"))
    assert (
        len(errors) == len(BAD_VALUES) and ("malformed_json", '{"name": "Lon') in errors
    )
    assert "rejected 1 messages as invalid_utf8" in caplog.text


def test_undeclared_numeric_field_accepts_integers_then_floats(spark, work):
    sink = work.raw_sink()
    for offset, gust in enumerate([9, 9.5, "10"]):
        sink.land(
            create_messages_df(
                spark, [payload(wind={"gust": gust, "speed": 1})], offset
            )
        )
    raw_df = sink.table.read(spark)
    wind_df = raw_df.select(
        extract_raw_number(raw_df, "wind.gust"),
        extract_raw_number(raw_df, "wind.speed"),
    )
    assert_same_rows(wind_df, [(9.0, 1.0), (9.5, 1.0), (None, 1.0)])


def test_dead_letter_topic_receives_original_bytes(spark, work):
    sink = replace(work.raw_sink(), dead_letter_topic=work.topic())
    sink.land(create_messages_df(spark, [payload(), *BAD_VALUES]))
    published_df = work.topic().read(spark).select("msg_key", "msg_value")
    assert_same_rows(published_df, [(b"London", value) for value in BAD_VALUES])


def test_raw_sink_writes_no_duplicates_after_crash(spark, work, crash):
    sink = work.raw_sink()
    stream = append_to_topic(
        work.topic(), create_messages_df(spark, [payload()] * 3 + [b"broken"] * 2)
    )
    for table in (sink.table, sink.dead_letters):
        with crash(table, rows=1):
            sink.start(stream, work.run()).awaitTermination()
    sink.start(stream, work.run()).awaitTermination()

    tables = (sink.table, sink.dead_letters, sink.error_log)
    offsets = [
        collect_sorted_rows(table.read(spark).select("msg_offset")) for table in tables
    ]
    assert offsets == [[(0,), (1,), (2,)], [(3,), (4,)], [(3,), (4,)]]


@pytest.mark.parametrize(
    "schema", [PAYLOAD_SCHEMA, None], ids=["declared", "no schema"]
)
def test_raw_table_is_independent_of_message_batching(spark, work, schema):
    edge_case_fields = {
        "温度 `a.b`": 1,
        "x" * 200: 2,
        "city": 3,
        "Name": 4,
        "__unconverted__": 5,
        "": 6,
    }
    values = [
        payload(uv=3),
        payload(UV={"index": 1}, rain={"1h": 0.5}),
        payload(uv=4, UV=5, **edge_case_fields),
    ]
    bulk_sink = replace(work.raw_sink(), schema=schema)
    bulk_sink.land(create_messages_df(spark, values))
    incremental_sink = replace(
        bulk_sink, table=work.table("singly", CITY_HOUR_PARTITIONING)
    )
    for offset in (1, 2, 0):
        incremental_sink.land(create_messages_df(spark, [values[offset]], offset))

    raw_df = bulk_sink.table.read(spark)
    assert sorted(raw_df.dtypes) == sorted(incremental_sink.table.read(spark).dtypes)
    rows = [row.asDict() for row in raw_df.orderBy("msg_offset").collect()]
    assert rows == [
        row.asDict()
        for row in incremental_sink.table.read(spark).sort("msg_offset").collect()
    ]
    assert [row["uv"] for row in rows] == ["3", '{"index":1}', "5"]
    names = [
        "温度 `a.b`",
        "x" * 200,
        "payload_city",
        "payload___unconverted__",
        "",
        "city",
    ]
    assert [rows[2][name] for name in names] == ["1", "2", "3", "5", "6", "London"]


def test_wide_payload_preserves_all_raw_columns(spark, work):
    sink = work.raw_sink()
    extra_fields = {f"m{i}": i for i in range(2_001)}
    sink.land(create_messages_df(spark, [payload(uv=3), payload(**extra_fields)]))
    raw_df = sink.table.read(spark).select("uv", "m2000", "main.temp")
    assert_same_rows(raw_df, [("3", None, 7.5), (None, "2000", 7.5)])


def test_only_payloads_with_new_fields_are_reparsed(spark):
    layout = RawLayout(struct_of(PAYLOAD_SCHEMA), stored=["uv"])
    parsed_df = layout.parse(
        create_messages_df(spark, [payload(), payload(uv=1), payload(uv=1, snow=2)])
    )
    assert collect_sorted_rows(parsed_df.select("msg_offset", "new_members")) == [
        (0, []),
        (1, []),
        (2, ["snow"]),
    ]


def test_write_parallelism_scales_with_batch_size(spark, work, monkeypatch):
    sink = work.raw_sink()
    n_hours = 8 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr("vanelake.streaming.raw_sink.TASK_BYTES", len(payload()) // 2)
    sink.land(
        create_messages_df(
            spark, [payload(ms=MARCH_15 + day * DAY) for day in range(n_hours)] * 2
        )
    )
    files = sink.table.read_whole(spark).inputFiles()
    task_ids = {re.search(r"part-(\d+)", file)[1] for file in files}
    assert len(files) == n_hours and len(task_ids) > n_hours / 4


def test_new_fields_and_undeclared_timestamp_share_one_json_parse(spark, capsys):
    timestamps = [MARCH_15, "1", 1.5, 2**70, {"uv": [1]}, None]
    layout = RawLayout(StructType(), stored=[])
    parsed_df = layout.parse(
        create_messages_df(spark, [payload(ms=ms, uv=3) for ms in timestamps])
    )
    raw_df = layout.rows(materialize(parsed_df))
    raw_df.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
    expected = [(MARCH_15, "3")] + [(None, "3")] * 5
    assert_same_rows(raw_df.select("ingestion_timestamp_ms", "uv"), expected)
