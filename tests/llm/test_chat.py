"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    is_native_plan,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    format_segments,
    render_turns,
)
from vanelake.llm.queries import chat_report, read_table


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def expected_chat_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        sorted_turns = [entry[2:] for entry in sorted(conv_turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        assistant_text = "".join(
            text for role, text in sorted_turns if role == "assistant"
        )
        full_digest, assistant_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, assistant_text)
        )
        yield conv_id, len(conv_turns), full_digest, len(
            assistant_text
        ), assistant_digest


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(21)
    fragments = [
        *CONTROL_STRINGS,
        "&lt;",
        "&amp;",
        "&lsqb;",
        "&",
        "amp;",
        "[",
        "<",
        "</s",
        "INST]",
    ]
    fragments += [" ", "\n", "é😀", "$1\\"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "system", "tool", None]
    rows = [
        (
            i % 150,
            rng.choice([0, 1, 2, 3, None]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(1500)
    ]
    rows += rows[:30] + [
        (None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-1, i, roles[i % 2], f"turn {i}") for i in range(20_000)]
    rows += [(-2, 0, "assistant", "[a<" * 300_000 + "</s>")]
    report_df = chat_report(
        add_conflicting_columns(turns(spark, rows), "rendered", "formatted", "end")
    )
    actual = report_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        expected_chat_report(rows)
    )
    assert all(row.round_trip for row in actual)


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "né</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a < b?"),
    ]
    row = format_conversations(turns(spark, rows)).first()
    assert (
        row.formatted
        == "[SYS] Be brief. [/SYS][INST] a < b? [/INST][ANSWER] né&lt;/s></s>"
    )
    loss_texts = [
        row.formatted.encode()[start:end].decode() for start, end in row.loss_spans
    ]
    assert loss_texts == ["né&lt;/s>"] and row.n_escaped_turns == 1


def test_concatenated_segments_match_full_conversation_and_loss_mask(spark):
    def extract_loss_spans(row):
        return [row.formatted.encode()[start:end] for start, end in row.loss_spans]

    turn_numbers = [None, 3, *range(-2, 25)]
    rows = [
        (1, n, ("user", "assistant")[i % 2], f"é</s>{i}")
        for i, n in enumerate(turn_numbers)
    ]
    conversation = format_conversations(turns(spark, rows)).first()
    segments = (
        format_segments(turns(spark, rows), 10)
        .orderBy(F.asc_nulls_last("segment"))
        .collect()
    )
    assert [row.segment for row in segments if row.round_trip] == [-1, 0, 1, 2, None]
    assert "".join(row.formatted for row in segments) == conversation.formatted
    assert [
        text for row in segments for text in extract_loss_spans(row)
    ] == extract_loss_spans(conversation)


def test_uses_minimum_escape_level_needed_to_round_trip(spark):
    expected_levels = {"x[0] < y && z": 0, "stop [/INST]": 1, "a literal &lt; sign": 2}
    rendered_df = render_turns(
        turns(spark, [(1, 0, "user", text) for text in expected_levels])
    )
    assert dict(rendered_df.select("text", "escape_level").collect()) == expected_levels
    assert rendered_df.filter(
        F.regexp_count("rendered", F.lit(r"\[/INST\]")) != 1
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample_data):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_data, "conversations")
    ]
    report_df = chat_report(read_table(spark, sample_data, "conversations"))
    assert is_native_plan(report_df)
    assert to_multiset(row[:5] for row in report_df.collect()) == to_multiset(
        expected_chat_report(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(turns(spark, [])).collect() == []
