"""Render conversations as training text that is verified to parse back to the source turns.

The template is a sequence of turns, each in one of four forms::

    [SYS] text [/SYS]    [INST] text [/INST]    [ANSWER] text</s>    [ROLE] name [SAYS] text [/ROLE]

Each turn is first rendered verbatim and round-trip checked. Progressively stronger escaping is
applied only if that check fails, so ordinary text reaches the model unchanged.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.times import floor_div
from vanelake.llm.columns import slice_bytes, let, text_or_empty

TRAINED_ROLE = "assistant"

# The prefix and suffix that wrap the text of each standard role.
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[ANSWER] ", "</s>"),
}
_BEFORE_NAME = "[ROLE] "
_AFTER_NAME = " [SAYS] "
_AFTER_NAMED_TEXT = " [/ROLE]"

# The template delimiters, plus the beginning-of-sequence token added by the tokenizer.
CONTROL_STRINGS = (
    *(marker.strip() for markers in _ROLE_DELIMITERS.values() for marker in markers),
    *(marker.strip() for marker in (_BEFORE_NAME, _AFTER_NAME, _AFTER_NAMED_TEXT)),
    "<s>",
)

# Escaping the first character of a control string is enough to stop a tokenizer from matching it.
_ENTITIES = {"[": "&lsqb;", "<": "&lt;", "&": "&amp;"}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))

# Matches up to the next control string without backtracking, so parsing takes linear time.
_CONTENT_PATTERN = rf"(?:[^\[<]++|(?!{_CONTROL_PATTERN})[\[<])*+"
_TURN_PATTERN = "|".join(
    _CONTENT_PATTERN.join(re.escape(marker.lstrip()) for marker in markers)
    for markers in (
        *_ROLE_DELIMITERS.values(),
        (_BEFORE_NAME, _AFTER_NAME, _AFTER_NAMED_TEXT),
    )
)


def render_turns(turns: DataFrame) -> DataFrame:
    """Render each ``(conv_id, turn, role, text)`` row independently, without a shuffle.

    Returns those columns, ``rendered``, and the lowest ``escape_level`` that round-trips: 0 for no
    escaping, 1 with control strings escaped, 2 with literal escape sequences also escaped. A null
    role or text becomes an empty string. Other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")
    expected = F.array(F.struct(role, text))

    def try_render(level: int, escape: Callable[[Column], Column]) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            result = F.struct(
                rendered.alias("rendered"), F.lit(level).alias("escape_level")
            )
            return F.when(parse_turns(rendered) == expected, result)

        return let(
            _wrap_in_role_delimiters(role, escape(role), escape(text)), check_round_trip
        )

    escapers = (lambda content: content, _escape_controls, _escape_all)
    first_valid = F.coalesce(
        *(try_render(level, escape) for level, escape in enumerate(escapers))
    )
    return (
        turns.select(
            "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
        )
        .withColumn("result", first_valid)
        .select("conv_id", "turn", "role", "text", "result.*")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into one row per ``conv_id``.

    - ``formatted``: the rendered conversation;
    - ``loss_spans``: the ``start`` and ``end`` UTF-8 byte offsets of each assistant text;
    - ``n_escaped_turns``: the number of turns that required escaping;
    - ``round_trip``: whether the full text parsed back to exactly the source turns.

    Rows are ordered by ``turn`` with nulls last, breaking ties by role and text. Duplicate rows are
    kept as repeated turns, and rows with a null ``conv_id`` form one conversation. A conversation
    becomes a single value, limited to 2 GB; use ``format_segments`` for very long logs.
    """
    return _concat_turns(render_turns(turns), ["conv_id"])


def format_segments(turns: DataFrame, segment_turns: int = 1024) -> DataFrame:
    """Like ``format_conversations``, with a row per ``segment`` of ``segment_turns`` turn numbers.

    This distributes a very long conversation across tasks. Concatenating its segments in order
    gives the full text, and loss spans are relative to the start of each segment. Rows with a null
    ``turn`` form the null segment, which comes last.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    segment = floor_div(F.col("turn").cast("long"), segment_turns)
    return _concat_turns(
        render_turns(turns).withColumn("segment", segment), ["conv_id", "segment"]
    )


def _concat_turns(rendered: DataFrame, keys: list[str]) -> DataFrame:
    sort_cols = [F.col("turn").asc_nulls_last(), "role", "text"]
    turn_window = Window.partitionBy(keys).orderBy(*sort_cols)
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    size = F.octet_length("rendered")
    with_offsets = rendered.withColumn("end", F.sum(size).over(cumulative_window))

    prefix, suffix = _ROLE_DELIMITERS[TRAINED_ROLE]
    end = F.col("end")
    span = F.struct(
        (end - size + len(prefix)).alias("start"), (end - len(suffix)).alias("end")
    )
    part = F.struct(
        "end",
        "rendered",
        F.xxhash64("role", "text").alias("source"),
        F.when(F.col("role") == TRAINED_ROLE, span).alias("loss"),
    )
    aggregated = (
        with_offsets.groupBy(keys)
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.count_if(F.col("escape_level") > 0).alias("n_escaped_turns"),
        )
        .withColumn("formatted", F.concat_ws("", "parts.rendered"))
    )
    parsed_hashes = F.transform(
        parse_turns(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return aggregated.select(
        *keys,
        "formatted",
        F.array_compact("parts.loss").alias("loss_spans"),
        "n_escaped_turns",
        (parsed_hashes == F.col("parts.source")).alias("round_trip"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into the ``role`` and unescaped ``text`` of each well-formed turn."""
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), _parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a conversation."""

    def extract_spans(content: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: _unescape(slice_bytes(content, span["start"], span["end"])),
        )

    return let(formatted.cast("binary"), extract_spans)


def _wrap_in_role_delimiters(role: Column, name: Column, content: Column) -> Column:
    standard_cases = (
        F.when(role == standard_role, F.concat(F.lit(prefix), content, F.lit(suffix)))
        for standard_role, (prefix, suffix) in _ROLE_DELIMITERS.items()
    )
    fallback = (
        F.lit(_BEFORE_NAME),
        name,
        F.lit(_AFTER_NAME),
        content,
        F.lit(_AFTER_NAMED_TEXT),
    )
    return F.coalesce(*standard_cases, F.concat(*fallback))


def _parse_turn(turn: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return F.substring(turn, len(prefix) + 1, F.length(turn) - len(prefix + suffix))

    def build_turn(role: Column, content: Column) -> Column:
        return F.struct(role.alias("role"), _unescape(content).alias("text"))

    standard_cases = (
        F.when(
            turn.startswith(prefix),
            build_turn(F.lit(role), strip_delimiters(prefix, suffix)),
        )
        for role, (prefix, suffix) in _ROLE_DELIMITERS.items()
    )
    custom_body = strip_delimiters(_BEFORE_NAME, _AFTER_NAMED_TEXT)
    name, content = (
        F.substring_index(custom_body, _AFTER_NAME, side) for side in (1, -1)
    )
    return F.coalesce(*standard_cases, build_turn(_unescape(name), content))


def _escape_controls(content: Column) -> Column:
    for char in "[<":
        suffixes = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == char)
        content = F.regexp_replace(
            content, f"{re.escape(char)}(?={suffixes})", _ENTITIES[char]
        )
    return content


def _escape_all(content: Column) -> Column:
    suffixes = "|".join(entity[1:] for entity in _ENTITIES.values())
    return _escape_controls(
        F.regexp_replace(content, f"&(?={suffixes})", _ENTITIES["&"])
    )


def _unescape(content: Column) -> Column:
    def decode_entity(text: Column, char: str) -> Column:
        return F.replace(text, F.lit(_ENTITIES[char]), F.lit(char))

    return reduce(decode_entity, _ENTITIES, content)
