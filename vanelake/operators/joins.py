"""Helpers that keep joins against large tables cheap."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.columns import row_bytes
from vanelake.functions.times import floor_div
from vanelake.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_SPANS = 10_000
_MAX_RANGES = 32
_COPIES_PER_STEP = 10_000


def broadcast_if_small(
    stored: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure stored rows and mark them for broadcast, or else leave them to an ordinary join."""
    size = stored.agg(F.sum(row_bytes(stored.schema))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def prepare_lookup(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Compute ``rows`` once, and mark them for broadcast if they prove to be small.

    The optimizer sizes an aggregate by its input, so it would shuffle the other side of a join
    before learning that this side is tiny.
    """
    return broadcast_if_small(materialize(rows), max_bytes)


def prune_to_matching_ranges(
    stored: DataFrame, rows: DataFrame, column: str, step: int
) -> DataFrame:
    """The part of ``stored`` that could match ``rows`` on the integer ``column``.

    The filter is a few ranges of constants, so it prunes partitions and row groups. Several ranges
    are used because one stray value would make a single range cover everything.
    """
    return prune_to_spans(
        stored, column, rows.select(column, column).toDF("low", "high"), step
    )


def prune_to_spans(
    stored: DataFrame, column: str, spans: DataFrame, step: int = 1
) -> DataFrame:
    """Like ``overlapping``, for all values of ``column`` from each span's ``low`` to its ``high``.

    Spans that start within one ``step`` are listed as one. If that leaves too many, the step grows.
    """
    while True:
        listed = (
            spans.filter(F.col("low").isNotNull())
            .groupBy(floor_div("low", step))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .select("low", "high")
            .take(_MAX_SPANS + 1)
        )
        if len(listed) <= _MAX_SPANS:
            break
        step *= _MAX_SPANS // _MAX_RANGES
    tests = [
        F.col(column).between(*bounds)
        for bounds in compute_covering_ranges(listed, _MAX_RANGES)
    ]
    return stored.filter(reduce(operator.or_, tests, F.lit(False)))


def compute_covering_ranges(
    spans: Sequence[tuple[int, int]], count: int
) -> list[tuple[int, int]]:
    """Cover spans with at most ``count`` ranges, leaving out the widest gaps."""
    if not spans:
        return []
    lows, highs = zip(*sorted(spans))
    reached = list(accumulate(highs, max))
    gaps = [i for i in range(1, len(lows)) if lows[i] > reached[i - 1]]
    widest_first = sorted(gaps, key=lambda i: reached[i - 1] - lows[i])
    cuts = [0, *sorted(widest_first[: count - 1]), len(lows)]
    return [(lows[start], reached[end - 1]) for start, end in zip(cuts, cuts[1:])]


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """The rows that equal none of ``others`` in ``columns``, null being equal to null."""
    # Copies are merged before the shuffle, since only the left side of an anti join can be split.
    known = others.select(
        *(F.col(name).alias(f"_known_{name}") for name in columns)
    ).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in columns]
    return rows.join(known, same, "left_anti")


def except_all_by_columns(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """What is left of ``rows`` when each of ``others`` cancels one row with the same ``columns``.

    Both sides are counted before the shuffle, so a row with a billion copies travels as a few.
    """
    identity = F.struct(*columns).alias("_identity")
    counted = (
        rows.groupBy(*rows.columns).agg(F.count("*").alias("_n")).select("*", identity)
    )
    cancelled = others.groupBy(identity).agg(F.count("*").alias("_cancelled"))
    through = F.sum("_n").over(Window.partitionBy("_identity").orderBy(*rows.columns))
    left = F.least("_n", through - F.zeroifnull("_cancelled"))
    return _repeat_rows(counted.join(cancelled, "_identity", "left"), left).select(
        *rows.columns
    )


def _repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Each row ``times`` times, in two steps so that no array is as long as a large group."""
    steps = F.sequence("_times", F.lit(1), F.lit(-_COPIES_PER_STEP))
    copies = F.sequence(F.lit(1), F.least("_times", F.lit(_COPIES_PER_STEP)))
    return (
        rows.withColumn("_times", times)
        .filter(F.col("_times") > 0)
        .withColumn("_times", F.explode(steps))
        .withColumn("_times", F.explode(copies))
    )
