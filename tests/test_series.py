"""Check the sliced time series operators against plain Python loops over each full series."""

import random
from itertools import groupby, zip_longest
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.functions.times import floor_div
from vanelake.operators.series import (
    aggregate_runs,
    compute_rolling_stats,
    with_balanced_slices,
    with_next_row,
    with_running_aggregates,
)
from vanelake.session import session_settings

SCHEMA = "key STRING, t BIGINT, value BIGINT"


def make_series(seed: int, count: int) -> list[tuple[int, int | None]]:
    rng, value, points = random.Random(seed), 1, []
    for t in sorted(rng.sample(range(-150, 150), count)):
        value = rng.choice([None, 1, 2]) if rng.random() < 0.2 else value
        points.append((t, value))
    return points


SERIES = {
    "busy": make_series(1, 200),
    "sparse": make_series(2, 12),
    None: make_series(3, 1),
}

slice_widths = pytest.mark.parametrize("width", [1, 7, 1_000])


@pytest.fixture(scope="module")
def points(spark):
    return create_df(
        spark, SCHEMA, [(key, *point) for key in SERIES for point in SERIES[key]]
    )


@slice_widths
def test_next_row_crosses_slice_boundaries(points, width):
    result_df = with_next_row(points, ["key"], "t", floor_div("t", width))
    expected = [
        (key, *point, *next_point)
        for key, series in SERIES.items()
        for point, next_point in zip_longest(series, series[1:], fillvalue=(None, None))
    ]
    result_df = result_df.select("key", "t", "value", "next.*").toDF(
        "key", "t", "value", "t2", "value2"
    )
    assert_same_rows(result_df, expected)


@slice_widths
def test_running_totals_carry_across_slices(points, width):
    result_df = with_running_aggregates(
        points, ["key"], "t", floor_div("t", width), {"before": (F.sum, "value")}
    )
    expected = []
    for key, series in SERIES.items():
        total = None
        for t, value in series:
            expected.append((key, t, value, total))
            total = total if value is None else (total or 0) + value
    assert_same_rows(result_df, expected)


@slice_widths
@pytest.mark.parametrize("shortest", [1, 9])
def test_runs_are_merged_across_slices(points, width, shortest):
    result_df = aggregate_runs(
        points,
        ["key"],
        "t",
        floor_div("t", width),
        "value",
        where=F.col("n") >= shortest,
    )
    expected = []
    for key, series in SERIES.items():
        runs = [list(run) for _, run in groupby(series, lambda point: point[1])]
        for run, next_run in zip_longest(runs, runs[1:], fillvalue=[(None, None)]):
            if len(run) >= shortest:
                expected.append(
                    (key, run[0][1], run[0][0], run[-1][0], len(run), next_run[0][0])
                )
    next_start = F.col("next.start").alias("next_start")
    assert_same_rows(
        result_df.select("key", "value", "start", "end", "n", next_start), expected
    )


def test_balanced_slices_split_skewed_key_without_changing_runs(spark, points):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sliced_df = with_balanced_slices(points, ["key"], "t")
        max_slice_size = max(
            count
            for _, count in collect_sorted_rows(sliced_df.groupBy("slice").count())
        )
        assert max_slice_size < len(SERIES["busy"]) / 4
        result_df = aggregate_runs(sliced_df, ["key"], "t", F.col("slice"), "value")
        assert_same_rows(
            result_df, aggregate_runs(points, ["key"], "t", F.lit(0), "value")
        )


@pytest.mark.parametrize("span", [4, 24, 400])
def test_rolling_windows_include_ties_and_exclude_lower_bound(spark, span):
    rng = random.Random(span)
    rows = [
        (rng.choice("aab"), rng.randrange(-60, 60), rng.randrange(100))
        for _ in range(250)
    ]
    expected = []
    for key, t in {row[:2] for row in rows}:
        values = [
            value
            for row_key, row_t, value in rows
            if row_key == key and t - span < row_t <= t
        ]
        expected.append((key, t, len(values), min(values), max(values), fmean(values)))
    result_df = compute_rolling_stats(
        create_df(spark, SCHEMA, rows), ["key"], "t", "value", span
    )
    assert_same_rows(result_df, expected)
