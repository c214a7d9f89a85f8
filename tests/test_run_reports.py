"""Tests for reports that aggregate consecutive readings per city. All readings are synthetic."""

from tests.awkward_data import HOUR, MARCH_15
from tests.building import reading, readings
from tests.comparing import assert_same_rows
from vanelake.operators import series
from vanelake.reports.quality import stuck_feeds


def test_stuck_feeds_scales_task_count_without_changing_results(
    spark, monkeypatch, stage_sizes
):
    monkeypatch.setattr(series, "_ROWS_PER_TASK", 4)
    hourly_rows = [
        reading(temp=float(n // 46), ms=MARCH_15 + n * HOUR) for n in range(92)
    ]
    stuck_df = stuck_feeds(readings(spark, hourly_rows)).select("start_ms", "n_times")
    expected = [(MARCH_15, 46), (MARCH_15 + 46 * HOUR, 46)]
    assert stage_sizes(lambda: assert_same_rows(stuck_df, expected)).count(23) >= 2
