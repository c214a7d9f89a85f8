"""Health reports for the collectors' API calls. Duplicate log entries are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.operators.quantiles import percentile, with_cumulative_counts
from vanelake.operators.series import (
    repartition_by_slice,
    aggregate_runs,
    estimate_task_count,
    with_balanced_slices,
)
from vanelake.sources.service import call_succeeded, call_timed_out, status_is_ok

_OUTCOMES = ("n_timeouts", "n_unreachable", "n_http_errors", "n_usable", "n_unusable")


def collector_health(calls: DataFrame, targets: DataFrame) -> DataFrame:
    """Count each collector's calls by outcome and compute their mean and exact p95 latency.

    Calls with no match in ``targets`` have a null ``collector_id``.
    """
    outcome = (
        F.when(call_timed_out(), "n_timeouts")
        .when(F.col("http_status").isNull(), "n_unreachable")
        .when(~status_is_ok(), "n_http_errors")
        .when(call_succeeded(), "n_usable")
        .otherwise("n_unusable")
    )
    latency_counts = (
        calls.select("response_id", "target_id", "elapsed_ms", outcome.alias("outcome"))
        .distinct()
        .join(targets.select("target_id", "collector_id"), "target_id", "left")
        .groupBy("collector_id", "elapsed_ms")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
    )
    return (
        with_cumulative_counts(latency_counts, ["collector_id"], "elapsed_ms")
        .groupBy("collector_id")
        .agg(
            F.sum("n").alias("n_calls"),
            *(F.sum(name).alias(name) for name in _OUTCOMES),
            (F.sum(F.col("elapsed_ms") * F.col("n")) / F.sum("n")).alias(
                "mean_elapsed_ms"
            ),
            percentile("elapsed_ms", 95).alias("p95_elapsed_ms"),
        )
    )


def failure_streaks(calls: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed calls per target, with the time of the next success."""
    call = F.struct("requested_at", "response_id", "http_status").alias("call")
    outcomes = calls.select(
        "target_id", call, call_succeeded().alias("succeeded")
    ).distinct()
    # Any number of calls may share a timestamp, so time slices would not bound the rows per task.
    keys = ["target_id"]
    n_tasks = estimate_task_count(calls)
    sliced = repartition_by_slice(
        with_balanced_slices(outcomes, keys, "call"), keys, F.col("slice"), n_tasks
    )
    is_streak = ~F.col("succeeded") & (F.col("n") >= min_failures)
    streaks = aggregate_runs(
        sliced,
        keys,
        "call",
        F.col("slice"),
        "succeeded",
        where=is_streak,
        n_tasks=n_tasks,
    )
    return streaks.select(
        "target_id",
        F.col("start.response_id").alias("first_response_id"),
        F.col("n").alias("n_failures"),
        F.col("start.requested_at").alias("started_at"),
        F.col("end.requested_at").alias("ended_at"),
        F.col("end.http_status").alias("last_status"),
        F.col("next.start.requested_at").alias("recovered_at"),
    )
