"""Window operations over series that are too large for a single task.

A window partitioned by city shuffles a high-volume city's entire history to one task. To avoid this
skew, these operators split each series into slices, process them in parallel, and combine them
using one or two rows per slice. The results are identical to a window over the whole series.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vanelake.functions.columns import ColumnOrName, AggFunction, build_aggregations
from vanelake.functions.times import HOUR_MS, floor_div
from vanelake.session import get_shuffle_partitions

# With unique millisecond timestamps, a slice holds at most 21.6 million rows.
SLICE_MS = 6 * HOUR_MS

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_BLOCKS_PER_SPAN = 4

# Run detection sorts and groups a task's rows several times, using about 1 KB per row.
_ROWS_PER_TASK = 250_000


def time_slice(ms: ColumnOrName) -> Column:
    """Return the default slice index for a series ordered by epoch milliseconds."""
    return floor_div(ms, SLICE_MS)


def estimate_task_count(source: DataFrame) -> int:
    """Estimate the number of tasks needed to keep task size bounded as ``source`` grows."""
    return max(
        get_shuffle_partitions(source.sparkSession),
        math.ceil(source.count() / _ROWS_PER_TASK),
    )


def repartition_by_slice(
    rows: DataFrame, keys: Sequence[str], slice_expr: Column, n_tasks: int
) -> DataFrame:
    """Add ``slice`` and repartition by keys and slice, so per-slice operations need no shuffle."""
    return rows.withColumn("slice", slice_expr).repartition(n_tasks, *keys, "slice")


def with_balanced_slices(
    points: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``slice`` by range partitioning, for when fixed ``order_col`` ranges could be too large.

    This costs a shuffle, but produces slices of roughly equal size regardless of skew.
    """
    return points.repartitionByRange(*keys, order_col).withColumn(
        "slice", F.spark_partition_id()
    )


def with_next_row(
    points: DataFrame, keys: Sequence[str], order_col: str, slice_expr: Column
) -> DataFrame:
    """Add ``next``, a struct holding the following row of the series, or null for the last row.

    ``order_col`` must be unique within a series, and ``slice_expr`` must be non-decreasing in that
    order. Each slice's first row is copied to the previous non-empty slice, however large the gap.
    """
    value_cols = [name for name in points.columns if name not in keys]
    sliced = points.withColumn("_slice", slice_expr)
    previous_slice = F.lag("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.min_by(name, order_col).alias(name) for name in value_cols))
        .withColumns({"_slice": previous_slice, "_lent": F.lit(True)})
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next", F.lead(F.struct(*value_cols)).over(slice_window))
        .filter(F.col("_lent").isNull())
        .drop("_slice", "_lent")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    aggregations: Mapping[str, tuple[AggFunction, str]],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the series, or null for its first row.

    ``aggregations`` maps each output column to its aggregate function and input column.
    ``order_col`` must be unique and non-null. Each slice is seeded with one extra row that holds
    the aggregates of all preceding slices.
    """
    agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregations.items()}
    input_cols = {name: F.col(column) for name, (_, column) in aggregations.items()}

    def aggregate_preceding(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {k: agg_fn(k).over(preceding_window) for k, agg_fn in agg_fns.items()}
        )

    sliced = rows.withColumns({"_slice": slice_expr, **input_cols})
    slice_aggregates = sliced.groupBy(*keys, "_slice").agg(*build_aggregations(agg_fns))
    seed_rows = aggregate_preceding(
        slice_aggregates, Window.partitionBy(*keys).orderBy("_slice")
    )
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        aggregate_preceding(seeded, slice_window)
        .filter(F.col(order_col).isNotNull())
        .drop("_slice")
    )


def aggregate_runs(
    points: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    state_col: str,
    measures: Mapping[str, AggFunction] | None = None,
    where: Column | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate consecutive rows with the same ``state_col`` into runs (gaps and islands).

    States are compared with null-safe equality. Each run has its keys and state, ``start`` and
    ``end`` (its min and max ``order_col``), the row count ``n``, the aggregated ``measures``, and
    ``next``: the following run's ``start`` and state, or null. ``order_col`` and ``state_col`` may
    be structs. Runs that fail ``where`` are filtered out as early as possible. For large inputs,
    apply ``repartition_by_slice`` first and pass the same ``n_tasks``.
    """
    run_filter = F.lit(True) if where is None else where
    agg_fns = {"start": F.min, "end": F.max, "n": F.sum, **(measures or {})}
    start_and_state = F.struct("start", state_col)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("start")
    partial_runs = aggregate_runs_within_slice(
        points.withColumn("_slice", slice_expr),
        [*keys, "_slice"],
        order_col,
        state_col,
        measures,
    ).withColumns(
        {
            "next": F.lead(start_and_state).over(slice_window),
            "_opens": F.row_number().over(slice_window) == 1,
        }
    )

    # Only a slice's first and last runs can span slices, so only those are co-located per series.
    is_boundary = F.col("_opens") | F.col("next").isNull()
    merge_window = Window.partitionBy(*keys, "_slice").orderBy("start")
    is_continuation = F.col("_opens") & F.col(state_col).eqNullSafe(
        F.lag(state_col).over(merge_window)
    )
    next_run = F.coalesce("next", F.lead(start_and_state).over(merge_window))
    partial_runs = partial_runs.filter(is_boundary | run_filter).withColumn(
        "_slice", F.when(~is_boundary, F.col("_slice"))
    )
    if n_tasks:
        partial_runs = partial_runs.repartition(n_tasks, *keys, "_slice")
    return (
        partial_runs.withColumns({"_new": ~is_continuation, "next": next_run})
        .withColumn(
            "_run",
            F.count_if("_new").over(merge_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, "_slice", "_run", state_col)
        .agg(*build_aggregations(agg_fns), F.max_by("next", "start").alias("next"))
        .filter(run_filter)
        .drop("_slice", "_run")
    )


def aggregate_runs_within_slice(
    points: DataFrame,
    keys: Sequence[str],
    order_col: str,
    state_col: str,
    measures: Mapping[str, AggFunction] | None = None,
) -> DataFrame:
    """Like ``aggregate_runs``, without ``next``, for ``keys`` that already include a slice."""
    slice_window = Window.partitionBy(*keys).orderBy(order_col)
    return (
        points.withColumn(
            "_new", ~F.col(state_col).eqNullSafe(F.lag(state_col).over(slice_window))
        )
        .withColumn(
            "_run",
            F.count_if("_new").over(slice_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, "_run", state_col)
        .agg(
            F.min(order_col).alias("start"),
            F.max(order_col).alias("end"),
            F.count("*").alias("n"),
            *build_aggregations(measures or {}),
        )
        .drop("_run")
    )


def compute_rolling_stats(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, span: int
) -> DataFrame:
    """Compute rolling ``n``, ``low``, ``high`` and ``mean`` of ``value`` over ``(t - span, t]``.

    A sliding window frame would re-aggregate all its rows for every time t. Instead, the span is
    split into four blocks, so each window consists of a prefix of t's block, three full blocks and
    a suffix of one more. Prefixes and suffixes are running aggregates, which makes the cost linear.
    """
    if span <= 0 or span % _BLOCKS_PER_SPAN:
        raise ValueError(f"the span must be a positive multiple of {_BLOCKS_PER_SPAN}")
    block_width = span // _BLOCKS_PER_SPAN
    agg_fns = {"n": F.sum, "total": F.sum, "low": F.min, "high": F.max}
    points = (
        rows.groupBy(*keys, time)
        .agg(
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "_block": floor_div(time, block_width),
                "_at": F.pmod(time, F.lit(block_width)),
            }
        )
    )
    # Emit each point twice: in its own block and in the block where it leaves the window.
    replicated_points = points.withColumn(
        "_shift", F.explode(F.lit([0, _BLOCKS_PER_SPAN]))
    )
    block_aggregates = (
        points.groupBy(*keys, "_block")
        .agg(*build_aggregations(agg_fns))
        .withColumn("_shift", F.explode(F.lit(list(range(1, _BLOCKS_PER_SPAN)))))
        .withColumn("_at", F.lit(-1))
    )
    shifted = replicated_points.unionByName(
        block_aggregates, allowMissingColumns=True
    ).withColumn("_block", F.col("_block") + F.col("_shift"))

    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_at").rowsBetween(*_CUMULATIVE_FRAME)
    suffix_window = block_window.orderBy(F.desc("_at"), "_shift").rowsBetween(
        *_CUMULATIVE_FRAME
    )
    is_expiring = F.col("_shift") == _BLOCKS_PER_SPAN
    prefix_aggs = {
        k: agg_fn(F.when(~is_expiring, F.col(k))).over(prefix_window)
        for k, agg_fn in agg_fns.items()
    }
    suffix_aggs = {
        k: agg_fn(F.when(is_expiring, F.col(k))).over(suffix_window)
        for k, agg_fn in agg_fns.items()
    }
    rolling_stats = shifted.withColumns(
        {
            "n": prefix_aggs["n"] + F.coalesce(suffix_aggs["n"], F.lit(0)),
            "total": prefix_aggs["total"] + F.coalesce(suffix_aggs["total"], F.lit(0)),
            "low": F.least(prefix_aggs["low"], suffix_aggs["low"]),
            "high": F.greatest(prefix_aggs["high"], suffix_aggs["high"]),
        }
    )
    mean = (F.col("total") / F.col("n")).alias("mean")
    return rolling_stats.filter(F.col("_shift") == 0).select(
        *keys, time, "n", "low", "high", mean
    )
