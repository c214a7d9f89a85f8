"""Exact quantiles from per-value or per-bin counts, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.operators.joins import broadcast_if_small
from vanelake.storage import materialize

_FINER_BINS = 4_096


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_through`` and ``n_group`` to a frequency table with a count ``n`` per ``value_col``.

    ``n_through`` is the group's cumulative count including that value; ``n_group`` is its total.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_through": F.sum("n").over(cumulative_window),
            "n_group": F.sum("n").over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate that computes the nearest-rank percentile from cumulative counts."""
    return F.min(
        F.when(F.col("n_through") * 100 >= F.col("n_group") * percent, F.col(value_col))
    )


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    resolution: float,
    wanted: Column,
) -> DataFrame:
    """Compute the exact ``median`` of each group that satisfies the ``wanted`` predicate.

    The predicate can reference ``n_group`` and ``spread``. Values are binned at their typical
    ``resolution``, which is usually enough to find the median. A median bin with several distinct
    values is subdivided until it has only one, so not even a group's distinct values are shuffled
    to a single task. For an even count, the median is the mean of the two middle values.
    """
    bin_aggs = (
        F.count("*").alias("n"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    group_window = Window.partitionBy(*keys)

    def find_bins_at_rank(ranked_bins: DataFrame) -> DataFrame:
        with_local_rank = ranked_bins.withColumn("rank", F.expr("rank - n_through + n"))
        matching_bins = with_local_rank.filter(F.col("rank").between(1, F.col("n")))
        return materialize(matching_bins.select(*keys, "side", "rank", "low", "high"))

    coarse_bins = df.groupBy(*keys, F.floor(F.col(value_col) / resolution)).agg(
        *bin_aggs
    )
    middle_ranks = F.expr("array((n_group + 1) div 2, n_group div 2 + 1)")
    median_bins = current_bins = find_bins_at_rank(
        with_cumulative_counts(coarse_bins, keys, "low")
        .withColumn(
            "spread", F.max("high").over(group_window) - F.min("low").over(group_window)
        )
        .filter(wanted)
        .select("*", F.posexplode(middle_ranks).alias("side", "rank"))
    )
    while not (unresolved_bins := current_bins.filter("low < high")).isEmpty():
        low, high = F.col("low"), F.col("high")
        joined = df.join(broadcast_if_small(unresolved_bins), [*keys])
        rows_in_bin = joined.filter(F.col(value_col).between(low, high))
        fine_bin_index = F.floor((F.col(value_col) - low) / (high - low) * _FINER_BINS)
        fine_bins = rows_in_bin.groupBy(*keys, "side", "rank", fine_bin_index).agg(
            *bin_aggs
        )
        current_bins = find_bins_at_rank(
            with_cumulative_counts(fine_bins, [*keys, "side"], "low")
        )
        median_bins = median_bins.union(current_bins)
    return (
        median_bins.filter("low = high")
        .groupBy(*keys)
        .agg(F.avg("low").alias("median"))
    )
