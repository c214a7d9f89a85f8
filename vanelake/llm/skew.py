"""Mitigate data skew by spreading hot keys across tasks."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from vanelake.session import get_shuffle_partitions

# Sample one in this many occurrences to detect hot hashes. A prime stride avoids aliasing with
# periodic text.
TALLY_STEP = 251

# Maximum number of hot hashes, which caps their broadcast at 16 MiB.
_MAX_HOT_HASHES = 2**20

# Above this limit, tracking shuffle tasks costs more than processing several buckets per task.
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class HotHashes:
    """High-frequency hashes whose occurrences are partitioned by document to avoid skew.

    The list affects only partitioning, never results, so approximate counts are sufficient.
    """

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def gather(cls, samples: DataFrame, min_count: int) -> "HotHashes":
        """Find hot hashes from the ``tally`` arrays, which sample one in ``TALLY_STEP`` occurrences."""
        estimated_counts = (
            samples.select(F.explode("tally").alias("hash"))
            .groupBy("hash")
            .agg((F.count("*") * TALLY_STEP).alias("n"))
            .filter(F.col("n") >= min_count)
        )
        table = (
            estimated_counts.orderBy(F.desc("n"), "hash")
            .limit(_MAX_HOT_HASHES)
            .toArrow()
        )
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], table["n"].to_numpy()[order])

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Return the estimated count of each hash, or 0 if it is not hot."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.counts[indices], 0)


def compute_bucket_count(rows: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to average at most ``bucket_size``, with at least one per partition."""
    return max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total_size / bucket_size)
    )


def group_by_bucket(rows: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, distributing buckets evenly over at most ``_MAX_TASKS`` partitions."""
    return rows.repartitionById(min(n_buckets, _MAX_TASKS), "bucket").groupBy("bucket")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, count: str, salt_by: str
) -> DataFrame:
    """Left join a materialized ``lookup`` whose ``count`` column holds the number of rows per key.

    Keys with more than half an average partition's rows are salted by hashing ``salt_by``. There
    are fewer such keys than twice the partition count, which bounds the size of their broadcast.
    """
    total_rows = lookup.agg(F.sum(count)).first()[0] or 0
    rows_per_salt = max(1, total_rows / (2 * get_shuffle_partitions(rows.sparkSession)))
    n_salts = F.ceil(F.col(count) / rows_per_salt)
    hot_keys = lookup.filter(n_salts > 1).select(key, n_salts.alias("_salt"))
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.coalesce("_salt", F.lit(1)))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
