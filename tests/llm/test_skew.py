import numpy as np
from pyspark.sql import functions as F

from vanelake.llm.columns import store
from vanelake.llm.skew import TALLY_STEP, HotHashes, salted_join
from vanelake.session import session_settings


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn("key", F.col("id") * (F.col("id") % 2))
    lookup_df = store(skewed_df.groupBy("key").count())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with session_settings(spark, settings):
        joined_df = salted_join(skewed_df, lookup_df, "key", "count", "id")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 40_000
    assert sum(row[2] for row in partition_stats) == 20_000**2 + 20_000
    assert max(row[1] for row in partition_stats) < 5_000


def test_only_frequent_hashes_are_hot(spark):
    sampled_hashes_df = spark.createDataFrame(
        [([-1, 5, 7],), ([-1, 5],), ([],)], "tally ARRAY<BIGINT>"
    )
    hot_hashes = HotHashes.gather(sampled_hashes_df, min_count=2 * TALLY_STEP)
    counts = hot_hashes.count(np.array([0, 5, 7, 2**64 - 1], np.uint64))
    assert counts.tolist() == [0, 2 * TALLY_STEP, 0, 2 * TALLY_STEP]
