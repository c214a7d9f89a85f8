"""Monitoring queries for API call health, message delivery and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from vanelake.reports import collectors, topic
from vanelake.sources import datasets


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts by outcome and response times for each collector."""
    targets = datasets.read(spark, data_dir, "poll_targets")
    return collectors.collector_health(datasets.calls(spark, data_dir), targets)


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report targets with three or more consecutive failed calls and whether they recovered."""
    return collectors.failure_streaks(datasets.calls(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sends delivered to each topic partition and the sends that were lost."""
    sends = datasets.read(spark, data_dir, "producer_sends")
    return topic.delivery_report(
        sends, datasets.read(spark, data_dir, "topic_messages")
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's size, missing offsets and out-of-order messages."""
    return topic.partition_audit(datasets.read(spark, data_dir, "topic_messages"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys with at least 1% of the messages, which could cause partition skew."""
    return topic.heavy_keys(datasets.read(spark, data_dir, "topic_messages"))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct observations in the messages, per hour and in total."""
    return topic.distinct_observations(datasets.read_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag behind the end offset of each partition."""
    commits = datasets.read(spark, data_dir, "offset_commits")
    return topic.consumer_lag(commits, datasets.read(spark, data_dir, "topic_messages"))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic's readings against the curated table for each city."""
    return topic.reconcile(
        datasets.read_messages(spark, data_dir), datasets.readings(spark, data_dir)
    )
