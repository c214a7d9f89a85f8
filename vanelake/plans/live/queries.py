"""Streaming plans that upsert into a keyed table, run to completion and return its contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vanelake.plans.workspace import Workspace
from vanelake.schemas import POSITION_COLUMNS, READING_COLUMNS
from vanelake.sources import datasets
from vanelake.streaming import summaries
from vanelake.streaming.confirmations import SEND_KEY, UnconfirmedSendTracker
from vanelake.streaming.frost import ALERT_KEY, FrostAlertTracker
from vanelake.streaming.rain import EPISODE_KEY, start_rain_episodes


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly temperature statistics per city directly from the topic."""
    hourly_stats = summaries.hourly_temperatures(datasets.topic(data_dir).stream(spark))
    return _upsert_summary(hourly_stats, summaries.HOURLY_KEY)


def stream_upsert_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each city's current conditions. Late messages never overwrite newer data."""
    current = summaries.current_conditions(datasets.topic(data_dir).stream(spark))
    return _upsert_summary(current, summaries.CURRENT_KEY).select(
        *READING_COLUMNS, *POSITION_COLUMNS
    )


def stream_sliding_wind_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind per country over 30-minute windows that slide every 10 minutes."""
    directory = datasets.directory(spark, data_dir)
    wind_stats = summaries.aggregate_sliding_wind(
        datasets.topic(data_dir).stream(spark), directory
    )
    return _upsert_summary(wind_stats, summaries.WIND_KEY)


def stream_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of messages that fail conversion in each polling interval."""
    rates = summaries.rejection_rate(datasets.topic(data_dir).stream(spark))
    return _upsert_summary(rates, summaries.REJECTION_KEY)


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's readings into rain episodes."""
    workspace = Workspace(spark)
    episodes = workspace.keyed_table("rain_episodes", EPISODE_KEY)
    readings = datasets.stream(spark, data_dir, "weather_readings")
    start_rain_episodes(readings, episodes, workspace.run()).awaitTermination()
    return episodes.read(spark)


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open one alert per frost event in a city and close it at the next qualifying thaw."""
    workspace = Workspace(spark)
    alerts = workspace.keyed_table("frost_alerts", ALERT_KEY)
    readings = datasets.stream(spark, data_dir, "weather_readings")
    FrostAlertTracker(alerts).start(readings, workspace.run()).awaitTermination()
    return alerts.read(spark)


def stream_unconfirmed_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer sends that did not reach the topic within one polling interval."""
    workspace = Workspace(spark)
    unconfirmed = workspace.keyed_table("unconfirmed_sends", SEND_KEY)
    sends = datasets.stream(spark, data_dir, "producer_sends")
    messages = datasets.stream(spark, data_dir, "topic_messages")
    UnconfirmedSendTracker(unconfirmed).start(
        sends, messages, workspace.run()
    ).awaitTermination()
    return unconfirmed.read(spark).drop("fingerprint")


def _upsert_summary(summary: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    workspace = Workspace(summary.sparkSession)
    table = workspace.keyed_table("summary", key_columns)
    summaries.start_summary(summary, table, workspace.run()).awaitTermination()
    return table.read(summary.sparkSession)
