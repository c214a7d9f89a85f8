"""Fetch weather data for a list of locations and publish it to the topic.

Each call to ``poll`` runs one polling cycle. A scheduler is expected to run it every five minutes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.documents import (
    is_nonempty_json_object,
    is_json,
    set_json_timestamp,
)
from vanelake.operators.curation import encode_messages
from vanelake.operators.joins import prepare_lookup
from vanelake.operators.parsing import decode_messages, with_column_evaluated_once
from vanelake.operators.ranking import first_per_key
from vanelake.schemas import POSITION_COLUMNS
from vanelake.sinks.tables import Table
from vanelake.sources.service import (
    WeatherService,
    call_completed_ms,
    call_succeeded,
    call_timed_out,
    status_is_ok,
)
from vanelake.sources.topic import Topic
from vanelake.storage import materialize

# Error categories for a fetch that returned no payload.
MISSING_KEY = "missing_key"
TIMEOUT = "timeout"
REQUEST_ERROR = "request_error"

_TARGET_COLUMNS = ("target_id", "city", "api_key")


def fetch_payloads(targets: DataFrame, service: WeatherService) -> DataFrame:
    """Call the service once per target with an API key. Failed requests do not fail the job.

    Returns one row per target with the raw ``payload`` or an ``error`` category, the response
    timestamp ``answered_ms``, and a detailed ``cause`` if there is nothing to publish.
    """
    targets = _validate_targets(targets)
    error = F.when(F.col("timed_out"), TIMEOUT).when(
        ~(status_is_ok() & is_json("body")), REQUEST_ERROR
    )
    responses = with_column_evaluated_once(
        service.answer(targets.filter(_has_api_key())), "error", error
    )
    payload = F.when(F.col("error").isNull(), F.col("body")).alias("payload")
    cause = _classify_failure(F.col("timed_out"))
    targets_without_key = targets.filter(~_has_api_key()).drop("api_key")
    return responses.select(
        "target_id", "city", payload, "error", "answered_ms", cause
    ).unionByName(
        targets_without_key.withColumns(
            dict.fromkeys(["error", "cause"], F.lit(MISSING_KEY))
        ),
        allowMissingColumns=True,
    )


def fetch_with_fallback(
    targets: DataFrame, service: WeatherService, messages: DataFrame, retries: int = 3
) -> DataFrame:
    """Fetch a payload for each target, falling back to the last known one during an outage.

    Transient failures are retried. Each row has ``attempts``, a ``payload`` and its ``source``:
    ``service``, ``last_known`` (the latest valid payload in ``messages`` keyed by that city) or
    ``none``. Messages are parsed only for cities whose fetch failed.
    """
    if retries < 0:
        raise ValueError("the number of retries cannot be negative")
    targets = _validate_targets(targets)
    responses = service.answer_with_retries(
        targets.filter(_has_api_key()), retries
    ).select(
        "target_id",
        "city",
        "attempts",
        F.when(call_succeeded(), F.col("body")).alias("fresh"),
    )
    targets_without_key = targets.filter(~_has_api_key()).select(
        "target_id", "city", F.lit(0).alias("attempts")
    )
    results = materialize(
        responses.unionByName(targets_without_key, allowMissingColumns=True)
    )

    failed_cities = prepare_lookup(
        results.filter(F.col("fresh").isNull()).select("city").distinct()
    )
    published = decode_messages(messages).join(failed_cities, "city", "left_semi")
    valid = with_column_evaluated_once(
        published, "usable", is_nonempty_json_object("json_value")
    ).filter("usable")
    latest = first_per_key(
        valid, ["city"], [*map(F.desc, ("msg_timestamp", *POSITION_COLUMNS))]
    )
    fallbacks = prepare_lookup(
        latest.select("city", F.col("json_value").alias("stale"))
    )
    source = F.when(F.col("fresh").isNotNull(), "service").when(
        F.col("stale").isNull(), "none"
    )
    return results.join(fallbacks, "city", "left").select(
        *("target_id", "city", "attempts"),
        source.otherwise("last_known").alias("source"),
        F.coalesce("fresh", "stale").alias("payload"),
    )


def poll(targets: DataFrame, service: WeatherService, topic: Topic) -> DataFrame:
    """Fetch all targets, publish the valid responses, and return the result for each target."""
    # Materialize first so that retrying the publish or reading the results does not refetch.
    results = materialize(fetch_payloads(targets, service))
    topic.publish(to_messages(results.filter(F.col("cause").isNull())))
    return results


def publish_calls(
    calls: DataFrame, topic: Topic, targets: DataFrame | None = None
) -> None:
    """Publish the valid responses from an API call log.

    If ``targets`` is given, publish only calls for listed targets with an API key, keyed by the
    target's city.
    """
    responses = get_valid_responses(calls)
    if targets is not None:
        cities = _validate_targets(targets).filter(_has_api_key()).drop("api_key")
        responses = responses.drop("city").join(cities, "target_id")
    topic.publish(to_messages(responses))


def publish_and_record_failures(
    calls: DataFrame, topic: Topic, targets: DataFrame, failures: Table
) -> None:
    """Run ``publish_calls``, then append ``summarize_failed_locations`` output to ``failures``."""
    publish_calls(calls, topic, targets)
    failures.append(summarize_failed_locations(calls, targets))


def summarize_failed_locations(calls: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per failed target and ``cause``, omitting the API key.

    Each row has the number of failed polls, the last failure time, and whether the target has
    since ``recovered``. Only listed targets are included, and those without an API key count as
    never polled, regardless of the call log.
    """
    # Classify responses before the shuffle to avoid shuffling their bodies.
    failure_cause = _classify_failure(call_timed_out())
    polls = calls.select("target_id", "response_id", "requested_at", failure_cause)
    last_polled_at = F.col("last_failed_at")
    cause = F.col("cause")
    last_success_at = F.max(F.when(cause.isNull(), last_polled_at)).over(
        Window.partitionBy("target_id")
    )
    failures = (
        polls.distinct()
        .groupBy("target_id", "cause")
        .agg(
            F.count("*").alias("n_failed"),
            F.max("requested_at").alias("last_failed_at"),
        )
        .withColumn(
            "recovered", F.coalesce(last_success_at > last_polled_at, F.lit(False))
        )
        .filter(cause.isNotNull())
    )
    missing_key_columns = {
        "cause": F.lit(MISSING_KEY),
        "n_failed": F.lit(0),
        "recovered": F.lit(False),
    }
    targets_without_key = targets.filter(~_has_api_key()).withColumns(
        missing_key_columns
    )
    failed_targets = targets.filter(_has_api_key()).join(failures, "target_id")
    return failed_targets.unionByName(
        targets_without_key, allowMissingColumns=True
    ).drop("api_key")


def get_valid_responses(calls: DataFrame) -> DataFrame:
    """Return deduplicated responses from the call log, dropping errors and empty objects."""
    responses = calls.filter(status_is_ok()).select(
        "response_id",
        "target_id",
        "city",
        F.col("body").alias("payload"),
        call_completed_ms().alias("answered_ms"),
    )
    validated = with_column_evaluated_once(
        responses.distinct(), "usable", is_nonempty_json_object("payload")
    )
    return validated.filter("usable").drop("usable")


def to_messages(responses: DataFrame) -> DataFrame:
    """Encode messages keyed by city, setting each payload's timestamp to when it was received."""
    return encode_messages(
        responses, F.col("city"), set_json_timestamp("payload", "answered_ms")
    )


def _classify_failure(timed_out: Column) -> Column:
    status = F.col("http_status")
    return (
        F.when(timed_out, TIMEOUT)
        .when(status.isNull(), "unreachable")
        .when(status == 401, "unauthorized")
        .when(~status_is_ok(), "http_error")
        .when(~is_nonempty_json_object("body"), "unusable_body")
        .alias("cause")
    )


def _has_api_key() -> Column:
    return F.col("api_key").isNotNull() & (F.col("api_key") != "")


def _validate_targets(targets: DataFrame) -> DataFrame:
    missing_columns = [name for name in _TARGET_COLUMNS if name not in targets.columns]
    if missing_columns:
        raise ValueError(
            f"the location list lacks the columns {', '.join(missing_columns)}"
        )
    return targets.select(*_TARGET_COLUMNS)
