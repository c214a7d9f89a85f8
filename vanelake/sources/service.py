"""Weather service clients that call the HTTP API or replay recorded responses."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.documents import is_nonempty_json_object
from vanelake.functions.times import SECOND_MS
from vanelake.operators.ranking import first_per_key
from vanelake.session import get_parallelism
from vanelake.shipping import ship_package

# API query parameters and request timeout.
KEY_PARAMETER = "key"
CITY_PARAMETER = "q"
FIXED_PARAMETERS = {"aqi": "no"}
TIMEOUT_MS = 10 * SECOND_MS

_RESPONSE_SCHEMA = """
    target_id BIGINT, city STRING, http_status INT, timed_out BOOLEAN, body STRING,
    answered_ms BIGINT, attempts INT
"""
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "target_id": pa.int64(),
        "city": pa.string(),
        "http_status": pa.int32(),
        "timed_out": pa.bool_(),
        "body": pa.string(),
        "answered_ms": pa.int64(),
        "attempts": pa.int32(),
    }
)
_MAX_THREADS_PER_TASK = 16

# Rate limiting and all server errors are retryable, as are calls that return no status.
_TOO_MANY_REQUESTS = 429
_FIRST_SERVER_ERROR = 500


class WeatherService(Protocol):
    """Interface for fetching the current weather."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return exactly one response for each ``(target_id, city, api_key)`` request.

        A response has ``target_id``, ``city``, ``http_status`` (null if none was received),
        ``timed_out``, ``body`` and ``answered_ms``. It excludes the API key and any error message.
        """

    def answer_with_retries(
        self, requests_df: DataFrame, max_retries: int
    ) -> DataFrame:
        """Like ``answer``, but retry transient failures up to ``max_retries`` times.

        Return the last response for each request, with the number of ``attempts``.
        """


def status_is_ok() -> Column:
    """Return whether a call received a non-error HTTP status. Never null."""
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def call_succeeded() -> Column:
    """Return whether a call has a non-error status and a non-empty JSON object body. Never null."""
    return status_is_ok() & is_nonempty_json_object("body")


def call_timed_out() -> Column:
    """Return whether a logged call timed out, as opposed to failing to connect."""
    return F.col("http_status").isNull() & (F.col("elapsed_ms") >= TIMEOUT_MS)


def call_completed_ms() -> Column:
    """Return the completion time of a logged call, in epoch milliseconds."""
    return F.unix_millis("requested_at") + F.col("elapsed_ms")


@dataclass(frozen=True)
class RecordedWeatherService:
    """Replays the latest logged response for each target. Targets with no logged call time out."""

    calls: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        newest_first = [F.desc("requested_at"), F.desc("response_id")]
        latest_df = first_per_key(self.calls.drop("city"), ["target_id"], newest_first)
        return self._answers(requests_df, latest_df)

    def answer_with_retries(
        self, requests_df: DataFrame, max_retries: int
    ) -> DataFrame:
        """Replay each target's logged calls as successive attempts, oldest first."""
        window = Window.partitionBy("target_id").orderBy("requested_at", "response_id")
        ranked_df = self.calls.drop("city").withColumn(
            "attempts", F.dense_rank().over(window)
        )
        status = F.col("http_status")
        attempts = F.col("attempts")
        is_terminal = (status != _TOO_MANY_REQUESTS) & (status < _FIRST_SERVER_ERROR)
        attempt_priority = [
            F.when(is_terminal, attempts).asc_nulls_last(),
            attempts.desc(),
        ]
        within_limit_df = ranked_df.filter(attempts <= max_retries + 1)
        last_attempt_df = first_per_key(
            within_limit_df, ["target_id"], attempt_priority
        )
        return self._answers(
            requests_df, last_attempt_df, F.zeroifnull(attempts).alias("attempts")
        )

    @staticmethod
    def _answers(
        requests_df: DataFrame, calls_df: DataFrame, *extra_columns: Column
    ) -> DataFrame:
        return requests_df.join(calls_df, "target_id", "left").select(
            "target_id",
            "city",
            "http_status",
            (F.col("response_id").isNull() | call_timed_out()).alias("timed_out"),
            "body",
            call_completed_ms().alias("answered_ms"),
            *extra_columns,
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Send a GET request and return the status and body. Error response bodies are not read."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except HTTPError as error:
        with error:
            return error.code, b""


@dataclass(frozen=True)
class HttpService:
    """Calls the API from the executors, with at most ``max_in_flight`` concurrent requests.

    The limit is divided among as many tasks as can run in parallel, so losing an executor repeats
    few calls. Retries use exponential backoff, starting at ``backoff_ms`` and doubling each time.
    """

    url: str
    max_in_flight: int = 16
    timeout_ms: int = TIMEOUT_MS
    get: Callable[[str, float], tuple[int, bytes]] = http_get
    backoff_ms: int = SECOND_MS

    def __post_init__(self) -> None:
        parts = urlsplit(self.url)
        if parts.scheme not in ("http", "https") or not parts.netloc or parts.query:
            raise ValueError(
                "the service URL must be an http or https address without a query"
            )
        if self.max_in_flight < 1 or self.timeout_ms < 1:
            raise ValueError("max_in_flight and timeout_ms must be positive")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        return self.answer_with_retries(requests_df, 0).drop("attempts")

    def answer_with_retries(
        self, requests_df: DataFrame, max_retries: int
    ) -> DataFrame:
        ship_package(requests_df.sparkSession)
        n_threads = min(
            -(-self.max_in_flight // get_parallelism(requests_df.sparkSession)),
            _MAX_THREADS_PER_TASK,
        )
        n_tasks = self.max_in_flight // n_threads

        def fetch_with_retries(request: dict) -> dict:
            for attempt in range(1, max_retries + 2):
                response = self._call(request)
                status = response.get("http_status", _FIRST_SERVER_ERROR)
                is_terminal = (
                    status != _TOO_MANY_REQUESTS and status < _FIRST_SERVER_ERROR
                )
                if is_terminal or attempt > max_retries:
                    break
                time.sleep(2 ** (attempt - 1) * self.backoff_ms / SECOND_MS)
            return response | {"attempts": attempt}

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(n_threads) as pool:
                for batch in batches:
                    responses = list(pool.map(fetch_with_retries, batch.to_pylist()))
                    yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)

        partitioned_df = requests_df.select("target_id", "city", "api_key").repartition(
            n_tasks, "target_id"
        )
        return partitioned_df.mapInArrow(fetch_batches, _RESPONSE_SCHEMA)

    def _call(self, request: dict) -> dict:
        query = {
            KEY_PARAMETER: request["api_key"],
            CITY_PARAMETER: request["city"] or "",
        }
        url = f"{self.url}?{urlencode(query | FIXED_PARAMETERS)}"
        response = {
            "target_id": request["target_id"],
            "city": request["city"],
            "timed_out": False,
        }
        try:
            response["http_status"], body = self.get(url, self.timeout_ms / SECOND_MS)
            response["body"] = body.decode()
        except Exception as error:
            # Record only the failure type: the error message may contain the URL and its API key.
            causes = (error, getattr(error, "reason", None))
            response["timed_out"] = any(
                isinstance(cause, TimeoutError) for cause in causes
            )
        return response | {"answered_ms": time.time_ns() // 1_000_000}
