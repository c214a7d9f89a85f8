"""Epoch time arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from vanelake.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# How long a collector sleeps between polling cycles.
POLL_INTERVAL_MS = 5 * MINUTE_MS

# Low-activity cities are polled about hourly, so only a longer gap counts as an interruption.
MAX_GAP_MS = 90 * MINUTE_MS

# Years 1 to 9999, the range that SQL clients can display.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``, exactly and without overflow for any 64-bit integer."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def hour_bucket(timestamp_ms: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_div(timestamp_ms, HOUR_MS)


def day_bucket(timestamp_ms: ColumnOrName) -> Column:
    """Return the number of whole days since the epoch."""
    return floor_div(timestamp_ms, DAY_MS)


def event_time(timestamp_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null if out of range."""
    timestamp_ms = as_column(timestamp_ms)
    seconds = F.call_function("div", timestamp_ms, F.lit(SECOND_MS))
    return F.when(
        timestamp_ms.between(*_TIMESTAMP_RANGE_MS), F.timestamp_seconds(seconds)
    )


def unix_millis_ceil(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding up."""
    return -floor_div(-F.unix_micros(timestamp), 1_000)


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start``, floored at 0 and capped so that extreme timestamps cannot overflow."""
    start, end = as_column(start), as_column(end)
    max_long = F.lit(2**63 - 1)
    overflows = end > max_long + F.least(start, F.lit(0))
    return F.when(end < start, 0).when(overflows, max_long).otherwise(end - start)


def epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds. The datetime must be timezone-aware."""
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)
