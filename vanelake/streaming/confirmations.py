"""Streaming detection of sends that have no matching message on the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.functions.text import fingerprint, try_decode_utf8
from vanelake.functions.times import POLL_INTERVAL_MS, floor_div
from vanelake.operators.joins import prune_to_matching_ranges
from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.tables import Table
from vanelake.storage import cached
from vanelake.streaming.batches import MicroBatch, StreamConfig

SEND_KEY = ("send_id",)

_PERIOD_PARTITIONING = {"period": "BIGINT"}
_SLOTS_PER_PERIOD = 24
_FINGERPRINT_SLOT_KEY = ["fingerprint", "slot"]


@dataclass(frozen=True)
class UnconfirmedSendTracker:
    """Maintains a table of sends not followed by a matching message within ``patience_ms``.

    A stream-stream outer join would require watermarks, dropping late rows and delaying the latest
    results. Instead, a send is inserted immediately and deleted when its message is read. The send
    and the message may arrive in either order.

    Duplicate messages are aggregated to their min and max timestamp per slot of ``patience_ms``. A
    send's timeout window overlaps only its own slot and the next, so two lookups suffice for any
    number of duplicates. Observed messages and pending sends are stored in side tables partitioned
    by period, and each batch reads only the periods relevant to its timestamps.
    """

    unconfirmed: KeyedTable
    patience_ms: int = POLL_INTERVAL_MS

    def start(
        self, sends: DataFrame, messages: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that reconciles collector sends with topic messages."""
        fingerprint_col = fingerprint("topic", "msg_key", "msg_value").alias(
            "fingerprint"
        )
        sent = sends.select(
            "send_id",
            "collector_id",
            "sent_at",
            try_decode_utf8("msg_key").alias("city"),
            fingerprint_col,
        )
        observed = messages.select(
            fingerprint_col, F.unix_micros("msg_timestamp").alias("seen_us")
        )
        _, pending_table = side_tables(self.unconfirmed)
        config.claim(sends.sparkSession, self.unconfirmed, sent.schema)
        config.claim(sends.sparkSession, pending_table, sent.schema)
        return config.start(
            sent.unionByName(observed, allowMissingColumns=True), self._update
        )

    @property
    def _patience_us(self) -> int:
        return self.patience_ms * 1_000

    def _update(self, batch: MicroBatch) -> None:
        observed_table, pending_table = side_tables(self.unconfirmed)
        with cached(batch.rows) as events:
            observed = events.filter(F.col("seen_us").isNotNull()).select(
                "fingerprint",
                floor_div("seen_us", self._patience_us).alias("slot"),
                F.col("seen_us").alias("first_us"),
                F.col("seen_us").alias("last_us"),
            )
            observed_table.append(_with_period(_aggregate_time_bounds(observed)))

            lookup_keys = _expand_to_adjacent_slot(
                observed.select(_FINGERPRINT_SLOT_KEY), -1
            )
            pruned = prune_to_matching_ranges(
                pending_table.changes.read(events.sparkSession),
                lookup_keys,
                "period",
                1,
            )
            matched = pruned.join(
                observed.select("fingerprint").distinct(), "fingerprint", "left_semi"
            )
            pending = pending_table.resolve(matched, through=batch.number - 1).drop(
                "period"
            )
            sends = events.filter(F.col("seen_us").isNull()).drop("seen_us")
            with cached(sends.unionByName(pending)) as candidates, cached(
                self._unanswered(candidates)
            ) as unmatched:
                self.unconfirmed.revise(pending, unmatched, batch.number)
                old, new = (
                    _with_period(self._with_slot(df)) for df in (pending, unmatched)
                )
                pending_table.revise(old, new.drop("slot"), batch.number)

    def _with_slot(self, sends: DataFrame) -> DataFrame:
        return sends.withColumn(
            "slot", floor_div(F.unix_micros("sent_at"), self._patience_us)
        )

    def _unanswered(self, sends: DataFrame) -> DataFrame:
        sent_us, (observed_table, _) = F.unix_micros("sent_at"), side_tables(
            self.unconfirmed
        )
        lookups = _expand_to_adjacent_slot(self._with_slot(sends), 1)
        pruned = prune_to_matching_ranges(
            observed_table.read(sends.sparkSession), lookups, "period", 1
        )
        within_timeout = (F.col("last_us") >= sent_us) & (
            F.col("first_us") <= sent_us + self._patience_us
        )
        confirmed = lookups.join(
            _aggregate_time_bounds(pruned), _FINGERPRINT_SLOT_KEY, "left"
        ).filter(within_timeout)
        return sends.join(confirmed, "send_id", "left_anti")


def side_tables(unconfirmed: KeyedTable) -> tuple[Table, KeyedTable]:
    """Return the state tables for observed messages and pending sends, partitioned by period."""
    observed_table = unconfirmed.changes.sibling("sightings", _PERIOD_PARTITIONING)
    return observed_table, KeyedTable(
        unconfirmed.changes.sibling("waiting", _PERIOD_PARTITIONING), SEND_KEY
    )


def _expand_to_adjacent_slot(df: DataFrame, offset: int) -> DataFrame:
    """Emit each row for both ``slot`` and ``slot + offset``, with the corresponding period."""
    slot = F.col("slot")
    return _with_period(df.withColumn("slot", F.explode(F.array(slot, slot + offset))))


def _aggregate_time_bounds(observed: DataFrame) -> DataFrame:
    return observed.groupBy(*_FINGERPRINT_SLOT_KEY).agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", floor_div("slot", _SLOTS_PER_PERIOD))
