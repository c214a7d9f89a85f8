"""Committed offsets of the topic's consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.operators.ranking import first_per_key


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the ``committed_offset`` for each ``consumer`` and ``msg_partition``.

    Uses the latest commit rather than the highest offset, since consumers may rewind deliberately.
    """
    keys = ["consumer", "msg_partition"]
    latest = first_per_key(commits, keys, [F.desc("committed_at"), F.desc("commit_id")])
    return latest.select(*keys, F.col("last_offset").alias("committed_offset"))
