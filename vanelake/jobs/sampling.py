"""Sample payloads for a schema crawler and for manual inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.text import try_decode_utf8
from vanelake.operators.joins import prepare_lookup
from vanelake.operators.parsing import filter_json_objects
from vanelake.operators.ranking import top_per_key
from vanelake.schemas import POSITION_COLUMNS
from vanelake.storage import cached


def sample_payloads(
    messages: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of ``sample_size`` JSON objects per message key.

    Messages are ranked by a hash of their position, so the sample is deterministic. Only positions
    are ranked and shuffled; the sampled payloads are joined back afterwards.
    """
    hash_order = [
        F.xxhash64(F.lit(seed), *POSITION_COLUMNS),
        *map(F.col, POSITION_COLUMNS),
    ]
    positions = filter_json_objects(messages).select(
        try_decode_utf8("msg_key").alias("city"), *POSITION_COLUMNS
    )
    with cached(positions):
        city_counts = positions.groupBy("city").count().toDF("group", "population")
        sampled = top_per_key(positions, ["city"], hash_order, sample_size, "draw_no")
        sampled = prepare_lookup(
            sampled.join(city_counts, F.col("city").eqNullSafe(F.col("group")))
        )
    return messages.join(sampled, list(POSITION_COLUMNS)).select(
        "city",
        "draw_no",
        "population",
        *POSITION_COLUMNS,
        try_decode_utf8("msg_value").alias("payload")
    )


def write_samples(samples: DataFrame, output_dir: str) -> None:
    """Write the payloads to a new directory as JSON Lines, one document per line."""
    # JSON allows line breaks only between tokens, so replacing them with spaces is safe.
    samples.select(F.translate("payload", "\r\n", "  ")).hint("rebalance").write.text(
        output_dir
    )
