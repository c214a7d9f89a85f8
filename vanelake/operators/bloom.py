"""A Bloom filter in built-in functions, to drop rows without a partner before they are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key sets a few bits of one 64-bit word. At this load, one stranger in a hundred gets through.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5

# This bounds the broadcast at 32 MiB. With more keys than it holds, more strangers get through.
_MAX_WORDS = 2**21


def apply_bloom_filter(rows: DataFrame, others: DataFrame, *columns: str) -> DataFrame:
    """All ``rows`` that equal one of ``others`` in ``columns``, and few of the rest."""
    n_words = min(others.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word = F.pmod("_hash", F.lit(n_words)).alias("_word")
    places = (
        f"int(shiftright(_hash, {58 - 6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(f"shiftleft(1L, {place})" for place in places))

    def hashed(side: DataFrame) -> DataFrame:
        return side.withColumn("_hash", F.xxhash64(*columns)).select(
            "*", word, mask.alias("_mask")
        )

    words = hashed(others).groupBy("_word").agg(F.bit_or("_mask").alias("_set"))
    probed = hashed(rows).join(F.broadcast(words), "_word")
    return probed.filter("_set & _mask = _mask").select(rows.columns)
