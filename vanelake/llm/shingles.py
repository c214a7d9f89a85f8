"""Build sets of word n-grams (shingles) and reduce them to globally ordered shared tokens.

Shingles that occur in exactly the same sets are interchangeable, so they are merged into one
*token* weighted by their count. Two near-duplicates then have a few tokens instead of thousands of
shingles, with the same overlap. Tokens are ordered by the number of sets containing them, rarest
first.

Most texts have no near-duplicate, and a subset of their shingles is enough to prove it. The
*prefilter* checks a range of hashes: a set with more unshared shingles in that range than the
similarity threshold allows can be pruned.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vanelake.llm.batches import (
    HASH_MULTIPLIER,
    partition_by_hash,
    find_runs,
    split_batches,
    split_words,
    unpack_arrays,
)
from vanelake.llm.skew import (
    TALLY_STEP,
    HotHashes,
    compute_bucket_count,
    group_by_bucket,
)

TOKEN_DTYPE = np.dtype([("frequency", "u4"), ("token", "u8"), ("weight", "u4")])

_SHORT_ID_BYTES = 8
_SHINGLES_PER_BUCKET = 2_000_000
_PACKED_POSTINGS_SCHEMA = "bucket INT, set_ids BINARY, counts BINARY, items BINARY"

# The prefilter range covers the mismatch fraction the threshold allows, plus this many percentage points.
_PREFILTER_MARGIN = 15


class ShortIds(NamedTuple):
    """Compact ids, half of each set's digest, that identify a shingle's set in the shuffle.

    In a large corpus nearly every shingle of a set goes to a different bucket, repeating the id.
    The id is the first half of the digest, or the second half if the first halves collide.
    ``clashes`` holds the colliding prefixes; ten billion sets produce about three.
    """

    clashes: tuple[bytes, ...]

    @classmethod
    def among(cls, sets: DataFrame) -> "ShortIds":
        """Find prefix collisions among rows with distinct ``set_id`` values."""
        prefix_counts = sets.groupBy(F.substring("set_id", 1, _SHORT_ID_BYTES)).count()
        return cls(
            tuple(
                bytes(prefix)
                for prefix, _ in prefix_counts.filter("count > 1").collect()
            )
        )

    def of(self, set_id: bytes) -> bytes:
        """Return the short id of a single set."""
        return (
            set_id[_SHORT_ID_BYTES:]
            if set_id.startswith(self.clashes)
            else set_id[:_SHORT_ID_BYTES]
        )

    def column(self) -> Column:
        """Return an expression that derives the short id from the ``set_id`` column."""
        prefix, suffix = (
            F.substring("set_id", start + 1, _SHORT_ID_BYTES)
            for start in (0, _SHORT_ID_BYTES)
        )
        return F.when(prefix.isin(*self.clashes), suffix).otherwise(prefix)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes + padded[offset : offset + len(hashes)]) * HASH_MULTIPLIER
    starts = np.cumsum(words.counts + width) - words.counts - width
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        _sorted_unique(hashes[start : start + n]) for start, n in zip(starts, counts)
    ]


def select_prefilter_shingles(
    shingles: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the shingles in the threshold's prefilter range. Bucketing uses the other hash bits."""
    return shingles[
        shingles.astype(np.uint32)
        < 2**32 * (100 - threshold_percent + _PREFILTER_MARGIN) // 100
    ]


def summarize_shingle_sets(
    texts: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Compute the set digest ``set_id``, ``size`` and ``n_screened`` for each ``(doc, text)`` row."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            set_ids = list(map(xxh3_128_digest, sets))
            sampled_hashes = [
                shingles[set_id[0] % TALLY_STEP :: TALLY_STEP].view("i8")
                for shingles, set_id in zip(sets, set_ids)
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "set_id": set_ids,
                    "size": list(map(len, sets)),
                    "n_screened": [
                        len(select_prefilter_shingles(shingles, threshold_percent))
                        for shingles in sets
                    ],
                    "tally": pa.array(sampled_hashes, pa.list_(pa.int64())),
                }
            )

    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, set_id BINARY, size BIGINT, n_screened BIGINT, tally ARRAY<BIGINT>"
    return texts.mapInArrow(summarize_batches, schema)


def count_shared_prefilter_shingles(
    texts: DataFrame,
    width: int,
    threshold_percent: int,
    short_ids: ShortIds,
    hot: HotHashes,
    n_prefilter_shingles: int,
) -> DataFrame:
    """Count shared prefilter shingles per ``short_id`` as ``n_shared``, omitting sets with none.

    Only shingles in the prefilter range are shuffled. Hot shingles are assumed to be shared.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot)

    def count_shared(packed_postings: pa.Table) -> pa.Table:
        shared = _find_shared_shingles(
            _Holdings.unpacked(packed_postings, "u8", distinct=True),
            hot_broadcast.value,
        )
        set_indices, n_shared = np.unique(shared.owners, return_counts=True)
        return pa.table(
            {
                "short_id": _to_id_array(shared.set_ids[set_indices]),
                "n_shared": n_shared,
            }
        )

    def build_postings(batch: pa.Array) -> _Holdings:
        sets_by_id = _index_by_short_id(build_shingle_sets(batch, width), short_ids)
        return _Holdings.of(
            {
                short_id: select_prefilter_shingles(shingles, threshold_percent)
                for short_id, shingles in sets_by_id.items()
            }
        )

    n_buckets = compute_bucket_count(texts, n_prefilter_shingles, _SHINGLES_PER_BUCKET)
    return (
        _group_postings_by_bucket(texts, build_postings, hot_broadcast, n_buckets)
        .applyInArrow(count_shared, "short_id BINARY, n_shared BIGINT")
        .groupBy("short_id")
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def shared_tokens(
    texts: DataFrame, width: int, short_ids: ShortIds, hot: HotHashes, n_shingles: int
) -> DataFrame:
    """Return the count ``n_shared`` and the ``tokens`` of each ``short_id`` with shared shingles.

    Tokens are ``TOKEN_DTYPE`` records in the global order. Shingles are shuffled by hash, then
    shuffled back to their sets as tokens, both times in packed arrays. A hot shingle is assumed to
    be shared and remains a separate token, so its occurrences need not be co-located.
    """
    n_buckets = compute_bucket_count(texts, n_shingles, _SHINGLES_PER_BUCKET)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot)

    def build_postings(batch: pa.Array) -> _Holdings:
        return _Holdings.of(
            _index_by_short_id(build_shingle_sets(batch, width), short_ids)
        )

    def build_bucket_tokens(packed_postings: pa.Table) -> pa.Table:
        tokens = _tokens(
            _Holdings.unpacked(packed_postings, "u8", distinct=True),
            hot_broadcast.value,
        )
        return tokens.packed(tokens.set_hashes(), n_buckets)

    def merge_tokens_by_set(packed_postings: pa.Table) -> pa.Table:
        set_ids, set_indices, tokens = _merge_token_weights(
            _Holdings.unpacked(packed_postings, TOKEN_DTYPE, distinct=False)
        )
        starts, lengths = find_runs(set_indices)
        serialized_tokens = (
            tokens[start : start + n].tobytes() for start, n in zip(starts, lengths)
        )
        return pa.table(
            {
                "short_id": _to_id_array(set_ids),
                "n_shared": np.add.reduceat(tokens["weight"], starts, dtype=np.int64),
                "tokens": pa.array(serialized_tokens, pa.binary()),
            }
        )

    token_postings = _group_postings_by_bucket(
        texts, build_postings, hot_broadcast, n_buckets
    ).applyInArrow(build_bucket_tokens, _PACKED_POSTINGS_SCHEMA)
    schema = "short_id BINARY, n_shared BIGINT, tokens BINARY"
    return group_by_bucket(token_postings, n_buckets).applyInArrow(
        merge_tokens_by_set, schema
    )


def compute_min_hashes(tokens: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return the first ``n_hashes`` tokens in weighted MinHash order, which is shared by all sets."""
    uniform_draws = (tokens["token"] + 1.0) / 2**64
    return tokens["token"][
        np.argsort(-np.log(uniform_draws) / tokens["weight"])[:n_hashes]
    ]


class _Holdings(NamedTuple):
    """Postings: shingles or tokens, each paired with its set's index into the short ``set_ids``."""

    set_ids: np.ndarray
    owners: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, sets_by_id: dict[bytes, np.ndarray]) -> "_Holdings":
        set_indices = np.repeat(
            np.arange(len(sets_by_id), dtype=np.int32),
            list(map(len, sets_by_id.values())),
        )
        items = np.concatenate(list(sets_by_id.values()))
        return cls(np.frombuffer(b"".join(sets_by_id), "u8"), set_indices, items)

    @classmethod
    def unpacked(
        cls, packed_postings: pa.Table, dtype: np.dtype | str, distinct: bool
    ) -> "_Holdings":
        """Deserialize postings. With ``distinct``, deduplicate sets that appear in several rows."""
        set_ids, first_indices, set_indices = np.unique(
            unpack_arrays(packed_postings["set_ids"], "u8"),
            return_index=True,
            return_inverse=True,
        )
        counts = unpack_arrays(packed_postings["counts"], "u4")
        items = unpack_arrays(packed_postings["items"], dtype)
        if distinct:
            is_first = first_indices[set_indices] == np.arange(len(set_indices))
            counts, items = counts * is_first, items[is_first.repeat(counts)]
        return cls(set_ids, set_indices.astype(np.int32).repeat(counts), items)

    def packed(self, partition_keys: np.ndarray, n_buckets: int) -> pa.Table:
        """Serialize postings into one row per bucket. Items must be sorted by ``owners``."""
        buckets, set_ids, counts, items = [], [], [], []
        for bucket, indices in partition_by_hash(partition_keys, n_buckets):
            starts, lengths = find_runs(self.owners[indices])
            buckets.append(bucket)
            set_ids.append(self.set_ids[self.owners[indices[starts]]].tobytes())
            counts.append(lengths.astype("u4").tobytes())
            items.append(self.items[indices].tobytes())
        binary_columns = (
            pa.array(column, pa.binary()) for column in (set_ids, counts, items)
        )
        column_names = ["bucket", "set_ids", "counts", "items"]
        return pa.table([pa.array(buckets, pa.int32()), *binary_columns], column_names)

    def set_hashes(self) -> np.ndarray:
        return self.set_ids[self.owners]

    def take(self, indices: np.ndarray) -> "_Holdings":
        return _Holdings(self.set_ids, self.owners[indices], self.items[indices])


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def _index_by_short_id(
    sets: list[np.ndarray], short_ids: ShortIds
) -> dict[bytes, np.ndarray]:
    return {short_ids.of(xxh3_128_digest(shingles)): shingles for shingles in sets}


def _to_id_array(set_ids: np.ndarray) -> pa.Array:
    return pa.array(set_ids.view(f"V{_SHORT_ID_BYTES}").tolist(), pa.binary())


def _group_postings_by_bucket(
    texts: DataFrame,
    build_postings: Callable[[pa.Array], _Holdings],
    hot: Broadcast,
    n_buckets: int,
) -> GroupedData:
    """Bucket packed postings by shingle hash, or by set hash for hot shingles."""

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = build_postings(batch["text"])
            is_hot = hot.value.count(shingles.items) > 0
            partition_keys = np.where(is_hot, shingles.set_hashes(), shingles.items)
            yield from shingles.packed(partition_keys, n_buckets).to_batches()

    return group_by_bucket(
        texts.select("text").mapInArrow(partition_postings, _PACKED_POSTINGS_SCHEMA),
        n_buckets,
    )


def _find_shared_shingles(shingles: _Holdings, hot: HotHashes) -> _Holdings:
    """Sort a bucket's shingles and keep those that are hot or occur in more than one set."""
    shingles = shingles.take(np.argsort(shingles.items))
    equals_next = shingles.items[1:] == shingles.items[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    return shingles.take(is_shared | (hot.count(shingles.items) > 0))


def _tokens(shingles: _Holdings, hot: HotHashes) -> _Holdings:
    """Convert a bucket's shared shingles to weighted tokens."""
    shared = _find_shared_shingles(shingles, hot)
    starts, n_sets = find_runs(shared.items)
    hot_counts = hot.count(shared.items[starts])
    # Shingles that occur in exactly the same sets have the same sum of set hashes.
    signatures = np.add.reduceat(shared.set_hashes(), starts)
    tokens = np.ones(len(starts), TOKEN_DTYPE)
    tokens["token"] = np.where(hot_counts > 0, shared.items[starts], signatures)
    tokens["frequency"] = np.where(hot_counts > 0, hot_counts, n_sets).clip(
        0, 2**32 - 1
    )
    return _merge_token_weights(shared._replace(items=tokens.repeat(n_sets)))


def _merge_token_weights(tokens: _Holdings) -> _Holdings:
    """Sort each set's tokens in the global order and merge duplicates by summing their weights."""
    order = np.lexsort(
        (tokens.items["token"], tokens.items["frequency"], tokens.owners)
    )
    starts, _ = find_runs(tokens.owners[order], tokens.items["token"][order])
    merged = tokens.take(order[starts])
    merged.items["weight"] = np.add.reduceat(tokens.items["weight"][order], starts)
    return merged
