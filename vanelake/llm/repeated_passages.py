"""Exact substring deduplication across a corpus using prefix-free parsing.

A *window* is a substring of the minimum length that counts as a duplicate. Every window contains a
trigger, and identical windows share the same first trigger. The corpus's suffix order can therefore
be partitioned by trigger string, and only partitions with unresolved candidates need sorting.

1. Parse the texts. Consecutive windows that share their first trigger form one *segment*.
2. Shuffle segment fingerprints by trigger. A trigger's only segment contains no duplicates, and a
   segment whose fingerprint matches another is a duplicate in full.
3. Shuffle the bytes of the remaining segments, which lie at the boundaries of duplicates, by
   trigger. Sort their windows using the suffix arrays of the dictionary and parse, so that
   identical windows are adjacent.
4. For skewed (``crowded``) triggers, sort the segments across several tasks, then match each task's
   distinct windows by digest.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vanelake.llm.batches import (
    HASH_MULTIPLIER,
    partition_by_hash,
    concat_ranges,
    find_runs,
    split_batches,
    unpack_arrays,
    slice_by_weight,
)
from vanelake.llm.columns import (
    join_document_results,
    document_key,
    store,
    text_or_empty,
    text_outside_ranges,
)
from vanelake.llm.prefix_free import (
    HASHED_BYTES,
    Corpus,
    find_triggers,
    argsort_suffixes,
)
from vanelake.llm.skew import (
    TALLY_STEP,
    HotHashes,
    compute_bucket_count,
    group_by_bucket,
)
from vanelake.shipping import ship_package

_SPAN_FIELDS = [("id", "i8"), ("check", "i4"), ("start", "i4"), ("length", "i4")]
_SEGMENT_DTYPE = np.dtype(
    [*_SPAN_FIELDS, ("crowded", "?"), ("trigger", "i4"), ("fingerprint", "u8")]
)
_SPAN_SCHEMA = "id BIGINT, check INT, start INT, length INT"

_SEGMENTS_PER_BUCKET = 1_000_000
_EXCERPTS_PER_BUCKET = 100_000
_WINDOW_BATCH_SIZE = 50_000


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    crowd_size: int = 2_000,
    hot_count: int = 20_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds ``removed``, the ``start`` and ``end`` of each
    maximal removed range of UTF-8 bytes; the remaining ``kept_bytes``; and ``kept_text``, which also
    drops characters split by a range boundary.

    ``crowd_size`` (distinct segments) and ``hot_count`` (occurrences) are the skew thresholds for
    splitting a trigger across tasks; they never affect the result. Null text is treated as empty,
    and text shorter than ``min_bytes`` is unchanged. Every row counts as an occurrence regardless
    of its id, so duplicate rows lose their text.
    """
    if min_bytes // 2 <= HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * HASHED_BYTES + 2}")
    ship_package(docs.sparkSession)
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    segments = store(_compare_fingerprints(texts, min_bytes, crowd_size, hot_count))
    windows = store(_compare_bytes(texts, segments.filter("contested"), min_bytes))

    resolved_windows = windows.filter(F.col("digest").isNull())
    digest_count = F.count("*").over(Window.partitionBy("digest"))
    skewed_windows = windows.filter(F.col("digest").isNotNull()).withColumn(
        "repeated", F.col("repeated") | (digest_count > 1)
    )
    spans = [
        df.filter("repeated").select(_document_key(), "start", "length")
        for df in (segments, resolved_windows, skewed_windows)
    ]
    joined = join_document_results(
        docs, document_key(), _merge_spans(spans[0].union(spans[1]).union(spans[2]))
    )

    removed = F.col("removed")
    kept_parts = text_outside_ranges(text_or_empty(), removed["start"], removed["end"])
    return joined.withColumn("removed", F.coalesce(removed, F.array())).withColumns(
        {
            "kept_bytes": F.concat_ws("", kept_parts).cast("binary"),
            "kept_text": F.concat_ws(
                "", F.transform(kept_parts, _trim_partial_characters)
            ),
        }
    )


def _document_key() -> Column:
    return F.struct("id", "check").alias("doc")


def _trim_partial_characters(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(piece), piece).otherwise(trimmed)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans, sorting starts and ends independently to find the gaps."""
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return (
        spans.groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list(F.col("start") + F.col("length"))).alias(
                "ends"
            ),
        )
        .select(
            "doc",
            F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
                "removed"
            ),
        )
    )


def _compare_fingerprints(
    texts: DataFrame, min_bytes: int, crowd_size: int, hot_count: int
) -> DataFrame:
    """Return segments that are duplicates (``repeated``) or need byte comparison (``contested``)."""

    def sample_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            corpus = Corpus.of(batch["text"].to_pylist())
            triggers = find_triggers(corpus, min_bytes // 2)
            sampled = triggers[::TALLY_STEP]
            hashes = _hash_spans(corpus, sampled, sampled + min_bytes // 2).view(
                np.int64
            )
            yield pa.record_batch({"n_triggers": [len(triggers)], "tally": [hashes]})

    trigger_stats = store(
        texts.mapInArrow(sample_triggers, "n_triggers BIGINT, tally ARRAY<BIGINT>")
    )
    n_triggers = trigger_stats.agg(F.sum("n_triggers")).first()[0] or 0
    n_buckets = compute_bucket_count(texts, n_triggers, _SEGMENTS_PER_BUCKET)
    hot_hashes_bc = texts.sparkSession.sparkContext.broadcast(
        HotHashes.gather(trigger_stats, hot_count)
    )

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments, hashes = _extract_segments(batch, min_bytes, hot_hashes_bc.value)
            if by_bucket := {
                b: segments[idx].tobytes()
                for b, idx in partition_by_hash(hashes, n_buckets)
            }:
                buckets = pa.array(list(by_bucket), pa.int32())
                yield pa.record_batch(
                    {"bucket": buckets, "stretches": list(by_bucket.values())}
                )

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        return _classify_segments(
            unpack_arrays(bucket["stretches"], _SEGMENT_DTYPE), crowd_size
        )

    schema = f"{_SPAN_SCHEMA}, trigger INT, repeated BOOLEAN, contested BOOLEAN, crowded BOOLEAN"
    bucketed = texts.mapInArrow(partition_segments, "bucket INT, stretches BINARY")
    return group_by_bucket(bucketed, n_buckets).applyInArrow(classify_bucket, schema)


def _iter_digests(
    hash_fn: Callable, corpus: Corpus, starts: np.ndarray, ends: np.ndarray
) -> Iterator:
    return map(
        hash_fn, map(corpus.content.__getitem__, map(slice, starts.data, ends.data))
    )


def _hash_spans(corpus: Corpus, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(
        _iter_digests(xxh3_64_intdigest, corpus, starts, ends), np.uint64, len(starts)
    )


def _extract_segments(
    batch: pa.RecordBatch, min_bytes: int, hot_hashes: HotHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's ``_SEGMENT_DTYPE`` records and the hashes used to partition them."""
    corpus = Corpus.of(batch["text"].to_pylist())
    width = min_bytes // 2
    triggers = find_triggers(corpus, width)
    text_idx = corpus.owners(triggers)
    starts = np.maximum(np.append(0, triggers + 1)[:-1], corpus.starts[text_idx])
    ends = np.minimum(triggers + min_bytes, corpus.ends[text_idx])
    valid = ends - starts >= min_bytes
    triggers = triggers[valid]
    text_idx = text_idx[valid]
    starts = starts[valid]
    ends = ends[valid]

    trigger_hashes = _hash_spans(corpus, triggers, triggers + width)
    segments = np.zeros(len(triggers), _SEGMENT_DTYPE)
    for name in ("id", "check"):
        segments[name] = pc.struct_field(batch["doc"], name).to_numpy()[text_idx]
    segments["start"], segments["length"] = (
        starts - corpus.starts[text_idx],
        ends - starts,
    )
    segments["trigger"], segments["crowded"] = (
        trigger_hashes,
        hot_hashes.count(trigger_hashes) > 0,
    )
    segments["fingerprint"] = _hash_spans(corpus, starts, ends)
    # Partition hot triggers' segments by location, which is deterministic across task retries.
    location_keys = (segments["id"] + segments["check"] + segments["start"]).astype(
        np.uint64
    )
    return segments, np.where(
        segments["crowded"], location_keys * HASH_MULTIPLIER, trigger_hashes
    )


def _classify_segments(segments: np.ndarray, crowd_size: int) -> pa.Table:
    """Flag duplicate segments and select candidates for byte comparison.

    One segment per fingerprint is marked ``contested`` if its trigger has other fingerprints in
    this bucket, or may have them in another.
    """
    segments = segments[np.lexsort((segments["fingerprint"], segments["trigger"]))]
    first_idx, n_copies = find_runs(segments["trigger"], segments["fingerprint"])
    _, n_distinct = find_runs(segments["trigger"][first_idx])
    n_distinct = n_distinct.repeat(n_distinct)
    is_skewed = segments["crowded"] | (n_distinct > crowd_size).repeat(n_copies)
    is_candidate = np.zeros(len(segments), bool)
    is_candidate[first_idx] = (n_distinct > 1) | is_skewed[first_idx]
    is_repeated = (n_copies > 1).repeat(n_copies)
    columns = {
        name: segments[name] for name in ("id", "check", "start", "length", "trigger")
    }
    columns |= {
        "repeated": is_repeated,
        "contested": is_candidate,
        "crowded": is_skewed,
    }
    return pa.table(
        {name: values[is_repeated | is_candidate] for name, values in columns.items()}
    )


def _compare_bytes(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return ``repeated`` window spans, plus skewed triggers' distinct windows with a ``digest``."""
    n_buckets = compute_bucket_count(texts, candidates.count(), _EXCERPTS_PER_BUCKET)
    doc_segments = F.collect_set(
        F.struct("start", "length", "trigger", "crowded")
    ).alias("wanted")

    def add_excerpt(segment: Column) -> Column:
        excerpt = F.substring("text", segment["start"] + 1, segment["length"])
        return segment.withField("excerpt", excerpt)

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        starts, sizes = find_runs(bucket["group"].to_numpy())
        n_windows = np.add.reduceat(bucket["length"].to_numpy() - min_bytes + 1, starts)
        group_slices = slice_by_weight(n_windows, _WINDOW_BATCH_SIZE)
        batches = (
            bucket.slice(starts[groups][0], sizes[groups].sum())
            for groups in group_slices
        )
        return pa.concat_tables(
            _find_repeated_windows(batch, min_bytes) for batch in batches
        )

    group_key = F.when(F.col("crowded"), F.hash("id", "check", "start")).otherwise(
        F.col("trigger")
    )
    excerpts = (
        texts.dropDuplicates(["doc"])
        .join(candidates.groupBy(_document_key()).agg(doc_segments), "doc")
        .select("doc.*", F.inline(F.transform("wanted", add_excerpt)))
        .withColumn("group", group_key)
        .withColumn("bucket", F.pmod("group", F.lit(n_buckets)))
    )
    schema = f"{_SPAN_SCHEMA}, repeated BOOLEAN, digest BINARY"
    return group_by_bucket(excerpts, n_buckets).applyInArrow(
        find_bucket_repeats, schema
    )


def _find_repeated_windows(excerpts: pa.Table, min_bytes: int) -> pa.Table:
    corpus = Corpus.of(excerpts["excerpt"].to_pylist())
    n_windows = corpus.ends - corpus.starts - min_bytes + 1
    positions = concat_ranges(corpus.starts, n_windows)
    suffix_array = positions[argsort_suffixes(corpus, positions, min_bytes // 2)]
    first_idx, n_copies = find_runs(
        corpus.rows(suffix_array, min_bytes).view(f"S{min_bytes}").ravel()
    )

    def build_spans(
        offsets: np.ndarray, counts: np.ndarray, is_repeated: np.ndarray, digests: list
    ) -> pa.Table:
        excerpt_idx = corpus.owners(offsets)
        starts = (
            excerpts["start"].to_numpy()[excerpt_idx]
            + offsets
            - corpus.starts[excerpt_idx]
        )
        return pa.table(
            {
                "id": excerpts["id"].take(excerpt_idx),
                "check": excerpts["check"].take(excerpt_idx),
                "start": starts.astype(np.int32),
                "length": (counts + min_bytes - 1).astype(np.int32),
                "repeated": is_repeated,
                "digest": pa.array(digests, pa.binary()),
            }
        )

    repeat_offsets = np.sort(suffix_array[(n_copies > 1).repeat(n_copies)])
    run_starts, lengths = find_runs(repeat_offsets - np.arange(len(repeat_offsets)))
    repeated_spans = build_spans(
        repeat_offsets[run_starts], lengths, lengths > 0, [None] * len(lengths)
    )
    is_skewed = excerpts["crowded"].to_numpy()[corpus.owners(suffix_array[first_idx])]
    skewed_offsets = suffix_array[first_idx[is_skewed]]
    digests = list(
        _iter_digests(
            xxh3_128_digest, corpus, skewed_offsets, skewed_offsets + min_bytes
        )
    )
    skewed_windows = build_spans(
        skewed_offsets, np.ones_like(skewed_offsets), n_copies[is_skewed] > 1, digests
    )
    return pa.concat_tables([repeated_spans, skewed_windows])
