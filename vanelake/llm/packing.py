"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Implements the BBF algorithm from Csirik and Johnson, "Bounded space on-line bin packing: best is
better than first" (Algorithmica, 2001). Each task packs its own partition, so no tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.llm.batches import split_batches
from vanelake.llm.columns import text_or_empty
from vanelake.llm.tokenizing import ID_BYTES, TextEncoder
from vanelake.shipping import ship_package

_PACKED_SCHEMA = """
    doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY, sequence_id BIGINT,
    offset BIGINT
"""
_PACKED_ARROW_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int64(),
    pa.int64(),
    pa.binary(),
    *[pa.int64()] * 2,
)


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Tracks up to ``max_open`` partially filled bins, with a bitset of their free capacities."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._ids = count(first_id)
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bits = 0
        self._n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the fullest bin that fits it and return ``(bin_id, offset)``.

        If no bin fits, open a new one, evicting the fullest bin if ``max_open`` would be exceeded.
        """
        if candidate_bits := self._bits >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = next(self._ids)
        if remaining := free_space - length:
            if self._n_open == self._max_open:
                self._take(_lowest_set_bit(self._bits))
            self._by_free[remaining].append(bin_id)
            self._bits |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._bits ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    separator_id: int = 0,
    open_bins: int = 2048,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id``, and assign its chunks to sequences.

    Only documents longer than a sequence are split, into full-length chunks plus a remainder.
    Returns one row per chunk: ``doc_id``, ``piece`` (the chunk index), ``start`` (its token offset
    in the document), ``length``, ``ids`` as little-endian 32-bit integers, and the assigned
    ``sequence_id`` and ``offset``.

    Each task keeps up to ``open_bins`` sequences open and buffers the same number of chunks, which
    it places longest first. Null or empty text yields only the separator. Every row is packed,
    including rows with null or duplicate ids, and other columns are ignored. ``tokenizer_path``
    points to a ``tokenizers`` library file, which only needs to exist on the driver.
    """
    if min(sequence_length, open_bins) < 1:
        raise ValueError("sequence_length and open_bins must be positive")
    ship_package(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(
            sequence_length, open_bins, TaskContext.get().partitionId() << 32
        )
        chunks = _iter_chunks(
            batches, TextEncoder(tokenizer_bc.value), separator, sequence_length
        )
        while buffer := sorted(
            islice(chunks, open_bins), key=lambda chunk: -chunk.length
        ):
            columns = zip(*((*chunk, *bins.place(chunk.length)) for chunk in buffer))
            arrays = list(map(pa.array, columns, _PACKED_ARROW_TYPES))
            yield pa.record_batch(
                arrays, [*DocumentChunk._fields, "sequence_id", "offset"]
            )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    # Sort deterministically so that a retried task produces the same sequences.
    return texts.sortWithinPartitions(F.xxhash64("doc_id"), "text").mapInArrow(
        pack_partition, _PACKED_SCHEMA
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Each row has the token ``ids``, plus the chunks' ``doc_ids`` and ``offsets`` for attention masks.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    separator: bytes,
    max_tokens: int,
) -> Iterator[DocumentChunk]:
    for batch in split_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids += separator
            for chunk_idx, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                chunk_ids = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                yield DocumentChunk(
                    doc_id, chunk_idx, start, len(chunk_ids) // ID_BYTES, chunk_ids
                )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
