"""NumPy and Arrow array helpers for Python workers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20 times the size of the text, so texts are processed in slices.
SLICE_BYTES = 4 * 2**20

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(self.owners, values[self.codes], len(self.counts))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    codes = encoded.indices.to_numpy()[is_nonempty]
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each weigh at most ``limit``, excluding their first element."""
    starts, lengths = find_runs(np.cumsum(weights, dtype=np.int64) // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of roughly ``SLICE_BYTES`` without splitting individual texts."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the ``text`` in each to roughly ``SLICE_BYTES``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(is_run_start))[: len(starts)] - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    lengths = lengths.astype(np.int64)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def partition_by_hash(
    hashes: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty bucket with the indices of its ``hashes`` in ascending order."""
    buckets = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts, _ = find_runs(buckets[order])
    return zip(buckets[order[starts]].tolist(), np.split(order, starts[1:]))


def unpack_arrays(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Deserialize and concatenate the arrays stored in a binary column."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)
