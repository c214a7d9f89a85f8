"""Suffix sorting using prefix-free parsing.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Selected fixed-width
strings act as *triggers*. A *phrase* spans from one trigger to the end of the next. The distinct
phrases form the *dictionary*, and the text encoded as a phrase sequence is the *parse*. Phrase
suffixes longer than a trigger are prefix-free, so text suffixes can be ordered by their phrase
suffix and then by the rest of the parse. Repeated text is therefore sorted only once.

A string is a trigger if its minimum rolling hash is at either end, as in Edgar, "Syncmers" (2021).
Unlike modulo-based selection, this bounds the phrase length for any input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vanelake.llm.batches import HASH_MULTIPLIER, find_runs

HASHED_BYTES = 8


@dataclass(frozen=True)
class Corpus:
    """Texts concatenated into one buffer. Positions are byte offsets into ``content``."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Corpus":
        """Build a corpus by concatenating ``texts`` in order."""
        sizes = np.array([len(text) for text in texts], np.int64)
        return cls(b"".join(texts), np.cumsum(sizes) - sizes, np.cumsum(sizes))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.ends, positions, side="right")

    def rows(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a matrix whose rows are the ``width`` bytes starting at each position."""
        padded = np.frombuffer(self.content + bytes(width), np.uint8)
        return sliding_window_view(padded, width)[positions]


def find_triggers(corpus: Corpus, width: int) -> np.ndarray:
    """Return trigger offsets. Any ``width - HASHED_BYTES`` consecutive windows include a trigger."""
    if len(corpus.content) < width:
        return np.zeros(0, np.int64)
    n_hashes = len(corpus.content) - HASHED_BYTES + 1
    span = width - HASHED_BYTES + 1
    ngrams = np.ndarray(n_hashes, "<u8", corpus.content, strides=(1,))
    hashes = minima = ((ngrams * HASH_MULTIPLIER) >> 32).astype(np.uint32)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    positions = np.flatnonzero(
        (hashes[: len(minima)] == minima) | (hashes[span - 1 :] == minima)
    )
    return positions[positions + width <= corpus.ends[corpus.owners(positions)]]


def argsort_suffixes(corpus: Corpus, positions: np.ndarray, width: int) -> np.ndarray:
    """Return the indices that sort ``positions`` by suffix. Suffixes end at their text's end."""
    starts = np.union1d(
        corpus.starts[corpus.starts < corpus.ends], find_triggers(corpus, width)
    )
    text_idx = corpus.owners(starts)
    is_last = np.append(text_idx[1:] != text_idx[:-1], True)
    ends = np.where(is_last, corpus.ends[text_idx], np.roll(starts, -1) + width)
    phrase_ranks = _string_ranks(corpus, starts, ends)

    # Terminate each text's parse with a zero sentinel so a suffix sorts before its extensions.
    parse_idx = np.arange(len(starts)) + text_idx
    parse = np.zeros(len(starts) + len(corpus.ends), np.int64)
    parse[parse_idx] = phrase_ranks + 1
    parse_ranks = _suffix_ranks(parse, longest=np.bincount(text_idx).max() + 1)

    phrase_idx = np.searchsorted(starts, positions, side="right") - 1
    suffix_keys = phrase_ranks[phrase_idx] * 2 * width + positions - starts[phrase_idx]
    _, first_idx, inverse = np.unique(
        suffix_keys, return_index=True, return_inverse=True
    )
    dictionary_ranks = _string_ranks(
        corpus, positions[first_idx], ends[phrase_idx[first_idx]]
    )
    return np.argsort(
        dictionary_ranks[inverse] * len(parse) + parse_ranks[parse_idx[phrase_idx] + 1]
    )


def _string_ranks(corpus: Corpus, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank short strings, zero-padding each and appending its length to disambiguate trailing NULs."""
    lengths = (ends - starts).astype(np.int32)
    max_length = int(lengths.max())
    keys = corpus.rows(starts, max_length + 4)
    keys *= np.arange(max_length + 4, dtype=np.int32) < lengths[:, None]
    keys[:, max_length:] = lengths.astype(">u4")[:, None].view(np.uint8)
    return _dense_ranks(keys.view(f"S{max_length + 4}").ravel())


def _suffix_ranks(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, exact up to ``longest`` symbols."""
    ranks, prefix_length = _dense_ranks(symbols), 1
    while prefix_length < longest:
        shifted_ranks = np.concatenate(
            [ranks[prefix_length:], np.zeros(prefix_length, np.int64)]
        )
        ranks = _dense_ranks(ranks * len(ranks) + shifted_ranks)
        prefix_length = 2 * prefix_length
    return ranks


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    starts, lengths = find_runs(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(starts)).repeat(lengths)
    return ranks
