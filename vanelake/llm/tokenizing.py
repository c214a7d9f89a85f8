"""Turning texts into token ids inside tasks."""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vanelake.llm.batches import split_words

ID_BYTES = 4

# These bound the cache of words at about 100 MB, for the length of a task.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 64

_LETTER_PUNCTUATION_PATTERN = r"[A-Za-z][,.;:!?]"
_PROBE_TEXT = (
    "It's a  Probe:\n12 Naïve WORDS,\tsplit . Apart?!\r\nagain; zzyzxq. Why? No!"
)


class TextEncoder(dict[str, bytes]):
    """Encodes texts as unsigned 32-bit ids, without adding the tokenizer's own special tokens.

    Some tokenizers drop white space and case, and never join a word with the mark after it. For
    those, which a probe recognises, a text's ids are put together from remembered words. That is
    many times faster. Any other tokenizer is given each text whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = _get_cached_tokenizer(definition)
        self._is_wordwise = self._by_word(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each whole text."""
        if self._is_wordwise:
            return self._by_word(texts)
        return list(map(self._whole, texts.to_pylist()))

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = array(
                "I", [token.id for token in self._tokenizer.model.tokenize(word)]
            ).tobytes()
        else:
            ids = self._whole(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        cut = pc.utf8_slice_codeunits
        has_mark = pc.match_substring_regex(
            cut(words.vocabulary, -2), _LETTER_PUNCTUATION_PATTERN
        )
        marks = pc.if_else(has_mark, cut(words.vocabulary, -1), "")
        bare = pc.if_else(has_mark, cut(words.vocabulary, 0, -1), words.vocabulary)
        bare = pc.if_else(pc.utf8_is_alpha(bare), pc.ascii_lower(bare), bare)
        ids = pc.binary_join_element_wise(
            self._look_up(bare), self._look_up(marks), b""
        )
        offsets = np.append(0, words.counts.cumsum())
        by_text = pa.ListArray.from_arrays(offsets, ids.take(words.codes))
        return pc.binary_join(by_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        ids = list(
            map(self.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        return pa.array(ids, pa.binary()).take(encoded.indices)

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for all of a worker's tasks, since each new one leaves memory behind."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
