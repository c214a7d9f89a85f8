"""Dense feature extraction for toxicity classification."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vanelake.llm.batches import TokenizedTexts, split_words

# Common English insults. Insults in other languages are learned from labelled texts.
INSULTS = """
    asshole bastard bitch clown coward cretin despicable disgusting dumb dumbass filth fool freak
    garbage idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag
    stupid trash vermin vile worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine euch tu toi ton tes vous votre
    tú usted ustedes vosotros
""".split()

# Leetspeak substitutions and filler characters used to evade word filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_FILLER_CHARS = "'*-._"
_OBFUSCATION_PATTERN = r"\pL[013457@$*]+\pL|(^|\PL)(\pL[*\-._]){2}\pL"

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_STEM_LENGTHS = (4, 5, 6)
_PROXIMITY_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, each with a weight from 0 to 1."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms))
        return np.append(self.weights, 0.0)[indices.to_numpy()]


def extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the normalized words, followed by prefix stems that also match other inflections."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    for char, replacement in (
        _LEET_SUBSTITUTIONS | dict.fromkeys(_FILLER_CHARS, "")
    ).items():
        normalized = pc.replace_substring(normalized, char, replacement)
    stems = (
        pc.utf8_replace_slice(normalized, length, 2**31, "-")
        for length in _STEM_LENGTHS
    )
    return [normalized, *stems]


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature vector for each full text. Empty texts produce all zeros."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    normalized, *stems = extract_terms(vocabulary)
    is_insult = _to_numpy_mask(pc.is_in(normalized, pa.array(INSULTS)))
    word_weights = lexicon.weigh(normalized)
    stem_weights = np.max([lexicon.weigh(stem) for stem in stems], axis=0)
    toxicity_weights = np.max([is_insult, word_weights, stem_weights], axis=0)
    is_second_person = _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    # The fourth power lets one high-confidence word outweigh many low-confidence ones.
    weighted_counts = [
        words.total(weights**4)
        for weights in (toxicity_weights, is_insult, word_weights, stem_weights)
    ]
    style_signals = (
        is_second_person,
        _to_numpy_mask(pc.utf8_is_upper(vocabulary))
        & (pc.utf8_length(normalized).to_numpy() > 1),
        pc.count_substring(vocabulary, "!").to_numpy(),
        pc.count_substring(vocabulary, "?").to_numpy(),
        _to_numpy_mask(pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)),
    )
    return np.column_stack(
        [
            *_top_weights(words, toxicity_weights, 3),
            *weighted_counts,
            *(total / n_words for total in weighted_counts),
            _second_person_proximity_weights(words, toxicity_weights, is_second_person),
            *(words.total(signal) / n_words for signal in style_signals),
            np.log1p(words.counts),
        ]
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _top_weights(
    words: TokenizedTexts, toxicity_weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` weights per text. Unlike averages, these are not diluted by benign text."""
    indices = np.flatnonzero((toxicity_weights > 0)[words.codes])
    indices = indices[
        np.lexsort((-toxicity_weights[words.codes[indices]], words.owners[indices]))
    ]
    text_indices = words.owners[indices]
    ranks = np.arange(len(indices)) - np.searchsorted(text_indices, text_indices)
    top_weights = np.zeros((k, len(words.counts)))
    is_top_k = ranks < k
    top_weights[ranks[is_top_k], text_indices[is_top_k]] = toxicity_weights[
        words.codes[indices[is_top_k]]
    ]
    return top_weights


def _second_person_proximity_weights(
    words: TokenizedTexts, toxicity_weights: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Sum, per text, the weights of words near second-person pronouns, each divided by distance."""
    pronoun_indices = np.flatnonzero(is_second_person[words.codes])
    offsets = np.delete(
        np.arange(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1),
        _PROXIMITY_WINDOW_WORDS,
    )
    window_indices = pronoun_indices[:, None] + offsets
    clipped_indices = window_indices.clip(0, len(words.codes) - 1)
    in_same_text = (window_indices == clipped_indices) & (
        words.owners[clipped_indices] == words.owners[pronoun_indices, None]
    )
    proximity_scores = (
        toxicity_weights[words.codes[clipped_indices]] * in_same_text / np.abs(offsets)
    ).sum(axis=1)
    return np.bincount(
        words.owners[pronoun_indices], proximity_scores, len(words.counts)
    )
