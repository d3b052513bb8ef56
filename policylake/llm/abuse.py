"""Abusive language scoring based on fuzzy lexicon matches weighted by their context."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policylake.llm.fuzzy_lexicon import FuzzyMatcher
from policylake.llm.words import (
    WordBatch,
    flatten_bytes,
    is_ascii_letter,
    is_digit,
    split_words,
)

# Context cues for direct address and reported speech in English, German, French and Spanish.
_SECOND_PERSON_WORDS = (
    "you your yours yourself dich dein deine bist toi vous eres usted".split()
)
_REPORTED_SPEECH_WORDS = (
    "said says called calls wrote quote quoted word term slur insult"
    " sagte nannte schrieb wort dit traité écrit mot dijo llamó escribió palabra"
).split()
_CONTEXT_CUE_WEIGHTS = dict.fromkeys(_SECOND_PERSON_WORDS, 0.5) | dict.fromkeys(
    _REPORTED_SPEECH_WORDS, -1.5
)
_WINDOW_WORDS = 5
_DISTANCE_DECAY = 0.8
_QUOTATION_WEIGHT = -1.5
_MAX_QUOTATION_BYTES = 400
_MAX_CONTEXT_SCORE = 1.5
# Symbols treated as masked letters when they appear inside a word.
_MASK_CHARS = b"!$*@"


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive ``terms``, each with ``weights`` for matches at edit distance 0, 1 and 2.

    ``innocent`` is an allowlist of words that never match, however close they are to a term.
    """

    terms: tuple[str, ...] = ()
    weights: tuple[tuple[float, float, float], ...] = ()
    innocent: frozenset[str] = frozenset()

    def __reduce__(self) -> tuple:
        """Exclude the cached automaton from pickling; each task builds the states it needs."""
        return Lexicon, (self.terms, self.weights, self.innocent)

    @cached_property
    def _automaton(self) -> FuzzyMatcher:
        return FuzzyMatcher(self.terms)

    def weights_of(self, words: list[str]) -> np.ndarray:
        weights = np.zeros(len(words))
        for word_index, match in enumerate(map(self._automaton.nearest, words)):
            if match and words[word_index] not in self.innocent:
                edits, term_index = match
                weights[word_index] = self.weights[term_index][edits]
        return weights


class TokenizedTexts:
    """A batch of texts tokenized into lowercase ``words``, with punctuation removed."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = flatten_bytes(texts)
        self._in_word = _word_byte_mask(self._data, self._offsets)
        words = split_words(self._data, self._offsets, self._in_word)
        lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
        codes = lowercased.indices.to_numpy()[words.codes]
        self.words: WordBatch = words._replace(
            vocabulary=lowercased.dictionary, codes=codes
        )

    def abuse(self, lexicon: Lexicon) -> np.ndarray:
        """Return each text's abuse score: the sum of match weights times their context scores."""
        vocabulary = self.words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        weights = lexicon.weights_of(vocabulary)[self.words.codes]
        hits = np.flatnonzero(weights)
        text_indices = self.words.text_of(hits)
        log_scores = self._cues(hits, text_indices) + _QUOTATION_WEIGHT * self._quoted(
            hits, text_indices
        )
        scores = np.minimum(np.exp(log_scores), _MAX_CONTEXT_SCORE)
        return np.bincount(
            text_indices, weights[hits] * scores, len(self._offsets) - 1
        ).astype(float)

    def _cues(self, hits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Sum the context cue weights around each match, decayed by distance.

        Positive values indicate direct address and negative values indicate reported speech.
        """
        words = self.words
        cue_indices = pc.index_in(
            words.vocabulary, pa.array(list(_CONTEXT_CUE_WEIGHTS), pa.large_string())
        )
        cue_weights = np.array([*_CONTEXT_CUE_WEIGHTS.values(), 0.0])[
            cue_indices.fill_null(-1).to_numpy()
        ]
        window = np.r_[-_WINDOW_WORDS:0, 1 : _WINDOW_WORDS + 1]
        positions = hits[:, None] + window
        starts = words.offsets[text_indices, None]
        ends = words.offsets[text_indices + 1, None]
        in_bounds = (starts <= positions) & (positions < ends)
        return (
            cue_weights[words.codes.take(positions, mode="clip")] * in_bounds
        ) @ _DISTANCE_DECAY ** (abs(window) - 1)

    def _quoted(self, hits: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return whether each match is enclosed in quotation marks within the same text."""
        quote_positions = _find_quotation_marks(self._data)
        if len(quote_positions) < 2:
            return np.zeros(len(hits), bool)
        starts = self.words.starts[hits]
        next_quote = np.searchsorted(quote_positions, starts).clip(
            1, len(quote_positions) - 1
        )
        opening = quote_positions[next_quote - 1]
        closing = quote_positions[next_quote]
        num_prior_quotes = (
            next_quote
            - 1
            - np.searchsorted(quote_positions, self._offsets[text_indices])
        )
        return (
            (num_prior_quotes >= 0)
            & (num_prior_quotes % 2 == 0)
            & (opening < starts)
            & (starts < closing)
            & (closing < self._offsets[text_indices + 1])
            & (closing - opening <= _MAX_QUOTATION_BYTES)
        )


def _word_byte_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    in_word = is_ascii_letter(data) | is_digit(data) | (data >= 0x80)
    # Exclude Latin-1 symbols, general punctuation and symbols, and emoji by their UTF-8 lead byte.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    infix_positions = (
        np.flatnonzero(
            in_word[:-2] & in_word[2:] & ~in_word[1:-1] & (data[1:-1] > 0x20)
        )
        + 1
    )
    at_boundary = np.isin(infix_positions, offsets) | np.isin(
        infix_positions + 1, offsets
    )
    in_word[
        infix_positions[
            np.isin(data[infix_positions], list(_MASK_CHARS)) & ~at_boundary
        ]
    ] = True
    return in_word


def _find_quotation_marks(data: np.ndarray) -> np.ndarray:
    quote_positions = []
    for mark in (mark.encode() for mark in '"«»“”„'):
        positions = np.flatnonzero(data == mark[0])
        for offset, byte in enumerate(mark[1:], 1):
            positions = positions[data[positions + offset] == byte]
        quote_positions.append(positions)
    return np.sort(np.concatenate(quote_positions))
