"""Tokenization and feature extraction for the secret tagger: token shape, context and file type."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policylake.llm.tasks import sizes_to_offsets
from policylake.llm.words import (
    flatten_bytes,
    is_ascii_letter,
    is_digit,
    is_space,
    split_words,
)

# The symbols and keywords that best predict adjacent tokens. The first matching pattern applies.
_SYMBOL_ROLE_PATTERNS = (
    r"\n",
    r"://",
    r"[$<{%(\[]",
    r"^=+$",
    r"^:$",
    r"[:=]",
    r"[\"'`]",
    r"^@$",
    r"^_+$",
    r"^-+$",
    r"^\.$",
    r"^[-_+/.]+$",
    "",
)
_WORD_ROLE_PATTERNS = (
    r"(password|passwd|passphrase|passwort|contraseña|pwd)$|^pass$",
    r"(secret|token|credentials?)$",
    r"key$",
    r"^(bearer|basic|auth|authorization)$",
    r"^(gh[oprsu]|github|glpat|npm|pypi|hf|xox[abprs]|[sr]k|live|sg)$",
    r"^(eyj|aiza|akia|asia).{12}",
    r"^(id|uuid|name|user|file|path|url|host|version|commit|checksum|length|type|sha[0-9]*)$",
    r"^(none|null|true|false|required|changeme|example|your|env|environ|os|str|string|x{4,})$",
)
_ROLE_COUNT = 1 + len(_SYMBOL_ROLE_PATTERNS) + len(_WORD_ROLE_PATTERNS)
_LENGTH_BIN_EDGES = (3, 6, 8, 11, 15, 20, 32)
_CLASS_CHANGE_BIN_EDGES = (1, 2, 3, 5, 8, 13)
_SHAPE_COUNT = 32 * (len(_LENGTH_BIN_EDGES) + 1)
_BOUNDARY_FEATURE = _ROLE_COUNT + _SHAPE_COUNT
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_TEMPLATE_SIZES = (
    *[2 * (_BOUNDARY_FEATURE + 1)] * len(_CONTEXT_OFFSETS),
    *[(len(_LENGTH_BIN_EDGES) + 1) * (len(_CLASS_CHANGE_BIN_EDGES) + 1)] * 2,
    4,
)
*_TEMPLATE_STARTS, FEATURE_COUNT = sizes_to_offsets(_TEMPLATE_SIZES).tolist()
# Feature ids for tokens preceded by whitespace.
AFTER_SPACE_FEATURES = range(
    _TEMPLATE_STARTS[_CONTEXT_OFFSETS.index(0)], FEATURE_COUNT
)[1 : 2 * _BOUNDARY_FEATURE : 2]


class TokenBatch:
    """A batch of texts tokenized into alphanumeric runs, symbol runs and line breaks.

    Each line is one sequence. ``features`` has these templates: the role or shape of the token and
    of each context token, with a leading-whitespace flag; the token's length crossed with its
    number of character class changes; the same for the enclosing whitespace-delimited span; and
    whether the file has a high density of assignment symbols or brackets.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = data, offsets = flatten_bytes(texts)
        is_alphanumeric = is_ascii_letter(data) | is_digit(data) | (data >= 0x80)
        classes = (
            (~is_space(data)).view(np.uint8)
            + is_alphanumeric
            + (data == 0x0A) * np.uint8(3)
        )
        self.words = words = split_words(data, offsets, classes)
        line_starts = np.flatnonzero(data[words.starts] == 0x0A) + 1
        self.line_offsets = np.union1d(words.offsets, line_starts)

    @property
    def features(self) -> np.ndarray:
        words = self.words
        codes = self.words.codes.astype(np.intp)
        features = np.empty((len(_TEMPLATE_SIZES), len(codes)), np.int16)
        if not len(codes):
            return features
        token_types, lengths, class_changes = _extract_vocabulary_features(
            words.vocabulary
        )
        is_newline = self.data[words.starts] == 0x0A
        after_space = np.append(True, words.starts[1:] != words.ends[:-1]) | is_newline
        after_space[self.line_offsets[:-1]] = True

        token_features = (2 * token_types).astype(np.int16)[codes] + after_space
        for row, offset in zip(features, _CONTEXT_OFFSETS):
            row[:] = np.roll(token_features, -offset)
            boundary_indices = self.line_offsets[:, None] + np.arange(
                min(-offset, 0), max(-offset, 0)
            )
            row[
                boundary_indices[
                    (boundary_indices >= 0) & (boundary_indices < len(codes))
                ]
            ] = (2 * _BOUNDARY_FEATURE)

        span_first = np.flatnonzero(after_space)
        span_last = np.append(span_first[1:], len(codes)) - 1
        span_changes = np.diff(np.cumsum(class_changes[codes])[span_last], prepend=0)
        span_features = _cross_length_and_change_bins(
            words.ends[span_last] - words.starts[span_first], span_changes
        )
        features[-3] = _cross_length_and_change_bins(lengths, class_changes)[codes]
        features[-2] = np.repeat(span_features, span_last - span_first + 1)
        file_types = 2 * self._rich_in(b"=:") + self._rich_in(b"{(;")
        features[-1] = np.repeat(file_types, np.diff(words.offsets))
        return features + np.array(_TEMPLATE_STARTS, np.int16)[:, None]

    def _rich_in(self, symbols: bytes) -> np.ndarray:
        """Flag texts in which ``symbols`` occur more than three times and exceed 1% of bytes."""
        positions = np.flatnonzero(
            np.logical_or.reduce([self.data == symbol for symbol in symbols])
        )
        counts = np.diff(np.searchsorted(positions, self.text_offsets))
        return counts > np.maximum(np.diff(self.text_offsets) / 100, 3)


def _bucketize(bin_edges: tuple[int, ...], values: np.ndarray) -> np.ndarray:
    return np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).take(
        values, mode="clip"
    )


def _cross_length_and_change_bins(
    lengths: np.ndarray, class_changes: np.ndarray
) -> np.ndarray:
    return _bucketize(_LENGTH_BIN_EDGES, lengths) * (
        len(_CLASS_CHANGE_BIN_EDGES) + 1
    ) + _bucketize(_CLASS_CHANGE_BIN_EDGES, class_changes)


def _extract_vocabulary_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's role (or shape if it has none), length and character class changes."""
    data, offsets = flatten_bytes(vocabulary)
    starts, lengths = offsets[:-1], np.diff(offsets)
    letter_mask = is_ascii_letter(data)
    upper_mask = letter_mask & (data < ord("a"))
    digit_mask = is_digit(data)
    class_masks = (
        letter_mask & ~upper_mask,
        upper_mask,
        digit_mask,
        data >= 0x80,
        letter_mask & (data | 0x20 > ord("f")),
    )
    byte_flags = sum(mask.view(np.uint8) << bit for bit, mask in enumerate(class_masks))
    token_flags = np.bitwise_or.reduceat(byte_flags, starts).astype(np.int64)
    class_changed = np.append(
        False, (upper_mask[1:] != upper_mask[:-1]) | (digit_mask[1:] != digit_mask[:-1])
    )
    class_changed[starts] = False

    token_types = (
        _ROLE_COUNT
        + token_flags * (len(_LENGTH_BIN_EDGES) + 1)
        + _bucketize(_LENGTH_BIN_EDGES, lengths)
    )

    def matches(tokens: pa.Array, pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(tokens, pattern, ignore_case=True)
        return is_match.to_numpy(zero_copy_only=False)

    for first_role, patterns, has_role in (
        (1, _SYMBOL_ROLE_PATTERNS, token_flags == 0),
        (
            1 + len(_SYMBOL_ROLE_PATTERNS),
            _WORD_ROLE_PATTERNS,
            matches(vocabulary, "|".join(_WORD_ROLE_PATTERNS)),
        ),
    ):
        tokens = vocabulary.filter(has_role)
        token_types[has_role] = first_role + np.argmax(
            [matches(tokens, pattern) for pattern in patterns], axis=0
        )
    return token_types, lengths, np.add.reduceat(class_changed, starts, dtype=np.int64)
