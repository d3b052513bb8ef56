"""Vectorised word tokenisation for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class WordBatch(NamedTuple):
    """The words of several texts in order, dictionary-encoded as ``codes`` into a ``vocabulary``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts. Text ``i`` contains the
    words from ``offsets[i]`` up to but excluding ``offsets[i + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def split_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> WordBatch:
    """Split each text into words: runs of bytes of the same class. Class 0 marks delimiters."""
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    encoded = split_bytes(data, boundaries).filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]
    return WordBatch(
        encoded.dictionary.view(pa.large_string()),
        encoded.indices.to_numpy(),
        starts,
        boundaries[1:][is_word],
        np.searchsorted(starts, offsets),
    )
