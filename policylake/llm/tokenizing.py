"""Tokenization with the ``tokenizers`` library, cached to avoid re-encoding repeated words."""

import json
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from policylake.llm.tasks import sizes_to_offsets, slice_by_size
from policylake.llm.words import split_bytes, flatten_bytes, is_ascii_letter, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.binary()})
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_RUN = 200
_BYTES_PER_CALL = 1 << 16


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class TextEncoder:
    """Encoder that produces the same ids as tokenizing each full text, adding no special tokens.

    Special token strings in the input are treated as ordinary text. A plain byte-level tokenizer
    never merges across pre-tokenization boundaries, so texts are split there and each piece's ids
    are kept in a cache of about ``memory_bytes``. Other tokenizers encode full texts uncached.
    """

    def __init__(self, definition: str, memory_bytes: int) -> None:
        self._memory_bytes = memory_bytes
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._in_pieces = _is_plain_byte_level(json.loads(definition))
        self._known = _CACHE_SCHEMA.empty_table()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = (
            self._encode_pieces(texts) if self._in_pieces else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encoding.ids, TOKEN_ID_DTYPE)
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
            )
            for encoding in encode(texts[row_slice].to_pylist())
        ]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        pieces = split_bytes(data, split_points).dictionary_encode()
        id_bytes, piece_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return id_bytes.view(TOKEN_ID_DTYPE), offsets

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, tokenizing only the cache misses."""
        # Probing a small hash table with the many cached pieces is faster than the reverse.
        hit_indices = pc.index_in(self._known["piece"], value_set=pieces)
        id_chunks = self._known["ids"].filter(hit_indices.is_valid()).chunks
        piece_indices = [hit_indices.drop_null().to_numpy()]
        is_miss = np.ones(len(pieces), bool)
        is_miss[piece_indices[0]] = False
        if is_miss.any():
            uncached_pieces = pieces.filter(is_miss)
            id_chunks.append(self._tokenize(uncached_pieces))
            piece_indices.append(np.flatnonzero(is_miss))
            self._remember(pa.table({"piece": uncached_pieces, "ids": id_chunks[-1]}))
        order = np.empty(len(pieces), np.int64)
        order[np.concatenate(piece_indices)] = np.arange(len(pieces))
        return pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(order)

    def _remember(self, entries: pa.Table) -> None:
        cached_batches = self._known.to_batches()
        if self._known.nbytes > self._memory_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            cached_batches = cached_batches[: len(cached_batches) // 2]
        is_cacheable = pc.less_equal(
            pc.binary_length(entries["piece"]), _MAX_CACHED_PIECE_BYTES
        )
        self._known = pa.Table.from_batches(
            cached_batches + entries.filter(is_cacheable).to_batches(), _CACHE_SCHEMA
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in concatenated runs for speed, then split the ids by token byte length."""
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        continues_run = (data[starts] == 0x20) & _is_non_whitespace(second_bytes)
        continues_run[::_PIECES_PER_RUN] = False
        runs = split_bytes(data, np.append(starts[~continues_run], len(data)))
        ids, _ = self._encode_whole(runs.view(pa.large_string()))
        split_points = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return split_bytes(ids, split_points * ids.itemsize).cast(pa.binary())


@lru_cache(maxsize=1)
def text_encoder(definition: str, memory_bytes: int) -> TextEncoder:
    """Return the worker process's shared encoder, so that its word cache persists across tasks."""
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, memory_bytes)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot start whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3."""
    return (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    is_letter = is_ascii_letter(data)
    # C3 is the lead byte of accented Latin letters; its only non-letters are U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_non_space = _is_non_whitespace(data)
    is_non_space[text_offsets[text_offsets < len(data)]] = False
    is_last_space = is_space(data[:-1]) & is_non_space[1:]

    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split_point[:-2] |= is_last_space
    # Only a space (0x20) attaches to the following word, so split after any other whitespace.
    is_split_point[1:-1] |= is_last_space & (data[:-1] != 0x20)
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
