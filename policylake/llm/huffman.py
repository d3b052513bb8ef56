"""Length-limited canonical Huffman codes with table-driven decoding from checkpoints."""

from functools import cached_property

import numpy as np

MAX_CODE_BITS = 24
CHECKPOINT_SYMBOLS = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the
    higher symbol never gets the longer code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_symbols) < 2:
        lengths[used_symbols] = 1
        return lengths

    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate((counts[used_symbols], packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(used_symbols) - 2
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_selected])
        lengths[used_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol.

    Codes are packed into 32-bit words, most significant bit first. Checkpoints record the bit offset
    of every ``CHECKPOINT_SYMBOLS``-th symbol, and decoding can start at any checkpoint.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._order = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._slots = 1 << (self._bits - lengths[self._order].astype(np.int64))
        if self._bits > MAX_CODE_BITS or self._slots.sum() > 1 << self._bits:
            raise ValueError("these lengths give no prefix code")
        slot_offsets = (np.cumsum(self._slots) - self._slots).astype(np.uint64)
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._order] = slot_offsets << (64 - self._bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from lookahead bits to the symbol, with its code length in the low byte."""
        entries = (self._order << 8 | self.lengths[self._order]).astype(np.uint32)
        return np.repeat(entries, self._slots)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a non-empty array of symbols and return the packed words and checkpoints."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        shifts = bit_offsets & 31
        # Codes are shorter than a word, so one starts in every word. It may spill into the next.
        word_starts = np.flatnonzero(shifts[1:] < shifts[:-1]) + 1
        shifted_codes = self._top_aligned[symbols] >> shifts
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.concatenate(([0], word_starts))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words, bit_offsets[::CHECKPOINT_SYMBOLS].copy()

    def decode(
        self, words: np.ndarray, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode ``count`` symbols starting at the first checkpoint, vectorised over checkpoints."""
        word_pairs = words[:-1].astype(np.uint64) << 32 | words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty(
            (min(count, CHECKPOINT_SYMBOLS), len(bit_offsets)), np.uint32
        )
        for step_entries in entries:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> (64 - self._bits)).view(np.int64),
                mode="clip",
                out=step_entries,
            )
            bit_offsets += step_entries & 0xFF
        return entries.T.ravel()[:count] >> 8
