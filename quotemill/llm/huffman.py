"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from quotemill.llm.batches import sizes_to_offsets, find_run_starts
from quotemill.llm.tokens import TOKEN_DTYPE
from quotemill.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A code is read from a 32-bit window that starts at most 7 bits before it.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits`, with length 0 for unused ids.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        sort_order = np.argsort(weights, kind="stable")
        leaf_masks.append(sort_order < len(leaves))
        packages = (
            weights[sort_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = is_leaf[:num_selected].sum()
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code, with codewords assigned in order of code length, then token id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._ids] = sizes_to_offsets(self._spans)[:-1]
        self._top_aligned <<= 64 - self._width

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode `ids`, returning a zero-padded, MSB-first bitstream and each code's bit offset."""
        offsets = sizes_to_offsets(self.lengths[ids])[:-1]
        shifted = self._top_aligned[ids] >> (offsets & 31).astype(np.uint64)
        # At least one code starts in every 32-bit word, and no code extends past the next word.
        merged = np.bitwise_or.reduceat(shifted, find_run_starts(offsets >> 5))
        words = np.append(merged >> 32, np.uint64(0))
        words[1:] |= merged & 0xFFFFFFFF
        return words.astype(">u4").tobytes(), offsets

    def decode(self, data: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """Decode a row of `count` ids from each bit offset, with lookups vectorized across rows."""
        padded = np.frombuffer(data + bytes(count * MAX_CODE_LENGTH // 8 + 4), np.uint8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        ids = np.empty((count, len(offsets)), TOKEN_DTYPE)
        pos = offsets.astype(np.int64)
        for step in range(count):
            lookahead = (windows[pos >> 3] << (pos & 7).astype(np.uint32)) >> (
                32 - self._width
            )
            ids[step] = self._table[lookahead]
            pos += self.lengths[ids[step]]
        return ids.T

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each bit string of the longest code length to its first token id."""
        return np.resize(
            np.repeat(self._ids.astype(TOKEN_DTYPE), self._spans), 1 << self._width
        )
