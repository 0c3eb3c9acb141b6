"""Tokenize texts and compute 64-bit hashes of words and n-grams.

The hashes depend only on content, so they serve as consistent IDs across tasks without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.batches import to_binary_array, flatten
from quotemill.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte translation tables, applied before splitting text on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE = IDENTITY_TABLE.lower()
NO_PUNCTUATION = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in LOWER_CASE
)

# Odd multipliers with well-distributed bits, as in SplitMix64.
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, where `codes` index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = IDENTITY_TABLE) -> "Words":
        """Apply the translation table and split on whitespace. `texts` must not contain nulls."""
        data, offsets = flatten(texts)
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        trimmed = pc.ascii_trim_whitespace(
            to_binary_array(data, offsets).view(pa.large_string())
        )
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        unique_words = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    hashes = left * _LEFT + right
    hashes ^= hashes >> 32
    hashes *= _MIX
    hashes ^= hashes >> 29
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of `ngram_size` consecutive hashes, indexed by start position."""
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_size += step
    return hashes
