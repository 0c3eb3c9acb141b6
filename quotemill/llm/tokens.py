"""Tokenize text on executors using a tokenizer file from the `tokenizers` library.

Tables store each document's token ids as one binary value of little-endian unsigned 32-bit integers.
"""

import os
import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm.batches import sizes_to_offsets, expand_ranges
from quotemill.llm.words import Words
from quotemill.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 700_000

# A plain word is a stem of Latin-1 letters with an optional suffix of ASCII punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_STEM_PATTERN = f"^[{_LETTERS}]+"

# Detects whether a tokenizer is sensitive to whitespace, case, or punctuation after a stem.
_PROBE_TEXT = f" It's  1,024\tÉté\n\nEND.\v\f\r(of) it{string.punctuation} {_LETTERS} "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use in Spark tasks, loaded once per Python worker."""

    _shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoder":
        """Read and broadcast a local tokenizer file, so executors do not need their own copy."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(spark.sparkContext.broadcast({"definition": definition}), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, adding no special tokens except `end_id` per text."""
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _CachingTokenizer(state["definition"])
        ids, offsets = state["tokenizer"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word when this does not change the output.

    Caching applies to tokenizers that ignore whitespace and case, and split letters from
    punctuation. All others fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_symbols = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        self._known: dict[str, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        wordwise_ids, _ = self._encode_words(pa.array([probe]))
        self._is_wordwise = np.array_equal(
            wordwise_ids, _concat_token_ids([self._text_ids(probe)])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._is_wordwise:
            return self._encode_words(texts)
        return _concat_token_ids([self._text_ids(text) for text in texts.to_pylist()])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        vocab = words.vocabulary
        is_plain = pc.match_substring_regex(vocab, f"{_STEM_PATTERN}[[:punct:]]*$")
        stems = pc.utf8_lower(pc.ascii_rtrim(vocab, string.punctuation))
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(vocab, _LETTERS), "")
        parts = pa.concat_arrays(
            [pc.if_else(is_plain, stems, vocab), suffixes]
        ).dictionary_encode()

        interleaved_idx = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, offsets = _gather_token_ids(
            *_concat_token_ids(self._part_ids(parts.dictionary)), interleaved_idx
        )
        ids, offsets = _gather_token_ids(ids, offsets[::2], words.codes)
        return ids, offsets[words.bounds]

    def _part_ids(self, parts: pa.Array) -> list[bytes]:
        texts = parts.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, texts))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        stem_mask = pc.match_substring_regex(
            parts.take(pa.array(cache_misses, pa.int64())), f"{_STEM_PATTERN}$"
        )
        for idx, is_stem in zip(
            cache_misses, stem_mask.to_numpy(zero_copy_only=False).tolist()
        ):
            encode = self._stem_ids if is_stem else self._text_ids
            encoded[idx] = self._known[texts[idx]] = encode(texts[idx])
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self._known) > _REMEMBERED_WORDS:
            while len(self._known) > _REMEMBERED_WORDS * 3 // 4:
                self._known.popitem()
        return encoded

    def _text_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _stem_ids(self, stem: str) -> bytes:
        """Encode a lowercase stem directly with the model.

        It needs no normalisation or pre-tokenization, which cost more than the merges themselves.
        """
        symbols = stem if stem.isascii() else stem.translate(self._byte_symbols)
        return array(
            "I", [token.id for token in self._model.tokenize(symbols)]
        ).tobytes()


def _concat_token_ids(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), np.int64) // TOKEN_DTYPE.itemsize
    return np.frombuffer(b"".join(parts), np.uintc).astype(
        TOKEN_DTYPE
    ), sizes_to_offsets(sizes)


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the items at `indices` and their new offsets."""
    sizes = np.diff(offsets).take(indices)
    return ids.take(expand_ranges(offsets.take(indices), sizes)), sizes_to_offsets(
        sizes
    )
