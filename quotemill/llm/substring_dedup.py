"""Deduplicate substrings across documents using recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
repeatedly replaces runs of one symbol, then selected adjacent pairs, with new symbols. Here a symbol
is identified by a hash of its parts, and pairs are also selected by hash. All tasks therefore build
the same grammar without a shuffle, and identical passages get identical symbols except near their
boundaries.

Each symbol has a context: the words that determined how it was formed. A window's anchor is the
longest symbol whose context lies inside the window, so identical windows are guaranteed to have the
same anchor. Only one row is shuffled per span of consecutive windows with the same anchor. A span
that also occurs in an earlier document is removed entirely. Individual windows are compared, by
64-bit hash, only where documents share an anchor but differ around it.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    sizes_to_offsets,
    map_slices,
    apply_text_udf,
    expand_ranges,
    find_run_starts,
)
from quotemill.llm.corpus import (
    LARGEST_ID,
    Corpus,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from quotemill.llm.words import Words, hash_ngrams, hash_pairs
from quotemill.operators.skew import salted_join
from quotemill.operators.tasks import register_pickle_by_value
from quotemill.sources.scratch import materialize, materialized

register_pickle_by_value(__name__)

# A span is `windows` consecutive windows from word `first` that share an `anchor`; `name` is its hash.
_SPAN_SCHEMA = "key long, id long, anchor long, name long, first int, windows int"

# An anchor depends only on its window, so long texts can be processed in overlapping batches.
_WINDOW_BATCH_SIZE = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are compared on the original input. Every row is
    returned with `n_words`, `n_removed` and `kept_text`, the remaining words joined by single spaces.
    Null text is treated as empty, and texts shorter than a window have no words removed. Rows with
    the same id are not deduplicated against each other, and null ids sort last.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")

    def remove_spans(texts: pa.Array, duplicate_spans: pa.ListArray) -> list:
        words = Words.of(texts)
        doc_idx, first_word, n_windows = _flatten_struct_lists(duplicate_spans)
        start = words.bounds[doc_idx] + first_word
        size = len(words.codes) + 1
        coverage_delta = np.bincount(start, minlength=size)
        coverage_delta -= np.bincount(start + n_windows + window - 1, minlength=size)
        keep_mask = np.cumsum(coverage_delta[:-1]) == 0
        offsets = sizes_to_offsets(keep_mask)[words.bounds]
        kept_words = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[keep_mask])
        )
        kept_text = pc.binary_join(kept_words, pa.scalar(" ", words.vocabulary.type))
        return [words.counts, words.counts - np.diff(offsets), kept_text]

    corpus = Corpus.of(docs, id_col, text_col)
    spans_col = unique_column_name(docs, "repeats")
    annotated = corpus.annotate(
        _find_duplicate_spans(corpus.texts, window).toDF("key", spans_col)
    )
    schema = "n_words long, n_removed long, kept_text string"
    result = apply_text_udf(
        remove_spans, schema, text_or_empty(text_col), F.col(spans_col)
    )
    return with_struct_fields(annotated, result).drop(spans_col)


@materialized
def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Collect the spans that also occur in an earlier document, one row per affected document."""
    texts = texts.withColumn("id", F.coalesce("id", F.lit(LARGEST_ID)))
    is_duplicate = F.col("id") > F.coalesce("earliest", "id")

    spans = _with_earliest_id(
        _split_into_spans(texts, window), ["anchor", "name"], "left"
    )
    candidates = _with_earliest_id(
        spans.filter(~is_duplicate).drop("name", "earliest"), ["anchor"]
    )
    windows = _with_earliest_id(
        _explode_spans(texts, candidates, window), ["anchor", "name"]
    )

    duplicates = spans.unionByName(windows).filter(is_duplicate)
    return duplicates.groupBy("key").agg(
        F.collect_list(F.struct("first", "windows")).alias("repeats")
    )


@materialized
def _with_earliest_id(
    rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the minimum id (`earliest`) of each join key shared by multiple ids."""
    rows = materialize(rows)
    key_stats = rows.groupBy(*keys).agg(
        F.min("id").alias("earliest"),
        F.max("id").alias("latest"),
        F.count("*").alias("count"),
    )
    shared_keys = materialize(key_stats.filter("earliest < latest").drop("latest"))
    return salted_join(
        rows, shared_keys.drop("count"), keys, ["key", "first"], how, loads=shared_keys
    )


def _split_into_spans(texts: DataFrame, window: int) -> DataFrame:
    """Split each document's windows into spans wherever the anchor changes."""

    def find_spans(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"])
        word_hashes = words.names()
        n_windows = np.maximum(words.counts - window + 1, 0)
        pos = expand_ranges(words.bounds[:-1], n_windows)
        doc_idx = np.repeat(np.arange(len(batch)), n_windows)
        anchors = window_anchors(word_hashes, window)[pos]
        span_starts = find_run_starts(anchors, doc_idx)
        return [
            *batch.select(["key", "id"]).take(doc_idx[span_starts]).columns,
            anchors[span_starts].view(np.int64),
            np.add.reduceat(hash_ngrams(word_hashes, window)[pos], span_starts).view(
                np.int64
            ),
            pos[span_starts] - words.bounds[doc_idx[span_starts]],
            np.diff(span_starts, append=len(pos)),
        ]

    return map_slices(texts, find_spans, _SPAN_SCHEMA)


def _explode_spans(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Explode the given spans into one row per window."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"])
        doc_idx, anchor, first_word, n_windows = _flatten_struct_lists(
            batch["stretches"]
        )
        doc_idx = np.repeat(doc_idx, n_windows)
        first_word = expand_ranges(first_word, n_windows)
        return [
            *batch.select(["key", "id"]).take(doc_idx).columns,
            np.repeat(anchor, n_windows),
            hash_ngrams(words.names(), window)[words.bounds[doc_idx] + first_word].view(
                np.int64
            ),
            first_word,
            np.ones_like(first_word),
        ]

    span_list = F.collect_list(F.struct("anchor", "first", "windows")).alias(
        "stretches"
    )
    return map_slices(
        texts.join(spans.groupBy("key").agg(span_list), "key"),
        hash_windows,
        _SPAN_SCHEMA,
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent indices followed by one array per field."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    fields = (field.to_numpy() for field in lists.flatten().flatten())
    return [np.repeat(np.arange(len(lists)), sizes), *fields]


class _Symbols(NamedTuple):
    """Symbol hashes (`name`), word counts (`size`) and context word ranges (`low` to `high`)."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window at each word, or its first word if no merged symbol fits.

    An anchor's top byte holds the symbol's size, so the maximum anchor is the longest symbol.
    """
    starts = range(0, len(word_hashes) + 1, _WINDOW_BATCH_SIZE)
    batches = (
        word_hashes[start : start + _WINDOW_BATCH_SIZE + window - 1] for start in starts
    )
    return np.concatenate(
        [
            _max_symbol_per_window(batch, window)[:_WINDOW_BATCH_SIZE]
            for batch in batches
        ]
    )


def _max_symbol_per_window(word_hashes: np.ndarray, window: int) -> np.ndarray:
    # Sparse table: entry [k, i] is the maximum symbol that fits all 2**k windows starting at i.
    table = np.zeros((window.bit_length(), len(word_hashes)), np.uint64)
    table[0] = word_hashes >> 8
    for symbols in _recompress(word_hashes, window):
        anchor = (
            np.minimum(symbols.size, 255).astype(np.uint64) << 56 | symbols.name >> 8
        )
        start = np.maximum(symbols.high - window + 1, 0)
        stop = symbols.low + 1
        level = np.frexp(stop - start)[1].astype(np.int64) - 1
        for pos in (start, stop - (1 << level)):
            np.maximum.at(table.ravel(), level * len(word_hashes) + pos, anchor)
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        lower_row = table[level - 1]
        np.maximum(lower_row, table[level], out=lower_row)
        np.maximum(lower_row[half:], table[level, :-half], out=lower_row[half:])
    return table[0].copy()


def _recompress(word_hashes: np.ndarray, window: int) -> Iterator[_Symbols]:
    """Yield each step's new symbols whose contexts fit in a window, until no context fits."""
    hashes = word_hashes
    offsets = np.arange(len(word_hashes) + 1, dtype=np.int32)
    low = high = offsets[:-1]
    for step in count():
        if not (high - low < window).any():
            return
        if step % 2 == 0:
            first = find_run_starts(hashes)
            last = np.append(first[1:], len(hashes)) - 1
            context_first, context_last = first - 1, last + 1
        else:
            # Merge adjacent (left, right) pairs. An unpaired symbol's context includes the
            # neighbour that prevented the merge.
            is_left = hash_pairs(hashes, np.uint64(step)) >> 63 == 1
            first = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
            last = np.append(first[1:], len(hashes)) - 1
            context_first = first - ~is_left[first]
            context_last = last + is_left[last]
        # Symbols that depend on out-of-bounds positions get a context too wide for any window.
        low = np.append(low, np.int32(-window))[context_first]
        high = np.append(high, np.int32(len(word_hashes) + window))[context_last]
        offsets = np.append(offsets[first], offsets[-1])

        merged = np.flatnonzero(last > first)
        operand = (
            hashes[last[merged]]
            if step % 2
            else (last[merged] - first[merged]).astype(np.uint64)
        )
        hashes = hashes[first]
        hashes[merged] = hash_pairs(hashes[merged], operand)
        merged = merged[high[merged] - low[merged] < window]
        yield _Symbols(
            hashes[merged],
            offsets[merged + 1] - offsets[merged],
            low[merged],
            high[merged],
        )
