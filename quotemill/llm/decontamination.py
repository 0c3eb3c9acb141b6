"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item may differ from a passage by up to `k` word insertions, deletions or substitutions. If the
item is split into `k + 1` segments, at least one must appear in the passage unchanged. Tasks look
up all document n-grams in a segment index, then compute the edit distance around each hit with the
bit-parallel algorithm of Myers (1999). There are no false negatives within the edit threshold.

Case and punctuation are ignored. In scripts without spaces, each character is a word. Documents
are never shuffled: items are sent to the tasks in size-limited blocks, with one pass per block.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    find_key_matches,
    parent_indices,
    apply_text_udf,
    expand_ranges,
    to_struct_lists,
)
from quotemill.llm.corpus import text_or_empty
from quotemill.llm.words import NO_PUNCTUATION, Words, hash_ngrams
from quotemill.operators.tasks import register_pickle_by_value
from quotemill.sources.scratch import materialize

register_pickle_by_value(__name__)

# Match a non-ASCII separator, or capture a character that is tokenized as a standalone word.
_WORD_BREAK_PATTERN = (
    r"[^\x00-\x7F\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
)
_HIT_BATCH_SIZE = 1_024
_MATCHES_SCHEMA = "matches array<struct<item_id: long, item_words: long, distance: long, last_word: long>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and their matching thresholds.

    An item of `n` words allows `n * error_percent // 100` edits. Items with null text or fewer
    than `min_words` words are too generic to indicate contamination and never match. Duplicate rows
    count once; items that share only an id or only a text are reported separately. Each block holds
    at most `block_bytes` of text, excluding its longest item.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    error_percent: int = 20
    min_words: int = 5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words at least 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair. Clean documents are omitted.

    The columns are `doc_id`, `item_id`, `item_words`, the minimum word-level edit `distance`, and
    the `last_word` index of the first passage with that distance. Each row of `docs` is searched
    independently, regardless of its id. Null and empty texts never match.
    """
    texts = docs.select(F.col(id_col).cast("long"), text_col).toDF("doc_id", "text")
    match_dfs = (
        materialize(
            texts.select("doc_id", matches.alias("matches")).filter("size(matches) > 0")
        )
        for matches in _matches_by_block(benchmark, "text")
    )
    return reduce(DataFrame.union, match_dfs).select("doc_id", F.inline("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Drop the rows matched by `find_contamination`, leaving all others unchanged."""
    for block_id, matches in enumerate(_matches_by_block(benchmark, text_col)):
        docs = (materialize(docs) if block_id else docs).filter(F.size(matches) == 0)
    return docs


def find_closest_passage(
    item: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end index of the first passage that best matches `item`."""
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    # One bit per item word, marking the +1 and -1 vertical deltas in the edit distance matrix.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, -1)
    for position, word in enumerate(text):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
        best = min(best, (distance, position))
        if not distance:
            break
    return best


def _matches_by_block(benchmark: Benchmark, text_col: str) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the items that match each row's text."""
    text = F.make_valid_utf8(text_or_empty(benchmark.text_col))
    items_df = benchmark.items.select(F.col(benchmark.id_col).cast("long"), text).toDF(
        "id", "text"
    )
    items_df = materialize(items_df.distinct())
    num_blocks, item_bytes = 1, F.octet_length("text") + 8

    def get_block_id() -> Column:
        return F.pmod(F.xxhash64("id", "text"), num_blocks)

    def all_blocks_fit() -> bool:
        sizes_df = items_df.groupBy(get_block_id()).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        return sizes_df.filter(F.col("bytes") > benchmark.block_bytes).isEmpty()

    while not all_blocks_fit():
        num_blocks *= 2
    for block_id in range(num_blocks):
        block_items = items_df.filter(get_block_id() == block_id).toArrow()
        index = _PieceIndex(block_items, benchmark.error_percent, benchmark.min_words)
        yield apply_text_udf(
            index.search, _MATCHES_SCHEMA, F.make_valid_utf8(text_or_empty(text_col))
        ).matches


class _PieceIndex:
    """Index of the item segments in one benchmark block, keyed by word count and hash."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _normalize_words(items["text"].combine_chunks())
        self._ids = items["id"].combine_chunks()
        self._words = words.names()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._budgets = self._sizes * error_percent // 100

        segment_counts = np.where(self._sizes >= min_words, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), segment_counts)
        segment_idx = expand_ranges(0, segment_counts)
        start, stop = (
            self._sizes[item_idx] * edge // segment_counts[item_idx]
            for edge in (segment_idx, segment_idx + 1)
        )
        self._pieces = {}
        for width in np.unique(stop - start).tolist():
            selected = np.flatnonzero(stop - start == width)
            hashes = hash_ngrams(self._words, width)[
                self._bounds[item_idx[selected]] + start[selected]
            ]
            order = np.argsort(hashes)
            self._pieces[width] = (
                hashes[order],
                item_idx[selected][order],
                start[selected][order],
            )

    def search(self, texts: pa.Array) -> list:
        words = _normalize_words(texts)
        word_hashes, best_matches = words.names(), {}
        for doc_idx, item_idx, start, stop in self._regions(word_hashes, words.bounds):
            item_hashes = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            distance, last_word = find_closest_passage(
                item_hashes.tolist(), word_hashes[start:stop].tolist()
            )
            if distance <= self._budgets[item_idx]:
                match = (distance, start + last_word - words.bounds[doc_idx])
                best_matches[doc_idx, item_idx] = min(
                    match, best_matches.get((doc_idx, item_idx), match)
                )
        rows = np.array(
            [(*pair, *match) for pair, match in sorted(best_matches.items())], np.int64
        )
        doc_idx, item_idx, distance, last_word = rows.reshape(-1, 4).T
        fields = {
            "item_id": self._ids.take(item_idx),
            "item_words": self._sizes[item_idx],
        }
        return [
            to_struct_lists(
                doc_idx, len(texts), **fields, distance=distance, last_word=last_word
            )
        ]

    def _regions(
        self, word_hashes: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return candidate (document, item, start, stop) spans around hits, merging overlaps."""
        # Shift each item's spans into a disjoint range so one sort can merge spans for all items.
        stride = len(word_hashes) + 1
        spans = [np.empty((2, 0), np.int64)]
        for hit_pos, item_idx, item_start in self._hits(word_hashes):
            doc_idx = parent_indices(doc_offsets, hit_pos)
            max_edits = self._budgets[item_idx]
            start = np.maximum(item_start - max_edits, doc_offsets[doc_idx])
            stop = np.minimum(
                item_start + self._sizes[item_idx] + max_edits, doc_offsets[doc_idx + 1]
            )
            spans.append(_merge_spans(np.stack([start, stop]) + item_idx * stride))
        (item_idx, _), (start, stop) = np.divmod(_merge_spans(np.hstack(spans)), stride)
        return zip(parent_indices(doc_offsets, start), item_idx, start, stop)

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of segment hit positions, item indices and implied item start positions."""
        for width, (segment_hashes, item_indices, offsets) in self._pieces.items():
            ngram_hashes = hash_ngrams(word_hashes, width)
            hit_positions = np.flatnonzero(
                pc.is_in(ngram_hashes, pa.array(segment_hashes))
            )
            for batch in np.array_split(
                hit_positions, len(hit_positions) // _HIT_BATCH_SIZE + 1
            ):
                hit_idx, segment_idx = find_key_matches(
                    segment_hashes, ngram_hashes[batch]
                )
                yield batch[hit_idx], item_indices[segment_idx], batch[
                    hit_idx
                ] - offsets[segment_idx]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans. Input and output are 2 x N arrays of starts and stops."""
    start, stop = np.sort(spans)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] >= stop[:-1]
    return np.stack([start[is_new_span], stop[np.roll(is_new_span, -1)]])


def _normalize_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_BREAK_PATTERN, r" \1 "
    )
    return Words.of(normalized, NO_PUNCTUATION)
