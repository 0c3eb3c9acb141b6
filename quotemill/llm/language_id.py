"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned the language whose tree compresses it
best, using PPM with escape method C and exclusions (Moffat, "Implementing the PPM Data Compression
Scheme", 1990). Counts are frozen after training. Texts are lowercased and never truncated.

An n-gram (a context plus the next byte) is packed into one integer: a leading 1, then its bytes.

Rare n-grams are not pruned. Trees small enough for one task are serialized with the tasks. Larger
ones stay in a table and are cogrouped by block with the input n-grams. Both paths produce the same
code lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.llm.batches import flatten, map_slices, parent_indices, apply_text_udf
from quotemill.llm.corpus import (
    hint_shuffle_hash,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from quotemill.operators.skew import salted_join
from quotemill.operators.tasks import as_lists, register_pickle_by_value
from quotemill.sources import scratch

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_MAX_ORDER = 6
_BYTES_AT_ONCE = 4 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """Frozen n-gram counts for one language. Every suffix of an n-gram must also be present."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, node = np.unique(self._grams >> 8, return_inverse=True)
        self._escapes = np.bincount(node)
        self._weights = np.bincount(node, self._counts) + self._escapes
        # Counts to exclude from the next shorter context after an escape from each context.
        parent_counts = np.zeros(len(ngrams))
        for size in range(1, order + 1):
            is_child = self._grams >> 8 * (size + 1) == 1
            parent, _ = _search_sorted(
                self._grams, _ngram_suffixes(self._grams[is_child], size)
            )
            parent_counts[is_child] = self._counts[parent]
        self._ruled_out = np.bincount(node, parent_counts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits, excluded = np.zeros((2, len(ngrams)))
        uncoded = np.ones(len(ngrams), bool)
        for size in range(self._order + 1, 0, -1):
            idx = np.flatnonzero(uncoded & (ngrams >= 256**size))
            suffixes = _ngram_suffixes(ngrams[idx], size)
            node, has_context = _search_sorted(self._contexts, suffixes >> 8)
            idx, node = idx[has_context], node[has_context]
            leaf, has_ngram = _search_sorted(self._grams, suffixes[has_context])
            weight = np.where(has_ngram, self._counts[leaf], self._escapes[node])
            bits[idx] += np.log2((self._weights[node] - excluded[idx]) / weight)
            excluded[idx], uncoded[idx] = self._ruled_out[node], ~has_ngram
        return bits + uncoded * np.log2(256 - self._escapes[0])


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, text) matrix of code lengths in bits, and each text's byte length."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in _grams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            non_empty = np.diff(offsets) > 0
            # Sorting the distinct n-grams makes the lookups much faster.
            distinct, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            codes = encoded.indices.to_numpy().astype(np.intp)
            for row, tree in zip(lengths, self.trees.values()):
                bits = tree.bits(distinct)[inverse][codes]
                row[non_empty] += np.add.reduceat(bits, offsets[:-1][non_empty])
        return lengths, pc.binary_length(texts).to_numpy()

    @property
    def languages(self) -> list[str]:
        """The languages that the model was trained on."""
        return list(self.trees)

    def with_prediction(self, docs: DataFrame, text: Column, name: str) -> DataFrame:
        """Add each text's prediction as a struct, without a shuffle."""
        languages = np.array([*self.trees, UNDETERMINED], object)

        def predict(texts: pa.Array) -> list:
            if not self.trees:
                return [
                    [UNDETERMINED] * len(texts),
                    np.zeros(len(texts)),
                    pa.nulls(len(texts)),
                ]
            lengths, num_bytes = self.code_lengths(texts)
            no_letters = _has_no_letters(texts)
            min_bits = lengths.min(axis=0)
            return [
                languages[np.where(no_letters, -1, lengths.argmin(axis=0))],
                np.where(no_letters, 0, 1 / np.exp2(min_bits - lengths).sum(axis=0)),
                pa.array(min_bits / np.maximum(num_bytes, 1), mask=no_letters),
            ]

        return docs.withColumn(name, apply_text_udf(predict, _PREDICTION_SCHEMA, text))


@dataclass(frozen=True)
class StoredLanguageModel:
    """Model too large for one task, stored as a table with a `count` per `lang` and `gram`."""

    order: int
    languages: list[str]
    counts: DataFrame
    blocks: int

    def with_prediction(self, docs: DataFrame, text: Column, name: str) -> DataFrame:
        """Add each text's prediction as a struct, materializing the rows with a surrogate key."""
        key = unique_column_name(docs, "key")
        keyed = scratch.materialize(
            docs.withColumn(key, F.monotonically_increasing_id())
        )
        predictions = self._predictions(
            keyed.select(key, text).toDF("key", "text")
        ).toDF(key, name)
        fallback = _prediction_struct(F.lit(UNDETERMINED), F.lit(0), F.lit(None))
        joined = keyed.join(hint_shuffle_hash(predictions), key, "left").drop(key)
        return joined.withColumn(name, F.coalesce(name, fallback))

    @scratch.materialized
    def _predictions(self, texts: DataFrame) -> DataFrame:
        """Return the key and prediction for each text that contains a letter."""
        ngrams = scratch.materialize(_count_ngrams(texts, self.order))
        coded = salted_join(
            ngrams, self._bits(ngrams.select("gram").distinct()), ["gram"], ["key"]
        )
        bit_sums = (
            F.sum(F.col("count") * F.col("bits")[i]) for i in range(len(self.languages))
        )
        totals = coded.groupBy("key").agg(
            F.array(*bit_sums).alias("lengths"), F.sum("count").alias("bytes")
        )
        min_bits = F.col("shortest")
        best_pos = F.array_position("lengths", min_bits).cast("int")
        normalizer = F.aggregate(
            "lengths", F.lit(0.0), lambda acc, x: acc + 2 ** (min_bits - x)
        )
        fields = (
            F.element_at(F.lit(self.languages), best_pos),
            1 / normalizer,
            min_bits / F.col("bytes"),
        )
        return totals.withColumn("shortest", F.array_min("lengths")).select(
            "key", _prediction_struct(*fields).alias("prediction")
        )

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's code length in each language.

        N-grams are partitioned into blocks by the last two context bytes, which all of an n-gram's
        longer contexts share. Unigrams and bigrams are few, so they are replicated to every block.
        """
        order = self.order
        languages = self.languages
        is_short = F.col("gram") < 256**3
        short_counts = self.counts.filter(is_short).toArrow()

        def score_block(queries: pa.Table, counts: pa.Table) -> pa.Table:
            tables = (
                [counts.select(short_counts.column_names).cast(short_counts.schema)]
                if len(counts)
                else []
            )
            trees = _build_trees(
                pa.concat_tables([short_counts, *tables]), languages, order
            )
            sorted_ngrams = np.sort(queries["gram"].to_numpy())
            bits = np.column_stack(
                [tree.bits(sorted_ngrams) for tree in trees.values()]
            )
            return pa.table({"gram": sorted_ngrams, "bits": as_lists(bits)})

        block = F.pmod(F.xxhash64(F.shiftright("gram", 8) % 256**2), self.blocks)
        query_blocks, count_blocks = (
            df.withColumn("block", block).groupBy("block")
            for df in (ngrams, self.counts.filter(~is_short))
        )
        return query_blocks.cogroup(count_blocks).applyInArrow(
            score_block, "gram long, bits array<double>"
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    grams_per_task: int = 4_000_000,
    max_languages: int = 256,
) -> LanguageModel | StoredLanguageModel:
    """Train a model with contexts of up to `order` bytes on all rows with a language and a text.

    A model with more than `grams_per_task` n-grams in total stays in a scratch table, which slows
    inference but gives the same results. Duplicate rows are counted each time, and input with no
    labelled text gives a model with no languages. Raises `ValueError` if there are more than
    `max_languages` languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    texts = docs.select(F.col(lang_col).cast("string"), _to_valid_utf8(text_col))
    labelled = texts.toDF("lang", "text").filter(F.col("lang") != UNDETERMINED)
    counts = scratch.materialize(_gram_counts(labelled, order))

    tree_sizes = dict(counts.groupBy("lang").count().take(max_languages + 1))
    languages = sorted(tree_sizes)
    num_ngrams = sum(tree_sizes.values())
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} languages")
    if num_ngrams > grams_per_task:
        return StoredLanguageModel(
            order, languages, counts, math.ceil(num_ngrams / grams_per_task)
        )
    return LanguageModel(order, _build_trees(counts.toArrow(), languages, order))


def identify_languages(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, based only on each row's text.

    The score is the language's posterior probability under a uniform prior. Ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the
    prediction is `und` with score 0 and null `bits_per_byte`.
    """
    pred_col = unique_column_name(docs, "prediction")
    predicted = model.with_prediction(docs, _to_valid_utf8(text_col), pred_col)
    return with_struct_fields(predicted, F.col(pred_col)).drop(pred_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel | StoredLanguageModel,
    text_col: str = "text",
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose prediction satisfies `min_score` and `max_bits_per_byte`.

    The bits-per-byte limit rejects scripts and noise that resemble none of the training languages.
    """
    pred_col = unique_column_name(docs, "prediction")
    prediction = F.col(pred_col)
    accepted = (prediction.score >= min_score) & (
        prediction.bits_per_byte <= max_bits_per_byte
    )
    return (
        model.with_prediction(docs, _to_valid_utf8(text_col), pred_col)
        .filter(accepted)
        .drop(pred_col)
    )


def _prediction_struct(*fields: Column) -> Column:
    return F.struct(*fields).cast(StructType.fromDDL(_PREDICTION_SCHEMA))


def _to_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(text_or_empty(name))


def _has_no_letters(texts: pa.Array) -> np.ndarray:
    return ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _build_trees(
    counts: pa.Table, languages: list[str], order: int
) -> dict[str, ContextTree]:
    trees = {}
    for language in languages:
        subset = counts.filter(pc.equal(counts["lang"], language))
        trees[language] = ContextTree(
            subset["gram"].to_numpy(), subset["count"].to_numpy(), order
        )
    return trees


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the longest n-grams in each text that contains a letter.

    A long text may produce more than one row for the same n-gram.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        with_letters = batch.filter(~_has_no_letters(batch["text"]))
        parts = []
        for ngrams, offsets in _grams(with_letters["text"], order):
            keys = with_letters["key"].take(
                parent_indices(offsets, np.arange(len(ngrams)))
            )
            grouped = pa.table({"key": keys, "gram": ngrams}).group_by(
                ["key", "gram"], False
            )
            parts.append(grouped.aggregate([([], "count_all")]))
        counts = pa.concat_tables(parts)
        return [counts[name].combine_chunks() for name in ("key", "gram", "count_all")]

    return map_slices(texts, count_batch, "key long, gram long, count long")


def _gram_counts(labelled: DataFrame, order: int) -> DataFrame:
    """Count the longest n-gram at each byte per language, then roll up counts for its suffixes."""

    def count_batch(batch: pa.RecordBatch) -> list:
        parts = [
            (language.as_py(), pc.value_counts(ngrams))
            for language in pc.unique(batch["lang"])
            for ngrams, _ in _grams(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
        ]
        languages, counts = zip(*parts)
        part_idx = np.repeat(np.arange(len(parts)), list(map(len, counts)))
        return [pa.array(languages).take(part_idx), *pa.concat_arrays(counts).flatten()]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))

    longest = sum_counts(
        map_slices(labelled, count_batch, "lang string, gram long, count long")
    )
    length_markers = F.array(
        *(F.lit(256**size).cast("long") for size in range(1, order + 2))
    )
    suffixes = longest.withColumn("lead", F.explode(length_markers)).filter(
        "gram >= lead"
    )
    return sum_counts(
        suffixes.withColumn("gram", F.col("gram") % F.col("lead") + F.col("lead"))
    )


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the longest n-gram ending at each byte without crossing text boundaries.

    Each chunk is paired with the text offsets relative to that chunk.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=(1,))
    for start in range(0, len(data) + 1, _BYTES_AT_ONCE):
        ngrams = _ngram_suffixes(windows[start : start + _BYTES_AT_ONCE], order + 1)
        for size in range(1, order + 1):
            prefix_ends = (offsets[:-1] + size - 1 - start)[np.diff(offsets) >= size]
            prefix_ends = prefix_ends[(prefix_ends >= 0) & (prefix_ends < len(ngrams))]
            ngrams[prefix_ends] = _ngram_suffixes(ngrams[prefix_ends], size)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _ngram_suffixes(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & (256**size - 1) | 256**size


def _search_sorted(
    ascending: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for `values`, returning their indices and a mask of which were found."""
    idx = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return idx, ascending[idx] == values
