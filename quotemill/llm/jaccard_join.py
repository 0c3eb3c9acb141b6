"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

When all sets are sorted in the same order, similar sets must share a token in their prefixes.
Prefixes extended by `m - 1` tokens must share `m` tokens. With adaptive prefix filtering, `m` is
chosen per document from the estimated cost of its candidates (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", 2012). A pair is verified only if its prefix overlap reaches the smaller `m`.

1. Use long, hash-ordered prefixes to screen out documents with too few matches to form any pair.
2. Group the remaining identical sets into equivalence classes, and order tokens rarest first.
3. Compare each set with the hub (most central set) of each of its prefix tokens. This connects a
   large near-duplicate cluster with about one comparison per member.
4. Verify the remaining candidates, which are only those in different groups. If there are many,
   start with increasingly large samples, since each edge found eliminates many other candidates.

Grouping is therefore exact, but skips comparisons between sets already in the same group.
`find_similar_pairs` omits step 3 and returns every edge. Shingles are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import sizes_to_offsets, map_slices
from quotemill.llm.corpus import LARGEST_ID, Corpus, hint_shuffle_hash
from quotemill.llm.words import LOWER_CASE, Words, hash_ngrams
from quotemill.operators.components import connected_components
from quotemill.operators.skew import salted_join
from quotemill.operators.tasks import register_pickle_by_value
from quotemill.sources.scratch import materialize, materialized

register_pickle_by_value(__name__)

# Screening (step 1) requires one prefix match per this many overlapping tokens.
_OVERLAP_PER_MATCH = 6
_MAX_MATCHES = 16

# Step 4's initial comparison budget per prefix token, and the budget's multiplier per iteration.
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold (`percent`) for matching documents on distinct `shingle_words`-grams."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def least_overlap(self, size):
        """Return a set's minimum overlap with any similar set. Accepts a column or an array."""
        return _ceil_div(size * self.percent, 100)

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap that two sets of these sizes need to meet the threshold."""
        return _ceil_div((size + other_size) * self.percent, 100 + self.percent)

    def screen_matches(self, size):
        """Return the number of matches that the screening prefix (step 1) is sized for."""
        return _ceil_div(self.least_overlap(size), _OVERLAP_PER_MATCH)

    def screen_prefix(self, size):
        """Return the length of the screening prefix."""
        return size - self.least_overlap(size) + self.screen_matches(size)


def group_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id`, `component_size` and `kept` to every row.

    `component_id` is the smallest id in the connected component, and `kept` marks one row with that
    id. Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle
    width forms a single shingle; a null or blank text has no shingles and never matches. Rows with
    null or duplicate ids are treated as ordinary documents, and null ids sort last.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.annotate(_assign_components(corpus.texts, rule))


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with columns unchanged."""
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.without(_assign_components(corpus.texts, rule).filter("NOT kept"))


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`class_a`, `class_b`) and the class members.

    The members (`doc_id`, `class_id`) include every document whose shingle set is similar or
    identical to another's. Input is handled as in `group_near_duplicates`. Prefer that function for
    large near-duplicate clusters, where the number of pairs is quadratic in the cluster size.
    """
    texts = Corpus.of(docs, id_col, text_col).texts
    _, members, sets = _group_identical_sets(texts, rule)
    doc_classes = members.join(texts, "key").select(
        F.col("id").alias("doc_id"), "class_id"
    )
    return _find_all_links(sets, rule).toDF("class_a", "class_b"), doc_classes


def count_links(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_links` to every row: the number of other rows that it matches directly.

    Input is handled as in `group_near_duplicates`. Identical sets are counted without being paired,
    but all edges between distinct sets are computed, so this costs as much as `find_similar_pairs`.
    """
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.annotate(_link_counts(corpus.texts, rule))


@materialized
def _link_counts(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    isolated, members, sets = _group_identical_sets(texts, rule)
    sizes = materialize(members.groupBy("class_id").count())
    edges = _find_all_links(sets, rule)
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("class_id", "other")
    neighbors = salted_join(
        symmetric_edges, sizes.toDF("other", "count"), ["other"], ["class_id"]
    )
    by_class = sizes.unionByName(neighbors.drop("other")).groupBy("class_id")
    class_degrees = by_class.agg((F.sum("count") - 1).alias("n_links"))
    doc_degrees = salted_join(
        members, class_degrees, ["class_id"], ["key"], loads=sizes
    )
    return doc_degrees.select("key", "n_links").union(isolated.select("key", F.lit(0)))


def _find_all_links(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each similarity edge between distinct sets exactly once."""
    postings, verify_pairs = _build_prefix_index(sets, rule)
    candidates, _ = _cross_group_candidates(
        postings.withColumn("group", F.col("key")), rule
    )
    return verify_pairs(candidates)


@materialized
def _assign_components(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    isolated, members, sets = _group_identical_sets(texts, rule)
    groups = _cluster_sets(sets, rule).toDF("class_id", "group")
    assignments = (
        salted_join(members, groups, ["class_id"], ["key"], "left")
        .unionByName(isolated, allowMissingColumns=True)
        .select("key", "size", F.coalesce("group", "class_id", "key").alias("group"))
    )
    return _label_components(
        materialize(assignments.join(texts.select("key", "id"), "key"))
    )


def _group_identical_sets(
    texts: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the isolated documents, the rest with their `class_id`, and one set per class."""
    pruned = materialize(_find_isolated_sets(texts, rule))
    remaining = materialize(
        _build_shingle_sets(texts.join(hint_shuffle_hash(pruned), "key", "anti"), rule)
    )
    isolated = pruned.union(remaining.filter("size = 0").select("key", "size"))
    candidates = remaining.filter("size > 0")
    classes = materialize(
        candidates.groupBy("digest").agg(
            F.min("key").alias("class_id"), F.count("*").alias("count")
        )
    )
    members = salted_join(candidates, classes, ["digest"], ["key"], loads=classes)
    representatives = hint_shuffle_hash(classes.select(F.col("class_id").alias("key")))
    sets = materialize(candidates.join(representatives, "key", "semi").drop("digest"))
    return isolated, materialize(members.select("key", "size", "class_id")), sets


def _find_isolated_sets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the `key` and `size` of sets that share too few prefix tokens to match any other."""

    def explode_prefixes(batch: pa.RecordBatch) -> list:
        sets = list(_iter_sorted_shingles(batch["text"], rule.shingle_words))
        sizes = np.array([len(tokens) for tokens in sets])
        lengths = rule.screen_prefix(sizes)
        tokens = np.concatenate(
            [tokens[:length] for tokens, length in zip(sets, lengths)]
        )
        return [
            tokens,
            np.repeat(batch["key"].to_numpy(), lengths),
            np.repeat(sizes, lengths),
        ]

    entries = map_slices(
        texts.drop("id"), explode_prefixes, "token long, key long, size long"
    )
    token_stats = entries.groupBy("token").agg(
        F.min("key").alias("key"),
        F.min("size").alias("size"),
        F.count("*").alias("holders"),
    )
    unmatched = token_stats.filter("holders = 1").groupBy("key", "size").count()
    size = F.col("size")
    # Use the smallest possible similar set as the bound, since it requires the fewest matches.
    min_matches = rule.screen_matches(rule.least_overlap(size))
    return unmatched.filter(
        rule.screen_prefix(size) - F.col("count") < min_matches
    ).drop("count")


def _build_shingle_sets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = list(_iter_sorted_shingles(batch["text"], rule.shingle_words))
        sizes = np.array([len(tokens) for tokens in sets])
        digests = [hashlib.sha256(tokens).digest() for tokens in sets]
        tokens = pa.ListArray.from_arrays(sizes_to_offsets(sizes), np.concatenate(sets))
        return [batch["key"], sizes, digests, tokens]

    schema = "key long, size long, digest binary, tokens array<long>"
    return map_slices(texts.drop("id"), shingle_batch, schema)


def _iter_sorted_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = Words.of(texts, LOWER_CASE)
    word_hashes = words.names()
    shingles = hash_ngrams(word_hashes, width).view(np.int64)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start <= width:
            yield hash_ngrams(word_hashes[start:stop], stop - start).view(np.int64)
        else:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def _cluster_sets(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the connected components of the similarity graph over distinct sets."""
    postings, verify_pairs = _build_prefix_index(sets, rule)
    hub_filter = _passes_positional_filter(rule, F.col("hub.size"), F.col("hub.rest"))
    hub_pairs = postings.filter(hub_filter & (F.col("key") != F.col("hub.key"))).select(
        "key", "hub.key"
    )
    groups = connected_components(verify_pairs(hub_pairs))
    budget = postings.count()
    while True:
        labelled = postings.join(groups.toDF("key", "group"), "key", "left")
        labelled = labelled.withColumn("group", F.coalesce("group", "key"))
        candidates, num_comparisons = _cross_group_candidates(labelled, rule)
        if not num_comparisons:
            return groups
        budget *= _GROWTH_FACTOR
        num_buckets = _ceil_div(num_comparisons, budget)
        edges = verify_pairs(
            candidates.filter(F.pmod(F.xxhash64("other_key"), num_buckets) == 0)
        )
        if not edges.isEmpty():
            groups = connected_components(groups.union(edges))
        if num_buckets == 1:
            return groups


def _build_prefix_index(
    sets: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, Callable]:
    """Return an inverted index of prefix tokens and a function that verifies candidate pairs.

    Only tokens that could be the first common token of a similar pair are indexed.
    """
    entries = adaptive_prefixes(sets, rule)
    prefixes = materialize(
        entries.groupBy("key", "matches").agg(F.collect_list("token").alias("tokens"))
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        overlap = F.size(F.array_intersect("first.tokens", "second.tokens"))
        has_enough_matches = overlap >= F.least("first.matches", "second.matches")
        ordered = candidates.toDF("a", "b").select(
            F.greatest("a", "b"), F.least("a", "b")
        )
        prefiltered = _pairs_where(
            ordered.toDF("a", "b").distinct(), prefixes, has_enough_matches
        )
        is_similar = overlap >= rule.overlap(F.col("first.size"), F.col("second.size"))
        return _pairs_where(prefiltered, sets, is_similar)

    return (
        _with_hubs(entries.filter("level <= 1").select("token", "key", "size", "rest")),
        verify_pairs,
    )


@materialized
def adaptive_prefixes(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one row per prefix token that also occurs in another set, ranking rarest first.

    `rest` is the number of tokens from this one to the end of the set, `level` is the smallest
    match count whose prefix includes it, and `matches` is the match count chosen for the set.

    In the cost model, each added prefix token costs the number of other sets that contain it. Each
    extra required match is assumed to halve the false-positive candidates, which cost a full set
    comparison each. Sets that share too few tokens to meet the threshold produce no rows.
    """
    tokens = sets.select("key", "size", F.explode("tokens").alias("token"))
    shared_tokens = materialize(tokens.groupBy("token").count().filter("count > 1"))
    by_key = Window.partitionBy("key")
    level = F.col("level")
    num_others = F.col("count") - 1
    entries = (
        salted_join(tokens, shared_tokens, ["token"], ["key"], loads=shared_tokens)
        .withColumn(
            "rest",
            F.row_number().over(by_key.orderBy(F.desc("count"), F.desc("token"))),
        )
        .withColumn("level", rule.least_overlap(F.col("size")) - F.col("rest") + 1)
        .filter(level <= _MAX_MATCHES)
    )
    num_candidates = F.max(F.when(level == 1, num_others)).over(by_key)
    cost = F.sum(num_others).over(by_key.orderBy(level)) + F.col(
        "size"
    ) * num_candidates / 2 ** (level - 1)
    return (
        entries.withColumn("cost", F.when(level >= 1, cost))
        .withColumn("cheapest", F.min("cost").over(by_key))
        .withColumn(
            "matches",
            F.min(F.when(F.col("cost") == F.col("cheapest"), level)).over(by_key),
        )
        .filter(level <= F.col("matches"))
        .select("key", "size", "token", "rest", "level", "matches")
    )


def _passes_positional_filter(
    rule: SimilarityConfig, other_size: Column, other_remaining: Column
) -> Column:
    """Check whether two sets could meet the threshold if this were their first common token."""
    return F.least("rest", other_remaining) >= rule.overlap(F.col("size"), other_size)


@materialized
def _with_hubs(entries: DataFrame) -> DataFrame:
    """Add each shared token's `hub`: the set with the smallest fraction of rarer tokens."""
    centrality = F.struct(
        (F.col("rest") / F.col("size")).alias("share"), "key", "size", "rest"
    )
    hubs = entries.groupBy("token").agg(
        F.max(centrality).alias("hub"), F.count("*").alias("count")
    )
    hubs = materialize(hubs.filter("count > 1"))
    return salted_join(entries, hubs.drop("count"), ["token"], ["key"], loads=hubs)


def _cross_group_candidates(
    postings: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return cross-group candidate pairs and the number of comparisons needed to generate them.

    In any such pair, at least one set is outside the group of the token's hub.
    """
    token_stats = postings.groupBy("token").agg(
        F.max(F.when(F.col("key") == F.col("hub.key"), F.col("group"))).alias("main"),
        (F.min("group") < F.max("group")).alias("mixed"),
        F.count("*").alias("count"),
    )
    multi_group = materialize(token_stats.filter("mixed"))
    entries = salted_join(
        postings.drop("hub"), multi_group, ["token"], ["key"], loads=multi_group
    )
    entries = materialize(entries.drop("mixed", "count"))

    # Sets outside the hub's group probe per-size aggregates first, to prune whole buckets at once.
    others = entries.select("token", "size", "rest", "key", "group").toDF(
        "token", "other_size", "other_rest", "other_key", "other_group"
    )
    bucket_cols = ["token", "other_size"]
    buckets = others.groupBy(*bucket_cols).agg(
        F.max("other_rest").alias("best"), F.count("*").alias("sets")
    )
    probes = salted_join(entries.filter("group != main"), buckets, ["token"], ["key"])
    probes = materialize(
        probes.filter(
            _passes_positional_filter(rule, F.col("other_size"), F.col("best"))
        )
    )
    loads = probes.groupBy(*bucket_cols).agg(F.sum("sets").alias("count"))
    candidates = (
        salted_join(others, probes, bucket_cols, ["other_key"], loads=loads)
        .filter("other_group = main OR other_group < group")
        .filter(
            _passes_positional_filter(rule, F.col("other_size"), F.col("other_rest"))
        )
    )
    (num_comparisons,) = probes.select(F.zeroifnull(F.sum("sets"))).first()
    return candidates.select("key", "other_key"), num_comparisons


@materialized
def _pairs_where(pairs: DataFrame, details: DataFrame, condition: Column) -> DataFrame:
    """Filter pairs by `condition`, with their `details` rows joined as `first` and `second`."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs
    joined = hint_shuffle_hash(pairs)
    for key, other_key, alias in (("a", "b", "first"), ("b", "a", "second")):
        lookup = details.select(F.col("key").alias(key), F.struct("*").alias(alias))
        joined = salted_join(
            joined, lookup, [key], [other_key], loads=pairs.groupBy(key).count()
        )
    return joined.filter(condition).select("a", "b")


def _label_components(members: DataFrame) -> DataFrame:
    groups = materialize(
        members.groupBy("group").agg(
            F.min("id").alias("component_id"),
            F.min_by("key", F.coalesce("id", F.lit(LARGEST_ID))).alias("leader"),
            F.count("*").alias("count"),
        )
    )
    return salted_join(members, groups, ["group"], ["key"], loads=groups).select(
        "key",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("count").alias("component_size"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def _ceil_div(value, divisor: int):
    if isinstance(value, Column):
        return F.call_function("div", value + divisor - 1, F.lit(divisor))
    return -(-value // divisor)
