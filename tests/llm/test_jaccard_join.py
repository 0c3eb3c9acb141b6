import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from quotemill.llm import jaccard_join
from quotemill.llm.jaccard_join import (
    SimilarityConfig,
    adaptive_prefixes,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_text,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "kept")


def make_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, config: SimilarityConfig = SimilarityConfig()) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, components = [
        make_shingles(text, config.shingle_words) for _, text in rows
    ], list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and components[i] != components[j]
            and 100 * len(a & b) >= config.percent * len(a | b)
        ):
            low, high = sorted([components[i], components[j]])
            components = [low if root == high else root for root in components]
    return Counter(
        (
            rows[i][0],
            len(shingle_sets[i]),
            rows[root][0],
            components.count(root),
            i == root,
        )
        for i, root in enumerate(components)
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int
) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = make_text(1, 104).split()
    rows = [
        (i, " ".join(words[: size + 4])) for i, size in enumerate([100, 80, 64, 51])
    ]
    rows += [
        (5, "Two Words"),
        (6, "two\nwords"),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
    ]
    groups = dict(
        group_near_duplicates(table(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}


@pytest.mark.parametrize(
    "rule, words, vocabulary",
    [
        (SimilarityConfig(), 150, 5_000),
        (SimilarityConfig(1, 65), 14, 40),
        (SimilarityConfig(2, 75), 60, 12),
    ],
)
def test_grouping_matches_brute_force_on_randomly_edited_texts(
    spark, rule, words, vocabulary
):
    rng = random.Random(words)
    texts = [make_text(seed, words + seed, vocabulary) for seed in range(15)]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randrange(12), vocabulary)
        )
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    expected = brute_force_dedup(rows, rule)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 350
    assert (
        to_multiset(group_near_duplicates(table(spark, rows), rule), *COLUMNS)
        == expected
    )


def test_finds_all_similar_pairs(spark):
    rows = [(i, make_text(i % 280, 12, 24)) for i in range(300)]
    shingle_sets = [make_shingles(text, 1) for _, text in rows]
    expected = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= 60 * len(a | b)
    }
    pairs_df, members_df = find_similar_pairs(
        table(spark, rows), SimilarityConfig(1, 60)
    )
    edges = {frozenset(pair) for pair in pairs_df.collect()}
    memberships = sorted(members_df.collect())
    actual = {
        (i, j)
        for (i, a), (j, b) in combinations(memberships, 2)
        if a == b or {a, b} in edges
    }
    assert len(expected) > 100 and actual == expected


def test_counts_links_for_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS[:-2], (20, make_text(20, 90))]
    for doc_id in range(21, 120):
        rows.append(
            (
                doc_id,
                apply_random_edits(
                    rng, rng.choice(rows[3:])[1], rng.randrange(4), 5_000
                ),
            )
        )
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            (
                sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets) - 1
                if a
                else 0
            ),
        )
        for (doc_id, _), a in zip(rows, shingle_sets)
    )
    assert len({num_links for _, num_links in expected}) > 5
    assert (
        to_multiset(
            count_links(with_conflicting_columns(table(spark, rows))),
            "doc_id",
            "n_links",
        )
        == expected
    )


@pytest.mark.parametrize("edits, share", [(range(6), 1 / 250), ([2], 1 / 8)])
def test_large_cluster_needs_few_comparisons_with_or_without_original(
    spark, edits, share
):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        words = make_text(0, 150).split()
        for pos in rng.sample(range(5, 145, 5), rng.choice(edits)):
            words[pos] = f"own{doc_id}"
        rows.append((doc_id, " ".join(words)))
    original_pairs_where = jaccard_join._pairs_where
    pair_counts = []

    def pairs_where_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_pairs_where(pairs, *args)

    with mock.patch.object(jaccard_join, "_pairs_where", pairs_where_spy):
        assert to_multiset(
            group_near_duplicates(table(spark, rows)), *COLUMNS
        ) == brute_force_dedup(rows)
    num_candidates = sum(pair_counts[::2])
    assert num_candidates < share * math.comb(len(rows), 2)


def test_prefix_is_extended_unless_next_token_is_much_more_frequent(spark):
    uniform_rows = [(key, 50, list(range(50))) for key in (1, 2)]
    skewed_rows = [(key, 50, [*range(100, 111), *range(200, 239)]) for key in (3, 4)]
    frequent_token_rows = [(key, 39, list(range(200, 239))) for key in range(10, 200)]
    token_sets_df = table(
        spark,
        uniform_rows + skewed_rows + frequent_token_rows,
        "key long, size long, tokens array<long>",
    )
    entries = to_multiset(
        adaptive_prefixes(token_sets_df, SimilarityConfig()).filter("key IN (1, 3)"),
        "key",
        "matches",
    )
    assert entries == {(1, 6): 11 + 5, (3, 1): 11}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = group_near_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force_dedup(EDGE_CASE_ROWS)


def test_drop_near_duplicates_keeps_smallest_id_and_all_columns(spark):
    text = make_text(1, 100)
    docs_df = with_conflicting_columns(
        table(spark, [(3, text), (2, text + " more"), (5, None), (6, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        [(2, "mine"), (5, "mine"), (6, "mine")]
    )


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
