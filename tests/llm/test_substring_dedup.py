import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.substring_dedup import remove_duplicate_substrings, window_anchors
from quotemill.llm.words import hash_pairs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_text,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(rows, window: int) -> Counter:
    docs = [(doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows]
    first_doc_by_window, expected = {}, Counter()
    for doc_id, words in sorted(
        docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        removed_positions = set()
        for pos in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[pos : pos + window]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


def names(word_ids) -> np.ndarray:
    return hash_pairs(np.array(word_ids, np.uint64), np.uint64(1))


word_list_strategy = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    word_list_strategy,
    word_list_strategy,
)
def test_window_anchor_is_independent_of_context(passage, prefix, suffix):
    expected_anchor = window_anchors(names(passage), len(passage))[0]
    assert (
        window_anchors(names(prefix + passage + suffix), len(passage))[len(prefix)]
        == expected_anchor
    )


def test_anchors_are_long_symbols_shared_by_many_windows():
    anchors = window_anchors(names(range(20_000)), 50)[:-49]
    assert np.median(anchors >> 56) >= 5
    assert len(np.unique(anchors)) < len(anchors) / 8


def test_removes_only_duplicates_of_at_least_fifty_words(spark):
    passage = make_text(1, 50).split()
    rows = [
        (1, " ".join(passage + ["and", "again"] + passage)),
        (2, "before\n" + "\t ".join(passage) + " after"),
        (3, " ".join(passage[:49])),
        (4, " ".join(passage).upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_substrings(table(spark, rows)).collect()
    }
    assert [result[doc_id].n_removed for doc_id in (1, 2, 3, 4)] == [0, 50, 0, 0]
    assert result[2].kept_text == "before after"


@pytest.mark.parametrize("window, vocabulary", [(1, 3_000), (12, 2), (50, 40)])
def test_spliced_and_periodic_texts_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    sources = [make_text(seed, 300, vocabulary).split() for seed in range(12)]
    sources += [["a"] * 300, ["a", "b"] * 150, ["a", "a", "b"] * 100]

    def sample_substring() -> str:
        return " ".join(rng.choice(sources)[rng.randrange(200) :][: rng.randrange(100)])

    rows = [
        (rng.randrange(150), " ".join(sample_substring() for _ in range(3)))
        for _ in range(120)
    ]
    rows += [(200 + i, f"own{i} {make_text(99, 60)}") for i in range(400)]
    assert to_multiset(
        remove_duplicate_substrings(table(spark, rows), window), *COLUMNS
    ) == brute_force_dedup(rows, window)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force_dedup(EDGE_CASE_ROWS, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert to_multiset(
        remove_duplicate_substrings(table(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 50)
