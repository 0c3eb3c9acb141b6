import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.decontamination import (
    Benchmark,
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_text,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_alignment(item, text) -> tuple[int, int]:
    """Return the closest substring's edit distance and end position, by dynamic programming."""
    column = list(range(len(item) + 1))
    best = (len(item), -1)
    for position, word in enumerate(text):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (word != item_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], position))
    return best


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_alignment(item, text)


def test_edit_threshold_is_inclusive_and_ignores_formatting(spark):
    items = [
        (1, "one two three four five six seven eight nine ten"),
        (2, "日本語の試験問題です"),
    ]
    docs = [
        (1, "“ONE, two; three—four (five) six\nseven eight nine ten!” and so on"),
        (2, "so one two 3 four five six extra seven eight nine ten"),
        (3, "one two 3 four five 6 seven eight 9 ten"),
        (4, "one two three four five"),
        (5, "six seven eight nine ten"),
        (6, "これは日本語の試験問題だす。"),
    ]
    matches_df = find_contamination(
        table(spark, docs).coalesce(1), Benchmark(table(spark, items, ITEM_SCHEMA))
    )
    assert to_multiset(matches_df) == Counter(
        [(1, 1, 10, 0, 9), (2, 1, 10, 2, 11), (6, 2, 10, 1, 12)]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_random_texts_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [(i, make_text(i, rng.randrange(5, 16), 4)) for i in range(25)]
    docs = [(i, make_text(100 + i, rng.randrange(120), 4)) for i in range(60)]
    expected = Counter(
        (doc_id, item_id, len(item.split()), *alignment)
        for doc_id, text in docs
        for item_id, item in items
        if (alignment := reference_alignment(item.split(), text.split()))[0]
        <= len(item.split()) // 5
    )
    benchmark = Benchmark(table(spark, items, ITEM_SCHEMA), block_bytes=block_bytes)
    assert (
        expected
        and to_multiset(find_contamination(table(spark, docs), benchmark)) == expected
    )
    clean_ids = {(doc_id,) for doc_id, _ in docs} - {row[:1] for row in expected}
    assert to_multiset(
        drop_contaminated(table(spark, docs), benchmark), "doc_id"
    ) == Counter(clean_ids)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    suffix = " ".join(LONG_TEXT.split()[-10:])
    items = [
        (1, make_text(4, 20)),
        (1, make_text(4, 20)),
        (None, suffix),
        (3, None),
        (4, ""),
        (5, "end"),
    ]
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    benchmark = Benchmark(table(spark, items, ITEM_SCHEMA))
    matches = to_multiset(find_contamination(docs_df, benchmark), "doc_id", "item_id")
    assert matches == {(4, 1): 2, (None, 1): 1, (9, None): 1, (10, None): 1}
    clean_df = drop_contaminated(docs_df, benchmark)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 5
    )


def test_handles_long_text_with_candidate_match_at_every_position(spark):
    benchmark = Benchmark(table(spark, [(1, "la " * 39 + "end")], ITEM_SCHEMA))
    matches_df = find_contamination(
        table(spark, [(1, "la " * 200_000 + "end")]), benchmark
    )
    assert to_multiset(matches_df) == {(1, 1, 40, 0, 200_000): 1}


def test_empty_tables(spark):
    rows, empty_rows = [(1, make_text(1, 20))], []
    assert (
        find_contamination(
            table(spark, empty_rows), Benchmark(table(spark, rows, ITEM_SCHEMA))
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, rows), Benchmark(table(spark, empty_rows, ITEM_SCHEMA))
        ).count()
        == 1
    )
