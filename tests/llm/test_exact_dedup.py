from collections import Counter, defaultdict

import pytest

from quotemill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("first_digit", [1, 128])
def test_detects_single_byte_difference_at_any_position(spark, first_digit):
    texts = [
        "a" * position + "b" + "a" * (200 - position)
        for position in (0, 1, 32, 33, 127, 128, 129, 200)
    ]
    texts += ["a" * size for size in (1, 33, 127, 128, 129)] + [
        "é",
        "e\u0301",
        "É",
        "é ",
        "\0",
    ]
    rows = list(enumerate(texts + texts[::2] + texts[:3]))
    marked_df = mark_exact_duplicates(table(spark, rows), first_digit=first_digit)
    assert to_multiset(marked_df, *COLUMNS) == brute_force_dedup(rows)


def test_handles_skewed_duplicate_group(spark):
    rows = [(i, "same " * 60 if i % 3 else f"own {i}") for i in range(3_000)]
    assert to_multiset(
        mark_exact_duplicates(table(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (11, LONG_TEXT[:-1] + "!")]
    assert to_multiset(
        mark_exact_duplicates(with_conflicting_columns(table(spark, rows))), *COLUMNS
    ) == brute_force_dedup(rows)


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c")])
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        [(2, "a", "mine"), (2, "b", "mine"), (None, "c", "mine")]
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(table(spark, [])).collect() == []
