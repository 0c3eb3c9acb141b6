"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import language_id
from quotemill.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_text,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
QUESTION = make_text(77, 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    pq.write_table(benchmark_df.toArrow(), tmp_path / "benchmark.parquet")
    return str(tmp_path)


def ids_after_each_stage(spark, docs_df, data_dir) -> list[Counter]:
    ids_by_stage, columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.columns == columns
        first_chunks_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids_by_stage.append(
            Counter(row.doc_id for row in first_chunks_df.select("doc_id").collect())
        )
    return ids_by_stage


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    texts = {
        1: make_text(1, 200),
        2: "12345 !!!",
        3: make_text(3, 200),
        4: make_text(3, 200),
        5: make_text(5, 200),
        6: make_text(5, 200) + " w1",
        7: f"{make_text(7, 200)} {QUESTION.upper()}",
    }
    rows = [(doc_id, text, "xx") for doc_id, text in texts.items()] + [
        (8, "чужой текст", None)
    ]
    ids_by_stage = ids_after_each_stage(
        spark, table(spark, rows, DOCUMENT_SCHEMA), data_dir
    )
    expected = [[1, 3, 4, 5, 6, 7], [1, 4, 5, 6, 7], [1, 4, 5, 7], [1, 4, 5], [1, 4, 5]]
    assert ids_by_stage == list(map(Counter, expected))


@pytest.mark.parametrize("factor", [1, 1_000])
def test_language_filter_keeps_texts_with_rare_ngrams_at_any_corpus_size(
    spark, data_dir, monkeypatch, factor
):
    original_gram_counts = language_id._gram_counts
    monkeypatch.setattr(
        language_id,
        "_gram_counts",
        lambda *args: original_gram_counts(*args).withColumn(
            "count", F.col("count") * factor
        ),
    )
    # The phone number, IP address and key are synthetic test data.
    lines = [
        "Released under the MIT license.",
        "Call +1 555-0142 or 192.0.2.17",
        "key=QZXJ-kvbp",
    ]
    texts = [make_text(0, 60_000), *(f"{make_text(1, 3)} {line}" for line in lines)]
    rows = [(i, text, "xx") for i, text in enumerate(texts)] + [
        (9, "чужой текст", None)
    ]
    filtered_df = corpus_pipeline.identify_language(
        spark, table(spark, rows, DOCUMENT_SCHEMA), data_dir
    )
    assert to_multiset(filtered_df, "doc_id") == Counter(
        (i,) for i in range(len(texts))
    )


def test_handles_unlabelled_edge_case_rows_and_conflicting_columns(spark, data_dir):
    docs_df = with_conflicting_columns(
        table(spark, [(*row, None) for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA)
    )
    language_stage_ids, *later_stage_ids = ids_after_each_stage(
        spark, docs_df, data_dir
    )
    assert language_stage_ids == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS[3:])
    assert later_stage_ids == [Counter([4, None, -7, 2**62, 10])] * 4


@pytest.mark.parametrize("rows", [[], [(1, "a b c", "xx"), (2, "a b c", "xx")]])
def test_pipeline_end_to_end(spark, data_dir, rows):
    pq.write_table(
        table(spark, rows, DOCUMENT_SCHEMA).toArrow(), f"{data_dir}/documents.parquet"
    )
    chunks = to_multiset(
        corpus_pipeline.run(spark, data_dir),
        "doc_id",
        "length",
        "sequence_id",
        "offset",
    )
    assert chunks == Counter([(2, 4, 0, 0)] if rows else [])
