"""Tests for the built-in corpus queries against the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.tokens import resolve_tokenizer_path
from quotemill.sqltext import get_query_sql
from tests.llm.support import to_multiset


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def texts(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> dict:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return dict(sorted(zip(*arrow_table.to_pydict().values())))


@pytest.fixture(scope="module")
def token_ids(data_dir) -> dict[int, list[int]]:
    docs = texts(data_dir)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    encodings = tokenizer.encode_batch_fast(
        list(docs.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs, encodings)}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.repeated_passages, queries.near_copy_groups]
)
def test_query_matches_reference_sql(spark, data_root, query):
    sample_dir = data_root / "sf0.001"
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(sample_dir / "documents.parquet"))
    assert to_multiset(query(spark, str(sample_dir))) == Counter(
        conn.sql(get_query_sql(query)).fetchall()
    )


def test_license_report_matches_regex_search(spark, data_dir):
    phrase_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    report = {
        row.doc_id: row for row in queries.license_report(spark, data_dir).collect()
    }
    for doc_id, text in texts(data_dir).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        padded_text = f" {' '.join(words)} "
        matches = list(re.finditer(f" ({'|'.join(phrase_labels)})(?= )", padded_text))
        starts = [padded_text.count(" ", 0, match.start()) for match in matches] or [
            None
        ]
        labels, row = (
            sorted({phrase_labels[match[1]] for match in matches}),
            report[doc_id],
        )
        assert row[1:6] == (
            len(words),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert any("gpl-3" in row.labels for row in report.values())


def test_all_pages_round_trip_through_archives(spark, data_dir):
    pages = texts(data_dir, "pages", ("page_id", "html"))
    actual = to_multiset(
        queries.archived_pages(spark, data_dir), "page_id", "payload_bytes", "digest_ok"
    )
    assert actual == Counter(
        (page_id, len(html.encode()), True) for page_id, html in pages.items()
    )


def test_packing_preserves_all_tokens_with_low_padding(spark, data_dir, token_ids):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    for chunk in chunks:
        ids = [*token_ids[chunk.doc_id], 2]
        assert chunk.doc_tokens == len(ids)
        assert chunk.ids_crc32 == checksum(ids[chunk.start :][: chunk.length])
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(len(ids) + 1 for ids in token_ids.values())
    assert total_tokens > 0.99 * 4096 * len({chunk.sequence_id for chunk in chunks})


def test_token_files_contain_every_document(spark, data_dir, token_ids):
    expected, start = [], 0
    for doc_id, ids in token_ids.items():
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 1])))
        start += len(ids) + 1
    assert to_multiset(queries.stored_tokens(spark, data_dir)) == Counter(expected)


def test_detects_all_verbatim_benchmark_leaks_with_few_extra_matches(spark, data_dir):
    items = texts(data_dir, "benchmark", ("item_id", "text"))
    docs = texts(data_dir)
    verbatim = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    detected = set(
        to_multiset(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
    )
    assert verbatim and verbatim <= detected and len(detected) <= 1.2 * len(verbatim)


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    languages = texts(data_dir, columns=("doc_id", "lang"))
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )


def test_classifies_every_url(spark, data_dir):
    urls = texts(data_dir, "pages", ("page_id", "url"))
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == list(urls)
    for row in rows:
        blocklist_match = re.search(
            r"example\.org/(es/|en/1)|\.com/de/", urls[row.page_id]
        )
        assert bool(blocklist_match) == (
            row.rule is not None and row.verdict == "block"
        )
        assert 0 < row.purity < 1
