"""Test that file-writing operators are idempotent when each write task fails once and is retried."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from quotemill.llm import token_files, warc
from quotemill.llm.tokens import resolve_tokenizer_path
from quotemill.operators.tasks import register_pickle_by_value, whole_file
from tests.llm.support import to_multiset, make_text, table, unpack_token_ids

register_pickle_by_value(__name__)

ROWS = [(doc_id, make_text(doc_id % 20, 40)) for doc_id in range(30)]


@pytest.fixture(params=["while writing", "after writing"])
def dying_writers(request, monkeypatch, tmp_path):
    """Fail the first attempt to write each file, before or after the rename to its final path."""
    failure_point = request.param
    marker_path = str(tmp_path / "died")

    def maybe_fail(current_point: str) -> None:
        if current_point == failure_point and TaskContext.get().attemptNumber() == 0:
            Path(marker_path).touch()
            raise OSError("lost on purpose")

    @contextmanager
    def failing_writer(folder: str, name: str):
        with whole_file(folder, name) as stream:
            yield stream
            maybe_fail("while writing")
        maybe_fail("after writing")

    for module in (warc, token_files):
        monkeypatch.setattr(module, "whole_file", failing_writer)
    yield
    assert Path(marker_path).exists()


def test_each_page_is_archived_exactly_once(spark, tmp_path, dying_writers):
    pages_df = table(spark, ROWS, "page_id long, html string, url string")
    output_dir = str(tmp_path / "archives")
    warc.archive_pages(pages_df, output_dir)
    records_df = warc.summarise_records(warc.read_chunks(spark, output_dir))
    expected = Counter((page_id, len(html), True) for page_id, html in ROWS)
    assert to_multiset(records_df, "page_id", "payload_bytes", "digest_ok") == expected


def test_each_document_is_encoded_exactly_once(spark, tmp_path, dying_writers):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        table(spark, ROWS), output_dir, tokenizer_path, end_id=1
    )
    stored_rows = sorted(token_files.read_token_files(spark, output_dir).collect())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for (doc_id, text), row in zip(ROWS, stored_rows, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, unpack_token_ids(row.ids)) == (
            doc_id,
            start,
            ids,
        )
        start += len(ids)
