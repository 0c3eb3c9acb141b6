import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from quotemill.llm import warc
from tests.llm.support import LONG_TEXT, to_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "digest_ok",
)

# Synthetic third-party record whose payload looks like the start of another WARC record.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x:1>\r\ncontent-length: 14\r\n\r\n"
    b"\r\n\r\nWARC/1.0\r\n\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_expected_row(page_id, html: str, record_type: str, refers_to=None) -> tuple:
    return (
        page_id,
        len(html.encode()),
        digest(html.encode()),
        record_type,
        refers_to,
        True,
    )


def write_test_archive(spark, tmp_path, rows, **options) -> str:
    archive_dir = str(tmp_path / "web archive")
    warc.archive_pages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)),
        archive_dir,
        **options,
    )
    return archive_dir


def test_edge_case_pages_round_trip_and_revisit_records_refer_to_largest_id(
    spark, tmp_path
):
    rows = [
        (1, "http://a/", "é\r\n\r\nWARC/1.1\r\n"),
        (2, "http://a/\r\nWARC-Type: revisit\r\n\r\n", "é\r\n\r\nWARC/1.1\r\n"),
        (3, None, None),
        (4, "", ""),
        (5, "http://ü/", LONG_TEXT),
        (5, "http://ü/", LONG_TEXT),
        (None, "http://b/", LONG_TEXT),
        (None, None, "own"),
    ]
    records_df = warc.summarise_records(
        warc.read_chunks(spark, write_test_archive(spark, tmp_path, rows))
    )
    assert to_multiset(records_df, *COLUMNS) == Counter(
        [
            make_expected_row(1, rows[0][2], "revisit", 2),
            make_expected_row(2, rows[0][2], "response"),
            make_expected_row(3, "", "revisit", 4),
            make_expected_row(4, "", "response"),
            make_expected_row(5, LONG_TEXT, "response"),
            make_expected_row(5, LONG_TEXT, "revisit", 5),
            make_expected_row(None, LONG_TEXT, "revisit", 5),
            make_expected_row(None, "own", "response"),
        ]
    )


def test_files_follow_warc_spec_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (i, f"http://a/{i}", html) for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_test_archive(spark, tmp_path, rows, min_revisit_bytes=3)
    remaining = b"".join(
        gzip.decompress(p.read_bytes()) for p in tmp_path.glob("*/*.gz")
    )
    records = {}
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[size : size + 4] == b"\r\n\r\n"
        )
        records[fields["WARC-Page-ID"]] = fields | {
            "body": remaining[:size].partition(b"\r\n\r\n")[2]
        }
        remaining = remaining[size + 4 :]
    assert [records[page_id]["body"] for page_id in "0123"] == [
        b"ab",
        b"ab",
        b"",
        b"abc",
    ]
    assert records["2"]["WARC-Refers-To"] == records["3"]["WARC-Record-ID"]
    assert records["2"]["WARC-Payload-Digest"] == f"sha1:{digest(b'abc')}"


def test_chunks_have_cumulative_digests_and_can_be_written_in_any_order(
    spark, tmp_path
):
    archive_dir = write_test_archive(
        spark, tmp_path, [(1, "http://a/", "0123456789")], chunk_bytes=3
    )
    chunks_df = warc.read_chunks(spark, archive_dir, chunk_bytes=4)
    assert to_multiset(
        chunks_df, "chunk_no", "is_last", "data", "payload_bytes", "payload_digest"
    ) == {
        (0, False, b"0123", 4, digest(b"0123")): 1,
        (1, False, b"4567", 8, digest(b"01234567")): 1,
        (2, True, b"89", 10, digest(b"0123456789")): 1,
    }
    warc.write_chunks(
        chunks_df.orderBy(chunks_df.chunk_no.desc()), str(tmp_path / "copy")
    )
    assert to_multiset(
        warc.read_chunks(spark, str(tmp_path / "copy"), chunk_bytes=4)
    ) == to_multiset(chunks_df)
    with pytest.raises(PythonException, match="incomplete"):
        warc.write_chunks(chunks_df.filter("NOT is_last"), str(tmp_path / "broken"))


def test_handles_chunk_boundaries_and_multi_chunk_payloads(spark, tmp_path):
    texts = [LONG_TEXT[:size] for size in (1, 255, 256, 257, 512)] + [LONG_TEXT * 2]
    rows = [(i, "http://a/", html) for i, html in enumerate(texts)]
    chunks_df = warc.read_chunks(
        spark, write_test_archive(spark, tmp_path, rows, chunk_bytes=256)
    )
    expected = Counter(
        make_expected_row(i, html, "response") for i, html in enumerate(texts)
    )
    assert to_multiset(warc.summarise_records(chunks_df), *COLUMNS) == expected


def test_reads_uncompressed_external_warcs_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_WARC * 2)
    chunks_df = warc.read_chunks(spark, str(tmp_path)).withColumn(
        "kind", warc.header("WARC-Type")
    )
    assert to_multiset(chunks_df, "kind", "data") == {
        ("resource", b"\r\n\r\nWARC/1.0\r\n"): 2
    }
    (tmp_path / "b.warc").write_bytes(EXTERNAL_WARC[:-8])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    chunks_df = warc.read_chunks(spark, write_test_archive(spark, tmp_path, []))
    assert warc.summarise_records(chunks_df).collect() == []
