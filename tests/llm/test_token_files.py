from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.huffman import HuffmanCode, code_lengths
from quotemill.llm.token_files import TokenFile, read_token_files, write_token_files
from quotemill.llm.tokens import resolve_tokenizer_path
from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_text,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)


@pytest.fixture
def tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    min_total_bits = min(
        np.dot(lengths, counts)
        for lengths in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert np.dot(lengths, counts) == min_total_bits


def test_codes_are_canonical():
    lengths = code_lengths(np.array([1, 8, 0, 4, 1]), 8)
    data, offsets = HuffmanCode(lengths).encode(np.array([1, 3, 0, 4]))
    assert list(lengths) == [3, 1, 0, 2, 3] and list(offsets) == [0, 1, 3, 6]
    assert f"{int.from_bytes(data[:2], 'big'):016b}" == "0 10 110 111 0000000".replace(
        " ", ""
    )


@pytest.mark.parametrize("counts", [[0, 5], [2**i for i in range(40)]])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(code_lengths(np.array(counts), 24))
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 700)
    data, offsets = code.encode(ids)
    assert (code.decode(data, offsets[::7][::-1], 7) == ids.reshape(-1, 7)[::-1]).all()


def test_raises_on_too_many_symbols_for_max_code_length():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, tokenizer):
    rows = [*EDGE_CASE_ROWS[:-1], *((100 - i, make_text(i, i)) for i in range(60))]
    output_dir = str(tmp_path / "token files")
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(table(spark, rows)),
            output_dir,
            tokenizer,
            1,
            block_tokens=50,
        )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert len(list(tmp_path.glob("*/*.tokens"))) > 1
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows
    ) == Counter(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        )
        for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    token_counts = [row.n_tokens for row in stored_rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row.start for row in stored_rows] == list(
        accumulate(token_counts[:-1], initial=0)
    )


def test_token_file_supports_random_access_and_detects_truncation(
    spark, tmp_path, tokenizer
):
    text = make_text(1, 60_000)
    output_dir = tmp_path / "tokens"
    write_token_files(table(spark, [(1, text)]), str(output_dir), tokenizer, 1)
    ids = [
        *Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids,
        1,
    ]
    (data,) = (path.read_bytes() for path in output_dir.glob("*.tokens"))
    assert len(data) < len(ids)
    token_file = TokenFile(pa.BufferReader(data))
    for start, stop in [
        (0, 1),
        (511, 513),
        (512, 1024),
        (1000, 1000),
        (len(ids) - 3, len(ids)),
    ]:
        assert list(token_file.tokens(start, stop)) == ids[start:stop]
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(data[:-1]))


def test_writes_empty_table_and_rejects_existing_output_dir(spark, tmp_path, tokenizer):
    output_dir = str(tmp_path / "tokens")
    write_token_files(table(spark, []), output_dir, tokenizer, 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), output_dir, tokenizer, 1)
