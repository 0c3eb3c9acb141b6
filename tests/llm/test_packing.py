import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import packing, tokens
from quotemill.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_text,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_key long, start long, length long"


def pack_sequentially(lengths, capacity: int) -> list[list[int]]:
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and sum(shortest := min(packs, key=sum)) + length <= capacity:
            shortest.append(length)
        else:
            packs.append([length])
    return packs


def collect_sequence_lengths(rows) -> list[list[int]]:
    """Return chunk lengths per sequence, asserting that sequence IDs and offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_packing_matches_sequential_packing(lengths):
    patterns = packing.shortest_pack_first(Counter(lengths), 16)
    packs = [
        [length for length, count in pattern.parts for _ in range(count)]
        for pattern in sorted(patterns, key=lambda pattern: pattern.first)
        for _ in range(pattern.packs)
    ]
    assert packs == pack_sequentially(lengths, 16)


def test_packing_plan_does_not_grow_with_corpus_size():
    patterns = packing.shortest_pack_first({100: 10**12 + 1, 7: 10**12}, 4096)
    assert len(patterns) <= 4
    assert (
        sum(pattern.used * pattern.packs for pattern in patterns) == 107 * 10**12 + 100
    )


def test_pack_matches_sequential_packing_and_rejects_oversized_chunks(spark):
    rng = random.Random(0)
    lengths = [rng.randrange(1, 65) for _ in range(800)] + [5] * 700
    chunks_df = table(
        spark, [(key, 0, length) for key, length in enumerate(lengths)], PIECE_SCHEMA
    )
    assert collect_sequence_lengths(
        packing.pack(chunks_df, 64).collect()
    ) == pack_sequentially(lengths, 64)
    with pytest.raises(ValueError):
        packing.pack(chunks_df, 63)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = [
        *"aBJ'stΣİ1.!×ßÉé\u030c\u0301\u00a0\u2028\x1c\x00日  \t\n\v\f\r",
        "<|endoftext|>",
    ]
    encoder = Encoder.load(spark, resolve_tokenizer_path(name), 7)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert list(ids[start:stop]) == [
                *reference_tokenizer.encode(text, add_special_tokens=False).ids,
                7,
            ]


def test_encoder_respects_added_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_tokens(["zorvexium"])
    tokenizer.save(str(tmp_path / "extended.json"))
    ids, _ = Encoder.load(spark, str(tmp_path / "extended.json"), 7).encode(
        pa.array(["zorvexium"])
    )
    assert list(ids) == [tokenizer.token_to_id("zorvexium"), 7]


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    path, rows = resolve_tokenizer_path("word_bpe_49k.json"), [
        *EDGE_CASE_ROWS[:-1],
        (20, "a " * 511),
    ]
    rows += [(30 + i, make_text(i, 7 * i)) for i in range(20)]
    docs_df = with_conflicting_columns(table(spark, rows))
    packed_df = packing.pack(packing.chunk_documents(docs_df, path, 2, 512), 512)
    chunks = sorted(packed_df.drop("ids").collect(), key=lambda chunk: chunk.start)
    sequences = {
        row[0]: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(packed_df, 512, 9).collect()
    }
    for sequence_id, lengths in enumerate(collect_sequence_lengths(chunks)):
        assert sequences[sequence_id][sum(lengths) :] == [9] * (512 - sum(lengths))

    documents = defaultdict(list)
    for chunk in chunks:
        ids = documents[chunk.doc_key, chunk.doc_id, chunk.doc_tokens]
        assert chunk.start == len(ids)
        ids += sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
    assert all(len(ids) == count for (_, _, count), ids in documents.items())
    reference_tokenizer = Tokenizer.from_file(path)
    assert Counter(
        (doc_id, *ids) for (_, doc_id, _), ids in documents.items()
    ) == Counter(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        )
        for doc_id, text in rows
    )


def test_empty_table(spark):
    chunks_df = packing.chunk_documents(
        table(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 2, 8
    )
    assert packing.assemble_sequences(packing.pack(chunks_df, 8), 8).collect() == []
