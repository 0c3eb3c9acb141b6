import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from quotemill.llm import language_id
from quotemill.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SAMPLES = [
    ("The weather is nice and the children are playing in the garden", "en"),
    ("There is nothing that they would rather do than this", "en"),
    ("Das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("Es gibt nichts, was sie lieber täten als dieses", "de"),
    (None, "fr"),
    ("no label", None),
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length of `text` in bits, using byte-level PPM (method C) with exclusions."""
    context_counts = defaultdict(Counter)
    for sample in (sample.lower().encode() for sample in training_texts):
        for pos, byte in enumerate(sample):
            for context_len in range(min(pos, order) + 1):
                context_counts[sample[pos - context_len : pos]][byte] += 1
    data, bits = text.lower().encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_len in range(min(pos, order), -1, -1):
            if not (counts := context_counts[data[pos - context_len : pos]]):
                continue
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(table(spark, SAMPLES, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 13)
    trained_model = train_language_model(
        table(spark, SAMPLES, LABELLED_SCHEMA), order=order
    )
    texts = [
        "the garden",
        "",
        "t",
        "Die Kinder täten nichts",
        "zzz 日本",
        SAMPLES[0][0],
    ]
    lengths, _ = trained_model.code_lengths(pa.array(texts))
    assert list(trained_model.trees) == ["de", "en"]
    for row, language in zip(lengths, trained_model.trees):
        training_texts = [text for text, lang in SAMPLES if lang == language]
        assert list(row) == pytest.approx(
            [reference_ppm_bits(training_texts, text, order) for text in texts]
        )


def test_singleton_ngrams_in_large_corpus_contribute_to_code_length(spark):
    training_texts = [make_text(2, 40_000), "a quixotic zebra"]
    trained_model = train_language_model(
        table(spark, [(text, "x") for text in training_texts], LABELLED_SCHEMA)
    )
    text = "w12 quixotic zebras"
    prediction = identify_languages(table(spark, [(1, text)]), trained_model).first()
    assert prediction.bits_per_byte == pytest.approx(
        reference_ppm_bits(training_texts, text, 4) / len(text)
    )


def test_next_byte_probabilities_sum_to_nearly_one(spark):
    trained_model = train_language_model(
        table(spark, [(make_text(1, 500), "x")], LABELLED_SCHEMA)
    )
    (lengths,), _ = trained_model.code_lengths(
        pa.array(["1 w2", *(f"1 w2{c}" for c in " w0123456789")])
    )
    assert 0.9 < (2 ** (lengths[0] - lengths[1:])).sum() <= 1


@pytest.mark.parametrize("order", [0, 4])
def test_partitioned_model_matches_in_memory_model(spark, order):
    samples_df = table(spark, SAMPLES, LABELLED_SCHEMA)
    in_memory_model = train_language_model(samples_df, order=order)
    partitioned_model = train_language_model(samples_df, order=order, grams_per_task=20)
    assert partitioned_model.blocks > 1
    texts = [
        "they are in the garden " * 3,
        "die Kinder täten",
        "t",
        "123 ?!",
        None,
        "Привет, мир",
    ]
    docs_df = with_conflicting_columns(table(spark, enumerate(texts * 2)))
    expected_df, actual_df = (
        identify_languages(docs_df, lm) for lm in (in_memory_model, partitioned_model)
    )
    assert actual_df.dtypes == expected_df.dtypes
    for row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert row.asDict() == pytest.approx(expected_row.asDict())
    assert to_multiset(
        filter_by_language_confidence(docs_df, partitioned_model)
    ) == to_multiset(filter_by_language_confidence(docs_df, in_memory_model))
    assert (
        identify_languages(table(spark, [(1, "")]), partitioned_model).first().lang_pred
        == "und"
    )


def test_predicts_languages_and_filters_unrecognised_texts(spark, model):
    texts = [
        "they are in the garden",
        "die Kinder sind im Garten",
        "123 ?!",
        None,
        "Привет, мир",
    ]
    docs_df = with_conflicting_columns(table(spark, enumerate(texts)))
    predictions = sorted(
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:4]] == ["en", "de", "und", "und"]
    assert [round(row.score, 2) for row in predictions[:4]] == [1, 1, 0, 0]
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "score") == Counter(
        [(0, "mine"), (1, "mine")]
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    predictions_df = identify_languages(table(spark, [(1, "same")]), tied_model)
    assert to_multiset(predictions_df, "lang_pred", "score") == {("a", 0.5): 1}


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = (
        identify_languages(table(spark, EDGE_CASE_ROWS), model).drop("text").collect()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        1,
        2,
        3,
    ]


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    assert identify_languages(table(spark, [(1, "")]), model).first().lang_pred == "und"
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "text")]), empty_model).first().lang_pred
        == "und"
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(table(spark, SAMPLES, LABELLED_SCHEMA), max_languages=1)
