import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from priceband.llm import language_id
from priceband.llm.language_id import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tè"),
    "bb": ("sch", "ün", "ka", "ber"),
    "cc": ("ñe", "lo", "que", "os"),
}
TRAINING_ROWS = [
    (i, generate_text(i, 40, SYLLABLES[lang]), lang)
    for i, lang in enumerate(list(SYLLABLES) * 10)
]


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    """Compute the PPM code length of ``text`` in bits, byte by byte, with explicit escapes and exclusions."""
    counts = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for end in range(order, len(data)):
            for length in range(order + 1):
                counts[data[end - length : end]][data[end]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for end in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (counts.get(data[end - length : end]) for length in range(order, -1, -1)),
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits += math.log2(total / (byte_counts[data[end]] or len(byte_counts)))
            if data[end] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(*row, None) for row in EDGE_CASE_DOCUMENTS] + [
        (1, None, "dd"),
        (2, "123", "dd"),
    ]
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS + TRAINING_ROWS[:4] + invalid_rows)
    )


def test_code_lengths_match_bytewise_reference(model, monkeypatch):
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 50)
    texts = [
        "k",
        "",
        "kalo ñeque schün",
        "\x00 Ωmega \N{GRINNING FACE}",
        generate_text(99, 60),
    ]
    samples = [
        [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in SYLLABLES
    ]
    expected = [
        [reference_code_length(text, sample, 3) for sample in samples] for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts)), expected, rtol=1e-12
    )


@pytest.mark.parametrize("context", [b"kal", b"\xff\xff\xff", b"zzk", b"zzz"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_ignores_existing_label(spark, model):
    rows = [
        (i, generate_text(100 + i, 6, SYLLABLES[lang]), "aa", lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows.append(
        (
            None,
            f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 90_000, SYLLABLES['bb'])}",
            None,
            "bb",
        )
    )
    rows += [(0, text, "aa", "und") for text in (None, "", "12 + 3 \N{GRINNING FACE}")]
    predictions = model.predict(documents(spark, rows)).drop("text").collect()
    assert all(row.lang_pred == row.source for row in predictions)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert collect_row_counts(model.keep_identified(documents(spark, rows))) == Counter(
        rows[:-3]
    )


def test_training_sample_is_bounded_and_independent_of_ids(spark):
    renumbered_rows = [(0, *row[1:]) for row in TRAINING_ROWS[::-1]]
    models = [
        LanguageModel.fit(documents(spark, rows), order=1, sample_bytes=1800)
        for rows in (TRAINING_ROWS, renumbered_rows)
    ]
    for lang in SYLLABLES:
        original_counts, renumbered_counts = (
            fitted_model.trees[lang].levels[0].counts for fitted_model in models
        )
        assert 600 <= original_counts.sum() < 950 and np.array_equal(
            original_counts, renumbered_counts
        )


def test_ties_break_alphabetically_and_low_scores_are_filtered(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy"), (3, "same", "xx")])
    tied_model = LanguageModel.fit(docs)
    assert collect_row_counts(tied_model.predict(docs), "lang_pred", "score") == {
        ("xx", 1 / 3): 3
    }
    assert tied_model.keep_identified(docs).isEmpty()


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    empty_model = LanguageModel.fit(docs)
    assert collect_row_counts(empty_model.predict(docs), "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_DOCUMENTS)
    }
    assert collect_row_counts(
        empty_model.keep_identified(docs), "doc_id", "text"
    ) == Counter(EDGE_CASE_DOCUMENTS[3:])
