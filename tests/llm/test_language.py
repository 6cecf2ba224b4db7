"""Tests for language identification using synthetic languages, each with its own syllables."""

import random

import numpy as np
import pytest

from tenorbook.llm.language import identify_languages, train_language_filters
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
)

NUM_LANGUAGES = 11


def random_language_text(language: int, seed: int, num_words: int) -> str:
    syllable_rng = random.Random(language)
    text_rng = random.Random(seed)
    letters = "абвгдежзик" if language == 0 else "abcdefghijklmnopéñ"
    syllables = ["".join(syllable_rng.choices(letters, k=2)) for _ in range(12)]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_language_text(n % NUM_LANGUAGES, n, 200), f"l{n % NUM_LANGUAGES}")
        for n in range(10 * NUM_LANGUAGES + 1)
    ]
    edge_cases = [
        (None, "l1"),
        ("", "l2"),
        (random_language_text(3, 0, 500), None),
        (random_language_text(4, 0, 20), "l5"),
        ("12 34", "digits"),
    ]
    return spark.createDataFrame(
        rows + edge_cases, "text string, lang string"
    ).selectExpr("*", "1 AS gram", "2 AS n")


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    texts = [
        (n, random_language_text(n % NUM_LANGUAGES, -n, 6).upper())
        for n in range(1, 200)
    ]
    predictions = identify_languages(make_documents_df(spark, texts), filters).collect()
    assert all(
        row.lang_pred == f"l{row.doc_id % NUM_LANGUAGES}" and 0.5 < row.score <= 1
        for row in predictions
    )


def test_prediction_uses_full_text(spark, filters):
    text = f"{random_language_text(1, 0, 20_000)} {random_language_text(9, 0, 30_000)}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), filters)
        .first()
        .lang_pred
        == "l9"
    )


def test_scores_are_corrected_for_filter_false_positives(labelled):
    undersized_filters = train_language_filters(labelled, slot_bits=11)
    unseen_hashes = np.random.default_rng(0).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    assert undersized_filters.false_positive_rates.min() > 0.1
    assert (
        undersized_filters.shares(
            unseen_hashes, np.zeros(len(unseen_hashes), int), 1
        ).max()
        < 0.03
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [
        *edge_case_rows(random_language_text(2, 0, 30)),
        (1, "12 ½ 😀 ..."),
        (2, "日"),
        (3, "-"),
        (4, "z"),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), filters)
    predictions = predictions_df.collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
    assert (
        {row.lang_pred for row in predictions if row.doc_id in (2, 4)}
        == {filters.languages[0]}
        == {"l0"}
    )
    assert_extra_columns_kept(predictions_df, "lang_pred", "score")


def test_handles_empty_input(spark, labelled, filters):
    assert identify_languages(make_documents_df(spark, []), filters).collect() == []
    untrained_predictions = identify_languages(
        make_documents_df(spark, [(1, "words")]),
        train_language_filters(labelled.limit(0)),
    )
    assert untrained_predictions.select("lang_pred", "score").first() == ("und", 0)
