"""Tests for language identification: held-out accuracy, low-confidence rejection and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesmix.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_text, make_df

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ten ur an",
    "bb": "sch ein ur öb an lo",
    "cc": "qué ña lo mi ez an",
}
SCHEMA = "doc_id bigint, text string, lang string"
SETTINGS = LanguageSettings(examples_per_language=150)


def texts(seed: int, languages: list[str], max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            n,
            random_text(
                rng, rng.randint(max(1, max_words // 4), max_words), SYLLABLES[lang]
            ),
            lang,
        )
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (None, "ka lo", "aa"),
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "ein", None),
    ] * 2
    return make_df(
        spark, texts(1, ["aa"] * 600 + ["bb", "cc"] * 100, 80) + edge_cases, SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, SETTINGS)


def test_held_out_accuracy_and_low_confidence_rejection(spark, model):
    def evaluate(max_words: int):
        rows = texts(2, list(SYLLABLES) * 200, max_words)
        predictions = identify_languages(make_df(spark, rows, SCHEMA), model).toPandas()
        return predictions.assign(
            right=predictions.lang_pred == [rows[n][2] for n in predictions.doc_id]
        )

    assert model.languages == ("aa", "bb", "cc")
    full_texts = evaluate(80)
    single_words = evaluate(1)
    assert full_texts.right.mean() > 0.99 and full_texts.rejected.mean() < 0.01
    assert single_words.score.mean() == pytest.approx(
        single_words.right.mean(), abs=0.1
    )
    assert single_words.right[~single_words.rejected].mean() > single_words.right.mean()


def test_handles_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 34!"),
        (4, "SCHÖB EIN " * 200_000),
        (5, "質問と答え"),
    ]
    rows += [(6, "quéña" * 100_000), (None, "ka ten katen"), (None, "ka ten katen")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0, True)] * 3
    assert [
        (row.lang_pred, row.rejected) for row in (predictions[3], *predictions[5:])
    ] == [(lang, False) for lang in ("bb", "cc", "aa", "aa")]
    assert predictions[4].lang_pred in model.languages and predictions[4].rejected


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_language_model(training.repartition(5), SETTINGS)
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.min_score == model.min_score
    )


@pytest.mark.parametrize(("label", "answer"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_zero_or_one_training_language(spark, label, answer):
    docs = make_df(spark, [(1, "ka lo", label)], SCHEMA)
    predictions = identify_languages(docs, fit_language_model(docs))
    assert_same_rows(predictions.select("lang_pred", "score"), [answer])
