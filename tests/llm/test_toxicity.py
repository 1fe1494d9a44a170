"""Test toxicity scoring: probability normalization, held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesmix.llm.kneser_ney import ClassModels
from salesmix.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    make_df,
    random_words,
)

# Synthetic insults.
INSULTS = [
    "grobnik",
    "snarfle",
    *(f"blighter{suffix}" for suffix in "abcdefghijklmnop"),
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for n in range(count):
        words = random_words(rng, rng.randint(60, 200))
        toxic = int(n % 8 == 0)
        for position in rng.sample(range(len(words)), toxic * (2 + len(words) // 50)):
            words[position] = rng.choice(INSULTS)
        rows.append((" ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows, rng = make_labelled_texts(1, 600), random.Random(3)
    rows += [(replace_random_words(rng, rows[0][0], 1), 1) for _ in range(300)] + [
        (None, 1),
        ("", 0),
    ]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    return fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("kept", [[0, 1, 2, 3], [0, 1]])
def test_probabilities_sum_to_one_with_and_without_bigram_pruning(kept):
    bigrams = np.array([0, 1, 3, 5])
    counts = np.array([[9.0, 0, 0, 0], [6, 2, 1, 1]])
    contexts = np.array([[9.0, 0, 0], [8, 2, 0]])
    continuations = np.array([[1.0, 0, 0], [2, 1, 1]])
    models = ClassModels.estimate(
        bigrams[kept], counts[:, kept], contexts, continuations, 0.5
    )
    probabilities = np.exp(models.log_probabilities(np.arange(9))).reshape(2, 3, 3)
    assert probabilities.sum(axis=2) == pytest.approx(np.ones((2, 3)))
    # Token 1 is unseen in the first class: multiply both discounts by its 2/8 share of pooled counts.
    assert probabilities[0, 0, 1] == pytest.approx(0.5 / 9 * 0.5 * 2 / 8)


def test_classifies_held_out_texts_despite_toxic_near_duplicates_in_training(
    spark, model
):
    rows = make_labelled_texts(2, 400)
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [(n,) for n, row in enumerate(rows) if not row[1]]
    )


def test_scores_edge_case_texts(spark, model):
    long_text = random_text(random.Random(4), 200_000)
    benign_texts = [None, "", "?!", long_text, long_text + " grobnik"]
    toxic_texts = [
        "GROBNIK! " * 50,
        "blighterz lo blighterz",
        long_text + " snarfle ka" * 10_000,
    ]
    docs = documents(spark, [(None, text) for text in benign_texts + toxic_texts])
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[:3] == [model.toxic_share] * 3
    assert all(0 <= score < 0.5 for score in scores[:5])
    assert all(0.9 < score <= 1 for score in scores[5:])


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "grobnik"), (2, "ka lo")])
    scores = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(scores.select("score"), [(0.5,), (0.5,)])
