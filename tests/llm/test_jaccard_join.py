"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from salesmix.llm.jaccard_join import (
    ChosenPathSettings,
    drop_near_duplicates,
    jaccard_join,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, random_text


def brute_force_jaccard_join(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    shingles = []
    for _, text in rows:
        words = (text or "").encode().split()
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    cluster_ids, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            if min_id != max_id:
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return [
        (doc_id, cluster_id, degree)
        for (doc_id, _), cluster_id, degree in zip(rows, cluster_ids, degrees)
    ]


def test_dense_clusters_chains_and_shared_passages_with_small_buckets(spark):
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 40)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(200)
    ] + chain
    texts += [f"{passage} {random_text(rng, rng.randint(40, 90))}" for _ in range(200)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-30:]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    settings = ChosenPathSettings(bucket_size=40, cell_size=16)
    assert_same_rows(
        jaccard_join(documents(spark, rows), settings), brute_force_jaccard_join(rows)
    )


def test_edge_cases_and_threshold_boundary(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(104)]
    long_text = random_text(rng, 150_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "just two"),
        (-8, "just\ttwo "),
        (9, "Just two"),
        (10, long_text),
        (11, replace_random_words(rng, long_text, 500)),
        (12, long_text[:300_000] + random_text(rng, 100_000)),
        (13, "the same row"),
        (13, "the same row"),
    ]
    expected = brute_force_jaccard_join(rows)
    assert expected[:3] == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    docs = documents(spark, [*rows, (None, "just two")])
    assert_same_rows(jaccard_join(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in expected},
    )


def test_uses_minimum_runs_to_reach_target_recall():
    for settings in (
        ChosenPathSettings(),
        ChosenPathSettings(threshold=0.5, recall=0.9),
    ):
        runs = settings.runs
        assert (
            settings.recall_after(runs - 1)
            < settings.recall
            <= settings.recall_after(runs)
        )
    assert ChosenPathSettings(threshold=1).runs == 1
    with pytest.raises(ValueError):
        ChosenPathSettings(recall=1)
