"""Test exact top-k vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from salesmix.llm.top_k import quantize, search_top_k, segment_statistics
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list], k: int, metric: str = "inner_product"
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.int64)
    results = []
    for query_id, query in zip(ids, matrix):
        if query_id % 20 == 0:
            scores = (
                -((matrix - query) ** 2).sum(1)
                if metric == "euclidean"
                else matrix @ query
            )
            top_k = sorted(
                (-int(score), i) for score, i in zip(scores, ids) if i != query_id
            )[:k]
            results += [
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
            ]
    return results


def test_finer_segments_give_tighter_bounds():
    vectors = np.random.default_rng(1).integers(-50, 50, (60, 37))
    levels = (segment_statistics(vectors, length) for length in (64, 16, 4))
    bounds = [level @ level.T for level in (*levels, vectors)]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert np.diag(bounds[0]) == pytest.approx(np.diag(bounds[-1]))


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("scale", [1, 10**6])
def test_matches_brute_force_with_ties_and_small_blocks(spark, metric, scale):
    walks = np.random.default_rng(2).integers(-3, 4, (900, 50)).cumsum(axis=1)
    walks[::3] = walks[0]
    vectors = quantize(
        make_df(spark, enumerate(walks.astype(float).tolist()), SCHEMA), scale
    )
    queries = vectors.filter("vec_id % 20 = 0")
    result_df = search_top_k(
        queries, vectors, 3, metric, query_block=20, candidate_block=500
    )
    assert_same_rows(
        result_df, brute_force_top_k(dict(enumerate(walks * scale)), 3, metric)
    )


def test_handles_invalid_duplicate_and_empty_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf], [1e300]]
    rows = [(0, [1.5, -0.01]), (1, [2.0]), (1, [2.0]), (2, [])]
    rows += [(-3, [1.0, 1.0, 9.0]), (None, [1.0])]
    vectors = quantize(
        make_df(spark, [*rows, *enumerate(invalid_embeddings, 20)], SCHEMA), 2
    )
    result_df = search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
    assert_same_rows(result_df, [(0, 1, 1, 12), (0, 2, -3, 4), (0, 3, 2, 0)])
    assert search_top_k(vectors, vectors.limit(0), 5).isEmpty()
    assert search_top_k(vectors.limit(0), vectors, 5).isEmpty()
