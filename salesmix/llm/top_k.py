"""Exact top-k vector search with pruning based on multi-resolution segment statistics.

Split two vectors into segments of n components, with means m and standard deviations s. Then

    |q - x|^2  >=  sum of n * ((m_q - m_x)^2 + (s_q - s_x)^2),

as in Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012).
The statistics preserve each vector's norm, so they also give an upper bound on the inner product.
Each pair's bound is compared with the query's current k-th best score, from coarse to fine
segments. Only pairs that are not pruned are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size, and a task searches one
candidate block for one query block. Nothing is broadcast, so either side can be arbitrarily large.
"""

from __future__ import annotations

import math
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
)

from salesmix.session import materialize_all

Metric = Literal["inner_product", "euclidean"]

# Below this squared norm, every product and squared distance fits in a long.
_MAX_SQUARED_NORM = 2.0**60

_SEGMENTS_PER_LEVEL = 4
_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 2048

# Above this fraction of remaining pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 1 / 32

_NO_SCORE = -(2**63 - 1)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize `embedding` to an integer `vector` with components floor(scale * x).

    Drops rows with a null `vec_id` or vector, or with a null or non-finite component. Also drops
    rows whose scaled norm is at least 2^30, since their scores could overflow a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.select(col("vec_id").cast("bigint"), scaled.alias("scaled"))
        .filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .select("vec_id", transform("scaled", lambda x: floor(x)).alias("vector"))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    query_block: int = 1024,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k candidates.

    Both inputs come from `quantize`. The score is the inner product or negative squared distance.
    Ties are broken by ascending `vec_id`, and self-matches are excluded. Shorter vectors are
    zero-padded. Input rows are deduplicated, and queries with the same id are ranked together.
    The result is empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError("k must be at least 1, and metric inner_product or euclidean")
    deduplicated = (
        df.select("vec_id", "vector").distinct() for df in (queries, candidates)
    )
    queries, candidates = materialize_all(*deduplicated)
    tile_rows = max(1, math.ceil(queries.count() / query_block))
    tile_cols = max(1, math.ceil(candidates.count() / candidate_block))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, metric)

    tiled_queries = _assign_and_replicate_blocks(
        queries, "tile_row", tile_rows, "tile_column", tile_cols
    )
    tiled_candidates = _assign_and_replicate_blocks(
        candidates, "tile_column", tile_cols, "tile_row", tile_rows
    )
    tile_keys = ["tile_row", "tile_column"]
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _assign_and_replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each vector to a block by hash and replicate it for each block of the other side."""
    return vectors.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id, vector), {num_blocks}) AS {block_col}",
        f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute each row's segment means and standard deviations, scaled to preserve its norm.

    The inner product of two result rows is an upper bound on that of the original vectors.
    """
    padded = np.pad(
        vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    )
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class _VectorBlock:
    """A block of vectors with precomputed score penalties and coarse-to-fine segment statistics."""

    def __init__(self, table: pa.Table, dim: int, metric: Metric) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(table), dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        self.vectors[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
        self.squared_norms = (self.vectors**2).sum(axis=1)
        self.penalties = self.squared_norms * (metric == "euclidean")
        level_count = max(1, math.ceil(math.log(dim, _SEGMENTS_PER_LEVEL)) - 1)
        lengths = [_SEGMENTS_PER_LEVEL**level for level in range(level_count, 0, -1)]
        self.levels = [segment_statistics(self.vectors, length) for length in lengths]


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, metric: Metric
) -> pa.Table:
    dims = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_table, candidate_table)
    )
    max_dim = max(dim or 1 for dim in dims)
    queries = _VectorBlock(query_table, max_dim, metric)
    candidates = _VectorBlock(candidate_table, max_dim, metric)
    shape = (len(query_table), max(1, min(k, len(candidate_table))))
    top_scores = np.full(shape, _NO_SCORE)
    top_ids = np.zeros(shape, np.int64)
    weight = 2 if metric == "euclidean" else 1

    for query_start in range(0, len(query_table), _QUERIES_PER_STEP):
        query_slice = slice(query_start, query_start + _QUERIES_PER_STEP)
        start = 0
        while start < len(candidate_table):
            # Start with small batches, since nothing can be pruned until k scores are known.
            candidate_slice = slice(
                start, start + min(max(k, start), _CANDIDATES_PER_STEP)
            )
            thresholds = top_scores[query_slice, -1]
            rows, cols, scores = _prune_and_score_pairs(
                queries, query_slice, candidates, candidate_slice, thresholds, weight
            )
            _merge_top_k(
                top_scores[query_slice],
                top_ids[query_slice],
                rows,
                candidates.ids[candidate_slice][cols],
                scores,
            )
            start = candidate_slice.stop

    rows, ranks = np.nonzero(top_scores != _NO_SCORE)
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": top_ids[rows, ranks],
            "score": top_scores[rows, ranks],
        }
    )


def _prune_and_score_pairs(
    queries: _VectorBlock,
    query_slice: slice,
    candidates: _VectorBlock,
    candidate_slice: slice,
    thresholds: np.ndarray,
    weight: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and scores of the pairs that meet the per-query score `thresholds`.

    A score is `weight` times the inner product, minus the penalties of both vectors.
    """
    penalties = (
        queries.penalties[query_slice, None] + candidates.penalties[candidate_slice]
    )
    max_squared_norm = float(
        max(
            queries.squared_norms[query_slice].max(),
            candidates.squared_norms[candidate_slice].max(),
        )
    )
    min_products = (thresholds[:, None] + penalties) / weight - 1e-9 * max_squared_norm
    pair_mask = queries.ids[query_slice, None] != candidates.ids[candidate_slice]
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        pair_mask &= (
            _inner_products(
                query_stats[query_slice], candidate_stats[candidate_slice], pair_mask
            )
            >= min_products
        )

    # Use doubles when they represent these integers exactly, as they multiply much faster.
    exact_dtype = float if max_squared_norm < 2**53 else np.int64
    vectors = queries.vectors[query_slice].astype(exact_dtype), candidates.vectors[
        candidate_slice
    ].astype(exact_dtype)
    products = _inner_products(*vectors, pair_mask)
    rows, cols = np.nonzero(pair_mask & (products >= min_products))
    return (
        rows,
        cols,
        weight * products[rows, cols].astype(np.int64) - penalties[rows, cols],
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise row inner products. Entries outside `mask` may be left at 0."""
    if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
        return left @ right.T
    rows, cols = np.nonzero(mask)
    products = np.zeros(mask.shape, left.dtype)
    products[rows, cols] = np.einsum("ij,ij->i", left[rows], right[cols])
    return products


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new `scores` and `ids` into `rows` of the sorted top-k arrays, in place."""
    query_count, k = top_scores.shape
    rows = np.concatenate([np.repeat(np.arange(query_count), k), rows])
    ids = np.concatenate([top_ids.ravel(), ids])
    scores = np.concatenate([top_scores.ravel(), scores])
    order = np.lexsort((ids, -scores, rows))
    top_idx = order[
        np.searchsorted(rows[order], np.arange(query_count))[:, None] + np.arange(k)
    ]
    top_scores[:], top_ids[:] = scores[top_idx], ids[top_idx]
