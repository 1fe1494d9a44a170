"""Self-join of documents on the Jaccard similarity of their word shingles.

Implements the chosen-path join of Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (2018):

1. Texts with the same words are deduplicated into one shingle set with a MinHash signature.
2. Each run buckets all sets by a sampled shingle, then recursively splits large buckets by further
   samples. Enough runs execute in parallel to reach the target recall.
3. A bucket's signatures are compared by brute force once it is small or its members are too similar
   for splitting to help. Large buckets are divided into tiles for this comparison.
4. Candidates are verified on their full texts, so there are no false positives.

Pairs are never materialized as rows. Similar sets are grouped into *cells* of bounded size, one
cell per set, and two cells are compared once if any candidate pair spans them. Each link is thus
counted once however many runs find it, and tasks emit only counts and spanning trees.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, struct, when

from salesmix.llm.arrays import iter_sorted_groups, slice_text_batches
from salesmix.llm.documents import keep_representatives, select_texts
from salesmix.llm.shingles import (
    PARITY_BITS,
    SIGNATURE_LENGTH,
    SKETCH_COLUMNS,
    count_signature_matches,
    compute_jaccard_similarities,
    sketch_texts,
)
from salesmix.llm.workers import map_batches, small_batches
from salesmix.operators.components import find_component_roots
from salesmix.operators.screening import screen
from salesmix.operators.skew import join_skewed
from salesmix.session import materialize

_SHINGLES_PER_CELL = 2**19
_SAMPLED_PAIRS = 3
_MANY_SETS = 4
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for the chosen-path join.

    `recall` is the minimum probability of finding a similar pair. The worst case is a pair exactly
    at `threshold` whose buckets are split `max_depth` times. Buckets larger than `bucket_size` are
    split or tiled, never truncated. `cell_size` is the number of sets verified together.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 1024
    cell_size: int = 512
    max_depth: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if (
            min(self.shingle_words, self.bucket_size, self.cell_size, self.max_depth)
            < 1
        ):
            raise ValueError("sizes and max_depth must be at least 1")

    @property
    def branching(self) -> float:
        """Mean number of samples per bucket split. A pair at the threshold shares 1.2 of them."""
        return 1.2 / self.threshold

    @property
    def least_agreement(self) -> int:
        """Minimum signature matches for a candidate. Uses 10% of the false-negative budget."""
        match_cdf = np.cumsum(self._agreement_chances())
        return int(np.searchsorted(match_cdf, (1 - self.recall) / 10, "right"))

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall."""
        return next(
            runs
            for runs in itertools.count(1)
            if self.recall_after(runs) >= self.recall
        )

    def recall_after(self, runs: int) -> float:
        """Return a lower bound on recall, modeling a pair's shared paths as a branching process."""
        match_ratios = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        samples, extra_prob = divmod(self.branching, 1)
        survival_probs = np.ones_like(match_ratios)
        for _ in range(self.max_depth - 1):
            miss_probs = 1 - match_ratios * survival_probs
            survival_probs = 1 - miss_probs**samples * (
                1 - extra_prob + extra_prob * miss_probs
            )
        detection_probs = 1 - (1 - self.threshold * survival_probs) ** runs
        return float(
            (self._agreement_chances() * detection_probs)[self.least_agreement :].sum()
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def jaccard_join(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `links` for every row.

    `links` counts the other rows whose similarity meets the threshold. A class is a connected
    component of the similarity graph, identified by its smallest `doc_id`. Words are split on ASCII
    whitespace and compared exactly.

    A null, empty or whitespace-only text has no shingles and forms a singleton class. Rows with a
    null `doc_id` are dropped. Duplicate rows count as copies of each other. Different texts with
    the same `doc_id` share a class and their links are summed. Empty input gives an empty result.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    sketch = partial(
        sketch_texts,
        shingle_words=settings.shingle_words,
        runs=settings.runs,
        seed=settings.seed,
    )
    with small_batches(docs.sparkSession):
        sketches = materialize(
            map_batches(
                texts,
                lambda batches: map(sketch, slice_text_batches(batches)),
                SKETCH_COLUMNS,
            )
        )
    sets = materialize(
        sketches.filter("shingles > 0")
        .groupBy("wording", "roots")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    with small_batches(docs.sparkSession):
        candidates = _generate_candidates(
            _build_leaf_buckets(sets, sketches, settings), sketches, settings
        )
        verified = _verify_candidates(candidates, texts, sets, settings)
    edges = verified.filter("anchor < doc_id").selectExpr(
        "doc_id AS node", "anchor AS other"
    )
    classes = (
        sets.join(
            verified.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(
            find_component_roots(edges).withColumnRenamed("node", "doc_id"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "wording",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    return join_skewed(sketches, classes, ["wording"], "left").selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "coalesce(links, 0) AS links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class, preserving all columns."""
    duplicates = jaccard_join(docs, settings).filter("links > 0")
    return keep_representatives(
        docs, duplicates.selectExpr("doc_id", "doc_id = class_id AS stays")
    )


def _build_leaf_buckets(
    sets: DataFrame, sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Split buckets level by level and return `path`, `size` and `doc_id` for each leaf member.

    Members of buckets that need another split are selected with only a Bloom filter, which avoids
    a shuffle. A false positive just sends a set down one extra path.
    """
    members = sets.selectExpr("explode(roots) AS path", "doc_id")
    similarity = lit(0)
    leaf_dfs = []
    for depth in itertools.count(1):
        buckets = materialize(_find_shared_paths(members, similarity, settings))
        should_split = F.col("splitting_pays") & lit(depth < settings.max_depth)
        leaves = buckets.filter(~should_split)
        branches = buckets.filter(should_split)
        # Prefilter the first level: it contains every set, and most are in singleton buckets.
        filtered = screen(members, leaves, ["path"])[0] if depth == 1 else members
        leaf_dfs.append(
            join_skewed(filtered, leaves, ["path"]).select("path", "size", "doc_id")
        )
        if branches.isEmpty():
            return materialize(reduce(DataFrame.union, leaf_dfs))
        to_split = materialize(
            screen(members, branches, ["path"])[0].select("path", "doc_id")
        )
        members = materialize(_split_buckets(to_split, sketches, settings))
        similarity = _mean_similarity()


def _find_shared_paths(
    members: DataFrame, similarity: Column, settings: ChosenPathSettings
) -> DataFrame:
    """Count the sets on each shared path, deduplicating small buckets with identical members."""
    member_aggs = [
        "count(*) AS size",
        "min(doc_id) AS first",
        "bit_xor(xxhash64(doc_id)) AS roster",
    ]
    is_large = F.col("size") > settings.bucket_size
    return (
        members.groupBy("path")
        .agg(*map(expr, member_aggs), similarity.alias("likeness"))
        .filter("size > 1")
        .withColumn(
            "splitting_pays", is_large & (F.col("likeness") * settings.branching < 1)
        )
        .withColumn("roster", when(is_large, F.col("path")).otherwise(F.col("roster")))
        .groupBy("size", "first", "roster", "splitting_pays")
        .agg(F.min("path").alias("path"))
        .select("path", "size", "splitting_pays")
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean similarity from the parity bits of a few random pairs."""
    sample_keys = (f"xxhash64(path, doc_id, {pair})" for pair in range(_SAMPLED_PAIRS))
    hamming_sum = " + ".join(
        f"bit_count(min_by(parity, {k}) ^ max_by(parity, {k}))" for k in sample_keys
    )
    return expr(f"1 - 2 * ({hamming_sum}) / {_SAMPLED_PAIRS * PARITY_BITS}")


def _split_buckets(
    buckets: DataFrame, sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Extend each path with its members' signature values at positions chosen by the path hash."""
    num_samples = f"int({settings.branching} + pmod(xxhash64(path), 1024) / 1024)"
    shingle = f"signature[int(pmod(xxhash64(path, sample), {SIGNATURE_LENGTH}))]"
    return (
        buckets.join(_prefilter_by_doc_id(sketches, buckets), "doc_id")
        .selectExpr("*", f"explode(sequence(1, {num_samples})) AS sample")
        .selectExpr(f"xxhash64(path, sample, {shingle}) AS path", "doc_id", "parity")
    )


def _generate_candidates(
    buckets: DataFrame, sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Brute-force the buckets and return each set's `cell` and the `other_cell`s to compare with.

    A cell is a hash partition of the sets that share the same largest bucket. Longer texts are
    spread over more cells.
    """
    largest_buckets = buckets.groupBy("doc_id").agg(
        F.max(struct("size", "path")).alias("home")
    )
    weight = f"pow(2, ceil(log2(shingles))) / {_SHINGLES_PER_CELL}"
    num_cells = f"ceil(home.size * greatest(1 / {settings.cell_size}, {weight}))"
    cell = (
        f"xxhash64(home.path, {num_cells}, pmod(xxhash64(doc_id), {num_cells})) AS cell"
    )
    signatures = (
        _prefilter_by_doc_id(sketches, buckets)
        .select("doc_id", "shingles", "signature")
        .distinct()
    )
    assignments = largest_buckets.join(signatures, "doc_id").selectExpr(
        "doc_id", "signature", cell
    )

    num_blocks = f"ceil(size / {settings.bucket_size})"
    members = buckets.join(assignments, "doc_id").selectExpr(
        "path",
        "doc_id",
        "cell",
        "signature",
        f"pmod(xxhash64(doc_id), {num_blocks}) AS side",
        f"explode(sequence(0, {num_blocks} - 1)) AS other_side",
    )
    compare = partial(_compare_sketches, least_agreement=settings.least_agreement)
    columns = ["doc_id", "cell", "other_cell"]
    candidates = materialize(
        _map_tiles(members, ["path"], compare, [*columns, "for_all"]).distinct()
    )
    per_set = candidates.filter("for_all = 0").select(columns)
    per_cell = candidates.filter("for_all = 1").select("cell", "other_cell")
    expanded = (
        per_set.filter("cell = other_cell").drop("other_cell").join(per_cell, "cell")
    )
    return materialize(per_set.unionByName(expanded).distinct())


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    settings: ChosenPathSettings,
) -> DataFrame:
    """Compare full texts per cell pair and return partial `links` counts, each with an `anchor`."""
    copies = (
        _prefilter_by_doc_id(sets, candidates)
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    candidate_texts = (
        _prefilter_by_doc_id(texts, candidates).distinct().join(copies, "doc_id")
    )
    members = candidates.toDF("doc_id", "side", "other_side").join(
        candidate_texts, "doc_id"
    )
    compare = partial(_compare_texts, settings=settings)
    return materialize(_map_tiles(members, [], compare, ["doc_id", "links", "anchor"]))


def _prefilter_by_doc_id(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop nearly all unmatched rows with a Bloom filter before an inner join on `doc_id`."""
    return screen(df, keys_df, ["doc_id"])[0]


def _map_tiles(
    members: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray],
    columns: Sequence[str],
) -> DataFrame:
    """Apply `compare` to each tile: the rows sharing `keys` and an unordered pair of sides.

    `compare` receives the tile's rows and the row indices of its two sides, which may be identical.
    It returns an integer matrix with the given `columns`.
    """
    tile_keys = [*keys, "low", "high"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for tile in iter_sorted_groups(batches, tile_keys):
            sides = tile["side"].to_numpy()
            left, right = (
                np.flatnonzero(sides == tile[col][0].as_py()) for col in ("low", "high")
            )
            buffer.append(compare(tile, left, right))
            size += len(buffer[-1]) + 1
            if size >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.concatenate(buffer).T), list(columns))
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(np.concatenate(buffer).T), list(columns))

    side_cols = {
        "low": least("side", "other_side"),
        "high": greatest("side", "other_side"),
    }
    tiled = (
        members.withColumns(side_cols).drop("other_side").repartitionByRange(*tile_keys)
    )
    schema = ", ".join(f"{name} bigint" for name in columns)
    return map_batches(tiled.sortWithinPartitions(*tile_keys), compare_tiles, schema)


def _compare_sketches(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, least_agreement: int
) -> np.ndarray:
    """Return the candidate cells that each set must be compared with.

    If many sets in a cell share a candidate cell, one cell-level row replaces their rows. It has no
    real `doc_id` and applies to every set that lists its own cell as a candidate.
    """
    ids = tile["doc_id"].to_numpy()
    cells = tile["cell"].to_numpy()
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    is_candidate = (
        count_signature_matches(signatures[left], signatures[right]) >= least_agreement
    )
    src, dst = _symmetrize_links(is_candidate, left, right)
    if not len(src):
        return np.empty((0, 4), np.int64)
    distinct_cells, cell_codes = np.unique(cells, return_inverse=True)
    should_compare = np.zeros((len(tile), len(distinct_cells)), bool)
    should_compare[src, cell_codes[dst]] = True
    src, dst_cells = np.nonzero(should_compare)

    set_counts = np.zeros((len(distinct_cells),) * 2, np.int32)
    np.add.at(set_counts, (cell_codes[src], dst_cells), 1)
    is_cell_level = set_counts >= _MANY_SETS
    covered = is_cell_level[cell_codes[src], dst_cells]
    should_compare[src[covered], dst_cells[covered]] = False
    should_compare[src[covered], cell_codes[src[covered]]] = True

    src, dst_cells = np.nonzero(should_compare)
    per_set = ids[src], cells[src], distinct_cells[dst_cells], 0
    per_cell = 0, *(distinct_cells[codes] for codes in np.nonzero(is_cell_level)), 1
    return np.hstack([np.broadcast_arrays(*per_set), np.broadcast_arrays(*per_cell)]).T


def _compare_texts(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    settings: ChosenPathSettings,
) -> np.ndarray:
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_similar = (
        compute_jaccard_similarities(tile["text"], left, right, settings.shingle_words)
        >= settings.threshold
    )
    src, dst = _symmetrize_links(is_similar, left, right)
    links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    return np.column_stack([ids, links, _min_connected_ids(ids, src, dst)])[links > 0]


def _symmetrize_links(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's links once in each direction, excluding self-loops."""
    rows, columns = np.nonzero(adjacency)
    src, dst = left[rows], right[columns]
    if np.array_equal(left, right):
        return src[src != dst], dst[src != dst]
    return np.concatenate([src, dst]), np.concatenate([dst, src])


def _min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest ID in each row's connected component within the tile."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    src = ranks[src]
    dst = ranks[dst]
    parents = np.arange(len(sorted_ids))
    while (parents[src] != parents[dst]).any():
        np.minimum.at(parents, parents[src], parents[dst])
        parents = parents[parents]
    return sorted_ids[parents[ranks]]
