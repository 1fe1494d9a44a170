"""MinHash sketches and exact Jaccard similarity over word shingles. Runs on executors.

A shingle is a word n-gram, stored as a 64-bit hash. A text shorter than the shingle size has a
single shingle containing all its words, and a text with no words has no shingles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from salesmix.llm.arrays import (
    SpanHasher,
    lengths_to_bounds,
    factorize,
    matrix_to_list_array,
    mix_hash64,
    bounds_to_segment_ids,
    concat_ranges,
    split_words,
)

SIGNATURE_LENGTH = 128
PARITY_BITS = 64

SKETCH_COLUMNS = (
    "doc_id bigint, wording binary, shingles bigint,"
    " roots array<bigint>, signature array<smallint>, parity bigint"
)

# Maximum number of elements in a temporary matrix.
_MATRIX_CELLS = 2**21


def sketch_texts(
    batch: pa.RecordBatch, shingle_words: int, runs: int, seed: int
) -> pa.RecordBatch:
    """Compute a sketch of each text, with the schema `SKETCH_COLUMNS`.

    `wording` is a digest of the word sequence. `roots` holds one MinHash value per run, and
    `signature` holds additional values truncated to 16 bits. `parity` packs the low bits of the
    first `PARITY_BITS` signature values. The probability that two texts match on a MinHash value
    equals their Jaccard similarity.
    """
    words = split_words(batch["text"])
    word_hashes = words.hashes()
    shingles, bounds = _hash_shingles(word_hashes, words.bounds, shingle_words)
    factors = _odd_factors(SIGNATURE_LENGTH + runs, seed)
    uint32_args = (
        shingles.astype(np.uint32),
        bounds,
        factors[:SIGNATURE_LENGTH].astype(np.uint32),
    )
    signature = mix_hash64(_min_hashes(*uint32_args).astype(np.uint64)).astype(np.int16)
    hashes_by_text = np.split(word_hashes, words.bounds[1:-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "wording": [
                hashlib.blake2b(h, digest_size=16).digest() for h in hashes_by_text
            ],
            "shingles": np.diff(bounds),
            "roots": matrix_to_list_array(
                _min_hashes(shingles, bounds, factors[SIGNATURE_LENGTH:]).view(np.int64)
            ),
            "signature": matrix_to_list_array(signature),
            "parity": np.packbits(signature[:, :PARITY_BITS] & 1).view(np.int64),
        }
    )


def compute_minhash_signatures(
    texts: pa.Array, shingle_words: int, count: int
) -> np.ndarray:
    """Compute `count` MinHash values over each text's shingles."""
    words = split_words(texts)
    shingles, bounds = _hash_shingles(words.hashes(), words.bounds, shingle_words)
    return _min_hashes(shingles, bounds, _odd_factors(count, seed=0)).view(np.int64)


def count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of `left` and `right` signatures."""
    counts = np.empty((len(left), len(right)), np.uint8)
    step = max(1, _MATRIX_CELLS // max(1, right.size))
    for start in range(0, len(left), step):
        matches = left[start : start + step, None, :] == right
        counts[start : start + step] = np.bitwise_count(matches.view(np.uint64)).sum(
            2, np.uint8
        )
    return counts


def compute_jaccard_similarities(
    texts: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the texts at `left_idx` and `right_idx`.

    Intersection sizes are products of binary matrices over the shingles shared by multiple texts.
    """
    words = split_words(texts)
    shingles, bounds = _hash_shingles(words.hashes(), words.bounds, shingle_words)
    pair_keys = np.sort(
        factorize(shingles)[0] * len(texts) + bounds_to_segment_ids(bounds)
    )
    shingle_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(shingle_idx) > 1
    shared_mask = is_shared[shingle_idx]
    column_idx = (np.cumsum(is_shared) - 1)[shingle_idx[shared_mask]]
    text_idx = text_idx[shared_mask]
    intersections = np.zeros((len(left_idx), len(right_idx)))
    column_count = int(is_shared.sum())
    step = max(1, _MATRIX_CELLS // len(texts))
    for start in range(0, column_count, step):
        block = slice(*np.searchsorted(column_idx, [start, start + step]))
        matrix = np.zeros((len(texts), min(step, column_count - start)), np.float32)
        matrix[text_idx[block], column_idx[block] - start] = 1
        intersections += matrix[left_idx] @ matrix[right_idx].T
    return intersections / np.maximum(
        sizes[left_idx, None] + sizes[right_idx] - intersections, 1
    )


def _hash_shingles(
    word_hashes: np.ndarray, word_bounds: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(word_bounds)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(word_bounds[:-1], counts)
    return SpanHasher(word_hashes)(
        starts, starts + np.repeat(widths, counts)
    ), lengths_to_bounds(counts)


def _odd_factors(count: int, seed: int) -> np.ndarray:
    return (
        mix_hash64(np.arange(1, count + 1, dtype=np.uint64) + (seed % 2**32 << 32)) | 1
    )


def _min_hashes(
    shingles: np.ndarray, bounds: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return each text's minimum shingle hash under the permutations defined by odd `factors`."""
    non_empty = np.flatnonzero(np.diff(bounds))
    min_hashes = np.zeros((len(bounds) - 1, len(factors)), shingles.dtype)
    starts = bounds[non_empty]
    for hash_idx, factor in enumerate(factors):
        min_hashes[non_empty, hash_idx] = np.minimum.reduceat(shingles * factor, starts)
    return min_hashes
