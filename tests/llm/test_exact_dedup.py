"""Tests for exact deduplication and its fuse filters."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import length

from salesmix.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from salesmix.llm.fuse_filter import FuseFilter
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

LONG_TEXT = "word " * 300_000
EDGE_CASE_DOCUMENTS = [
    (1, "a b"),
    (9, "a \t\r\n\v\f b"),
    (2, " a b"),
    (3, "a\N{NO-BREAK SPACE}b"),
    (4, None),
    (-5, ""),
    (6, LONG_TEXT),
    (20, LONG_TEXT.replace(" ", "\n")),
    (21, LONG_TEXT + "!"),
    (30, "twice"),
    (30, "twice"),
    (None, "a b"),
]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 100_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    values = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)
    keys, absent_keys = values[:size], values[size:]
    serialized = FuseFilter.build(np.concatenate([keys, keys[:5]])).to_bytes()
    fuse_filter = FuseFilter.from_bytes(serialized)
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert size < 100_000 or 8 * len(serialized) / size < 10


def test_finds_duplicates_in_edge_case_documents(spark):
    result = find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS)).drop("digest")
    groups = [(1, 9), (2,), (3,), (-5, 4), (6, 20), (21,), (30, 30)]
    expected = [
        (i, group[0], len(group), i == group[0]) for group in groups for i in group
    ]
    assert_same_rows(result, expected)


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    def weak_digest(text):
        return (length(text) % 2).cast("string").cast("binary")

    texts = ["hot" if n % 3 == 0 else f"text {n % 170}" for n in range(300)]
    result = find_exact_duplicates(
        documents(spark, enumerate(texts)), batches=3, digest=weak_digest
    )
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "keep_id", "group_size"), expected)


def test_saved_snapshot_prefilters_new_batch_and_takes_precedence(spark, tmp_path):
    existing_docs = documents(spark, [(1000 + n, f"old {n}") for n in range(500)])
    Snapshot.seal(existing_docs, match_batch(existing_docs), keys_per_shard=64).write(
        str(tmp_path)
    )
    snapshot = Snapshot.read(spark, str(tmp_path))
    assert snapshot.shard_count == snapshot.filters.count() == 8

    new_rows = [(n, f"old\t{n}" if n < 20 else f"new {n // 2}") for n in range(900)]
    result = match_batch(documents(spark, new_rows), [snapshot])
    expected = [(n, 1000 + n if n < 20 else n - n % 2) for n in range(900)]
    assert_same_rows(result.select("doc_id", "keep_id"), expected)
    candidates_df = snapshot.screen(result.select("digest"), digest_count=2**22)
    assert 20 <= candidates_df.count() < 40


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs, batches=1)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, docs.filter("doc_id IN (1, 2, 3, -5, 6, 21, 30)").distinct()
    )
