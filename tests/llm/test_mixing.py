"""Tests for source mixing: capped targets, sort-free hash thresholds and edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from salesmix.llm.mixing import mix_sources, resample_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df

SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The sorted sources Z, a, é and null have weights 1, 2, 3 and 1. Source a exceeds its cap
    # only after the excess from é is redistributed.
    rows = [(n, "w " * 10, "Z" if n < 50 else None) for n in range(89)]
    rows += [(100, "w\n" * 50, "a")] * 2 + [
        (None, " w\u00a0w\t\v" * 10, "é"),
        (101, None, "é"),
    ]
    docs = make_df(spark, rows, SCHEMA)
    mix = mix_sources(docs, (1, 2, 3)).cache()
    by_source = mix.groupBy("source_size", "target").agg(F.sum("taken"))
    assert_same_rows(
        by_source, [(500, 335, 340), (100, 300, 300), (10, 30, 30), (390, 335, 340)]
    )

    resampled_df = resample_documents(docs, (1, 2, 3))
    assert resampled_df.dtypes == docs.dtypes
    expected = [(row.doc_id,) for row in mix.collect() for _ in range(row.copies)]
    assert_same_rows(resampled_df.select("doc_id"), expected)
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()


def test_threshold_samples_match_hash_sort_and_are_nested_across_budgets(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randrange(30), "hot") for n in range(30_000)]
    docs = make_df(
        spark, [*rows, (-1, "w " * 300_000, "unwanted"), (-2, " ", None)], SCHEMA
    ).cache()
    doc_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    previous_copies = None
    for budget in (0.3, 1.0):
        mix = (
            mix_sources(docs, {"hot": 2, None: 1}, budget).orderBy(doc_hash).toPandas()
        )
        hot_docs = mix[mix.doc_id >= 0]
        target = budget * mix["size"].sum()
        assert hot_docs.target.tolist() == pytest.approx([target] * len(hot_docs))
        epochs, remainder = divmod(target, hot_docs["size"].sum())
        min_error = (hot_docs["size"].cumsum() - remainder).abs().min()
        assert abs(mix.taken.sum() - target) == pytest.approx(min_error, abs=1e-6)
        assert hot_docs.copies.is_monotonic_decreasing and set(hot_docs.copies) == {
            epochs,
            epochs + 1,
        }
        assert previous_copies is None or (mix.copies >= previous_copies).all()
        previous_copies = mix.copies
