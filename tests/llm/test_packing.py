"""Tests for document chunking and sequence packing, with best-fit decreasing as the baseline."""

from __future__ import annotations

import bisect
import random
from itertools import groupby

import numpy as np
import pytest

from salesmix.llm.packing import pack_best_fit, min_additional_sequences
from salesmix.llm.pieces import assemble_sequences, tokenize_and_chunk
from salesmix.llm.tokenizing import read_tokenizer
from salesmix.llm.word_encoder import load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_text, make_df


def count_sequences(rows: list, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within `capacity`."""
    placements = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    count = 0
    for count, (_, chunks) in enumerate(groupby(placements, lambda chunk: chunk[0]), 1):
        end = 0
        for _, offset, length in chunks:
            assert offset == end
            end += length
        assert end <= capacity
    return count


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths):
    return make_df(spark, enumerate(lengths), "n bigint, length bigint")


def test_packs_skewed_lengths_close_to_sequential_best_fit(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = [min(512, int(rng.lognormvariate(4, 1)) + 1) for _ in range(4000)] + [
        40
    ] * 2000
    packed = pack_best_fit(make_pieces_df(session, lengths), 512).collect()
    assert sorted((row.n, row.length, row.id) for row in packed) == [
        (n, length, "x") for n, length in enumerate(lengths)
    ]
    assert count_sequences(packed, 512) <= 1.01 * sequential_best_fit(lengths, 512)


def test_best_fit_placement_is_independent_of_partitioning(spark):
    chunks = make_pieces_df(spark, [7, 6, 6, 4, 4, 3, 10, None, 0, 11])
    packed = (
        pack_best_fit(chunks, 10)
        .select("n", "length", "sequence_id", "offset")
        .collect()
    )
    placed = [(7, 0), (6, 0), (6, 0), (4, 6), (4, 6), (3, 7), (10, 0)]
    unplaced = [(None, None), (0, None), (11, None)]
    assert_same_rows([(row.length, row.offset) for row in packed], placed + unplaced)
    repacked_df = pack_best_fit(chunks.repartition(4), 10)
    assert_same_rows(repacked_df.select("n", "length", "sequence_id", "offset"), packed)


def test_lower_bound_accounts_for_total_length_and_chunk_count():
    def compute_bound(lengths, free_space):
        return min_additional_sequences(
            *(np.bincount(sizes, minlength=11) for sizes in (lengths, free_space))
        )

    assert compute_bound([6] * 5, [5, 6]) == 4
    assert compute_bound([1] * 25, [4]) == 3
    assert compute_bound([4, 4], [8]) == 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, file):
    tokenizer_json = read_tokenizer(file)
    long_text = random_text(random.Random(2), 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, long_text),
        (None, "no id"),
    ]
    rows += [(6, "It's <|endoftext|> déjà vu, 語!")] * 2
    expected = []
    tokenizer = load_tokenizer(tokenizer_json)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, n // 64, n, ids[n : n + 64]) for n in range(0, len(ids), 64)
        ]

    packed = pack_best_fit(
        tokenize_and_chunk(documents(spark, rows), tokenizer_json, 64, 1), 64
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    assert count_sequences(chunks, 64) == len(sequences)
    actual = [
        (*c[:3], sequences[c.sequence_id][c.offset : c.offset + c.length])
        for c in chunks
    ]
    assert_same_rows(actual, expected)
