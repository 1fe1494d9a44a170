"""Tests that vectorized prefix token counts match the reference tokenizer."""

from __future__ import annotations

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesmix.llm.prefix_bpe import open_counter
from salesmix.llm.queries import TOKENIZER_FILE
from salesmix.llm.tokenizing import read_tokenizer

# Synthetic fragments covering character class changes, multibyte characters and special cases.
TEXT_FRAGMENTS = [
    *"aeinrstAZ019.,!-_/<|>'éßİΣςжЖ中한😀²\u212b\u0301\u00a0\u2028\x00\x1c",
    *("the", "ing", "tion", "aaaa", "....", "'ll", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def assert_counted():
    tokenizer_json = read_tokenizer(TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def check(words: list[str]) -> None:
        steps = (
            open_counter(tokenizer_json).steps(pa.array(words, pa.string())).to_pylist()
        )
        for word, deltas in zip(words, steps, strict=True):
            prefixes = (word[: end + 1] for end in range(len(word)))
            expected = [
                len(tokenizer.encode(p, add_special_tokens=False)) for p in prefixes
            ]
            assert list(accumulate(deltas)) == expected, word

    return check


def test_prefix_counts_for_corpus_words(assert_counted, data_root):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].drop_null()
    words = sorted({word for text in texts.to_pylist() for word in text.split()})
    assert_counted(random.Random(1).sample(words, min(len(words), 3000)))


def test_prefix_counts_for_mixed_simple_and_special_case_words(assert_counted):
    rng = random.Random(2)
    assert_counted(
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7))) for _ in range(4000)]
    )


@pytest.mark.parametrize(
    "words", [[], [""], ["'s"], ["", "a", ""], ["ab" * 64, "ab" * 64 + "a"]]
)
def test_prefix_counts_for_empty_inputs_and_word_length_boundary(assert_counted, words):
    assert_counted(words)
