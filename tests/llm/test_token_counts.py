"""Test prefix token counts and word token IDs against the reference tokenizer."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmix.llm import token_counts
from salesmix.llm.prefix_bpe import PrefixCounter
from salesmix.llm.queries import TOKENIZER_FILE
from salesmix.llm.tokenizing import read_tokenizer
from salesmix.llm.word_encoder import WordEncoder, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

TOKENIZER_DEFINITION = read_tokenizer(TOKENIZER_FILE)
TOKENIZER = load_tokenizer(TOKENIZER_DEFINITION)
COUNTER = PrefixCounter(TOKENIZER_DEFINITION)
ENCODER = WordEncoder(TOKENIZER_DEFINITION)

PLAIN_FRAGMENTS = [*"aaeelnrstÉßÿЖя.,!", "the", "ing", "Tion", "ll"]
EDGE_CASE_FRAGMENTS = [
    *"'''12<|>İΣ語😀\u0301\u0323\u0338\u1100\u1161\u11a8\u0958\u212b\xa0\x1c\x85\0"
]
FRAGMENTS = st.sampled_from(
    [
        *PLAIN_FRAGMENTS,
        *EDGE_CASE_FRAGMENTS,
        "'re",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)
WORDS = st.lists(FRAGMENTS | st.sampled_from(PLAIN_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=8)


def ids(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def prefix_counts(text: str) -> list[int]:
    return [len(ids(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(WORDS)
def test_prefix_counts_match_tokenizer(word):
    assert COUNTER.counts(word) == prefix_counts(word)


@pytest.mark.parametrize(
    "word", ["a" * 150, "!" * 150, "ha" * 70, "e" + "\u0301\u0323" * 20]
)
def test_prefix_counts_match_tokenizer_for_repeated_characters(word):
    assert COUNTER.counts(word) == prefix_counts(word)


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.lists(
        WORDS | st.lists(st.sampled_from(PLAIN_FRAGMENTS)).map("".join), max_size=60
    )
)
def test_word_encoder_ids_match_tokenizer(words):
    assert ENCODER.encode(pa.array(words, pa.string())).to_pylist() == list(
        map(ids, words)
    )


def test_persisted_prefix_counts_support_any_token_budget(spark, tmp_path):
    texts = [
        None,
        "",
        " \n",
        "Internationalisation isn't  easy;\tcafe\u0301 <|endoftext|> 2024!",
    ]
    texts += texts[-1:]
    docs = documents(spark, [(None, text) for text in texts])
    token_counts.with_prefix_counts(docs, TOKENIZER_DEFINITION).write.parquet(
        f"{tmp_path}/counts"
    )
    budgets = (-1, 0, 1, 2, 7, 99)
    result_df = spark.read.parquet(f"{tmp_path}/counts").select(
        "prefix_tokens",
        token_counts.token_count(),
        token_counts.tokens_in_prefix(11),
        *map(token_counts.truncated_to, budgets),
    )
    expected = []
    for text in (text or "" for text in texts):
        counts = prefix_counts(text)
        ends = (
            max((n for n, c in enumerate(counts) if c <= b), default=0) for b in budgets
        )
        expected.append(
            (counts, counts[-1], len(ids(text[:11])), *(text[:end] for end in ends))
        )
    assert_same_rows(result_df, expected)


def test_counts_tokens_in_very_long_texts_and_words(spark):
    texts = ["many words, " * 60_000, "short", "abc" * 30_000]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    counts_df = token_counts.with_prefix_counts(docs, TOKENIZER_DEFINITION)
    result_df = counts_df.select(
        token_counts.token_count(), token_counts.tokens_in_prefix(70_001)
    )
    assert_same_rows(
        result_df, [(len(ids(text)), len(ids(text[:70_001]))) for text in texts]
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        token_counts.with_prefix_counts(
            documents(spark, []), read_tokenizer("byte_bpe_50k.json")
        )
