"""Exact token counts for every prefix of a text.

`with_prefix_counts` computes the counts once, as a column that can be persisted. The other
functions build native Spark expressions over that column to count tokens and truncate text to any
budget, without running the tokenizer.

The counts are not monotonic: a truncated word often has more tokens than the whole word. Truncating
a text at one of its token boundaries can therefore exceed a budget; using these counts cannot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from salesmix.llm.arrays import WHITESPACE, lengths_to_bounds, to_list_array, utf8_bytes
from salesmix.llm.documents import select_texts
from salesmix.llm.prefix_bpe import open_counter
from salesmix.llm.tokenizing import expand_words, is_word_end_bpe


def with_prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return `doc_id`, `text` and `prefix_tokens` for every row, including duplicates.

    `prefix_tokens[i]` is the token count of the text's first i characters, encoded in isolation
    with no special tokens added. `tokenizer_json` is the content of a word-end BPE file. Null text
    is treated as empty and produces [0]. A null `doc_id` is preserved. Requires no shuffle.
    """
    if not is_word_end_bpe(tokenizer_json):
        raise ValueError(
            "prefix counts need a lower-casing BPE tokenizer with word ends"
        )

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, deltas, _ in expand_words(
            batches, open_counter(tokenizer_json).steps
        ):
            yield batch.append_column(
                "prefix_tokens", _accumulate_prefix_counts(batch["text"], deltas)
            )

    return select_texts(docs).mapInArrow(
        add_counts, "doc_id bigint, text string, prefix_tokens array<int>"
    )


def token_count() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1).cast("bigint")


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` characters, clamped to the text length."""
    length = least(greatest(lit(num_chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", length.cast("int")).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within `budget` tokens, or 0 if `budget` < 0."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, i: when(count <= budget, i)
    )
    return zeroifnull(array_max(valid_lengths))


def truncated_to(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return left("text", max_prefix_length(budget))


def _accumulate_prefix_counts(texts: pa.Array, word_deltas: np.ndarray) -> pa.ListArray:
    """Return each text's cumulative sum of per-character deltas. Whitespace contributes zero."""
    data, _ = utf8_bytes(texts)
    in_word = ~WHITESPACE.take(data[data >> 6 != 0b10])
    lengths = pc.utf8_length(texts).to_numpy()
    deltas = np.zeros(len(in_word) + len(texts), np.int32)
    deltas[np.insert(in_word, lengths_to_bounds(lengths)[:-1], False)] = word_deltas
    cumulative = np.cumsum(deltas, dtype=np.int32)
    bounds = lengths_to_bounds(lengths + 1)
    return to_list_array(
        cumulative - np.repeat(cumulative[bounds[:-1]], lengths + 1), bounds
    )
