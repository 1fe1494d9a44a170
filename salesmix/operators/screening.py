"""Bloom filter joins that select or remove a few rows of a large table without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The Bloom filter has 2**20 64-bit words, which bounds its row count regardless of the key count.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def screen(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` at scan time into possible matches for `keys_df` and definite non-matches.

    Builds a fixed-size blocked Bloom filter from `keys_df` and broadcasts it. Beyond about ten
    million keys the false positive rate climbs, which affects performance but not correctness.
    """
    word_index, mask = _bloom_word_and_mask(
        [keys_df[key].try_cast(df.schema[key].dataType) for key in keys]
    )
    words = broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = _bloom_word_and_mask([col(f"screened.{key}") for key in keys])
    might_match = (col("bloom.word") == word_index) & (
        col("bloom.bits").bitwiseAND(mask) == mask
    )
    probe = df.alias("screened")
    bloom = words.alias("bloom")
    return probe.join(bloom, might_match, "left_semi"), probe.join(
        bloom, might_match, "left_anti"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join, shuffling only the rows that pass a Bloom filter. `keys_df` is read twice."""
    candidates, _ = screen(df, keys_df, keys)
    return _join_on_keys(candidates, keys_df, keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join, shuffling only the rows that pass a Bloom filter. Both inputs are read twice."""
    candidates, non_matches = screen(df, keys_df, keys)
    return non_matches.union(_join_on_keys(candidates, keys_df, keys, "left_anti"))


def _join_on_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # The rebalance hint lets AQE split skewed partitions; see `skew.join_skewed`.
    distinct_keys = keys_df.select(*keys).distinct().hint("rebalance").alias("listed")
    join_conditions = [col(f"screened.{key}") == col(f"listed.{key}") for key in keys]
    return df.join(distinct_keys, join_conditions, how)


def _bloom_word_and_mask(key_columns: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its bitmask within that word."""
    key_hash = xxhash64(*key_columns)
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), reduce(
        _bitwise_or, bits
    )


def _bitwise_or(bits: Column, other_bits: Column) -> Column:
    return bits.bitwiseOR(other_bits)
