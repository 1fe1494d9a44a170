"""Shared helpers for document tables.

A document table has an integer `doc_id` column and a `text` column. Operators select the columns
they need up front, so additional columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    first,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)

from salesmix.operators.screening import screen
from salesmix.session import materialize

# ASCII whitespace characters other than the space.
_CONTROL_SPACES = "\t\n\v\f\r"


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `doc_id` as a bigint, `text` with nulls as empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_columns
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space.

    Literal replacements are far cheaper than a regex, so the regex runs only on the few texts
    with consecutive spaces.
    """
    for char in _CONTROL_SPACES:
        text = replace(text, lit(char), lit(" "))
    return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(text)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    padded = collapse_whitespace(concat(lit(" "), text, lit(" ")))
    space_count = octet_length(padded) - octet_length(replace(padded, lit(" ")))
    return space_count.cast("bigint") - 1


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one document per duplicate group and all ungrouped documents, preserving the schema.

    `members` holds `doc_id` and the `stays` flag for rows in duplicate groups. Only those rows
    are shuffled. Repeated rows are deduplicated, and rows with a null `doc_id` are dropped.
    """
    members = materialize(
        members.groupBy("doc_id").agg(bool_or("stays").alias("stays"))
    )
    candidates, unmatched = screen(
        docs.filter("doc_id IS NOT NULL"), members, ["doc_id"]
    )
    text_hash = sha2(collapse_whitespace(text_or_empty()), 256).alias("wording")
    representatives = (
        candidates.select("doc_id", text_hash, struct("*").alias("row"))
        .groupBy("doc_id", "wording")
        .agg(first("row").alias("row"))
        .join(members, "doc_id", "left")
        .filter("stays IS NOT FALSE")
    )
    return unmatched.union(representatives.select("row.*"))
