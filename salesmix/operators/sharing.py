"""Optimizer barriers that stop Catalyst from duplicating expensive work.

Both helpers pass rows through a single-row generator. Its overhead is negligible, but it blocks
predicate pushdown and column pruning on the generated columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, evaluating each once per row.

    With a plain `withColumns`, Catalyst would inline the parsing expression into every downstream
    filter and join key. Filters on the other columns are still pushed down to the scan.
    """
    parsed = struct(*(expr.alias(name) for name, expr in columns.items()))
    packed = df.withColumn("parsed", parsed).drop(*columns)
    return packed.selectExpr("* EXCEPT (parsed)", "inline(array(parsed))")


def mark_for_exchange_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that all branches of a query reading `df` reuse its shuffles.

    Spark reuses an exchange only if the plans below it are identical. Without the barrier, it would
    push down each branch's projections and filters, and scan the input once per branch.
    """
    return df.selectExpr("inline(array(struct(*)))")
