"""Joins, group totals and running totals that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, zeroifnull

from salesmix.operators.partitioning import (
    fits_shuffle_partitions,
    partition_by_range,
    partition_if_large,
)
from salesmix.operators.sizes import (
    get_broadcast_threshold,
    can_broadcast,
    estimate_source_bytes,
)
from salesmix.session import materialize

# Session config key for the number of salt buckets per group.
SALT_BUCKETS_SETTING = "spark.salesmix.groupSlices"

# Salt buckets are grouped into this many bands, one per bit of a BIGINT bitmask.
_NUM_BANDS = 64


def join_skewed(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys in a way that lets AQE split the skewed partitions.

    Skew join optimization requires both sides to come directly from a shuffle, which a table
    aggregated on the join keys would not. The rebalance hint forces a new shuffle.
    """
    return df.join(other.hint("rebalance"), list(keys), how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup on potentially skewed keys, broadcasting it only if it is small enough."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if estimate_source_bytes(lookup) <= get_broadcast_threshold(lookup):
        # Force a sort-merge join, or Spark would auto-broadcast based on the compressed size.
        return df.join(lookup.hint("rebalance").hint("merge"), list(keys), how)
    return join_skewed(df, lookup, keys, how)


def hash_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, but prefer a shuffled hash join with the lookup as the build side.

    This suits a lookup much smaller than `df`. The hash table cannot spill, so this falls back to
    a sort-merge join if the lookup's partitions would be too large.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if fits_shuffle_partitions(lookup):
        return df.join(lookup.hint("rebalance").hint("shuffle_hash"), list(keys), how)
    return join_lookup(df, lookup, keys, how)


def compute_group_totals(
    df: DataFrame, keys: Sequence[str], salt_column: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `keys` for `attach_group_totals`, adding a bitmask of each group's salt bands.

    `salt_column` should vary within a group; its hash assigns each row to a salt bucket.
    """
    band_mask = F.expr(
        f"bit_or(shiftleft(1L, {_salt_bucket_sql(salt_column, _NUM_BANDS)})) AS slices"
    )
    return df.groupBy(*keys).agg(*agg_exprs, band_mask)


def attach_group_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    slices: int | None = None,
) -> DataFrame:
    """Join `compute_group_totals` output to each row, salting keys to spread groups across tasks.

    `slices` is the number of salt buckets, a multiple of 64 that defaults to the session setting,
    or 64 if unset. A group's totals are replicated only to the bands it occupies, so there are at
    most `slices / 64` copies per input row.
    """
    if slices is None:
        slices = int(df.sparkSession.conf.get(SALT_BUCKETS_SETTING, str(_NUM_BANDS)))
    if slices < 1 or slices % _NUM_BANDS:
        raise ValueError(
            f"the slices must be a positive multiple of {_NUM_BANDS}, not {slices}"
        )
    replicated_totals = (
        totals.selectExpr("*", f"explode(sequence(0, {slices - 1})) AS slice")
        .filter(f"bit_get(slices, slice % {_NUM_BANDS}) = 1")
        .drop("slices")
    )
    salted = df.selectExpr("*", f"{_salt_bucket_sql(salt_column, slices)} AS slice")
    return salted.join(replicated_totals, [*keys, "slice"], "left").drop("slice")


def _salt_bucket_sql(salt_column: str, slices: int) -> str:
    return f"int(pmod(xxhash64({salt_column}), {slices}))"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add row numbers and running totals within groups of any size.

    Adds `place`, the 1-based row number, and for each measure `running_<measure>`, up to and
    including the current row, and `total_<measure>`, over the whole group. `order_by` must have no
    ties within a group. Keys and measures must not be null.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly, each range is accumulated independently, and only the range subtotals are combined per
    group. Range boundaries are sampled, so the rows are materialized before both passes read them.
    """
    partitioned = materialize(
        partition_by_range(df, *keys, *order_by).withColumn(
            "range_id", spark_partition_id()
        )
    )
    range_keys = [*keys, "range_id"]
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals = partitioned.groupBy(*range_keys).agg(
        F.expr("count(*) AS place"),
        *(F.expr(f"sum({m}) AS running_{m}") for m in measures),
    )
    increments = {"place": lit(1), **{f"running_{m}": col(m) for m in measures}}
    offsets = subtotals.select(
        *range_keys,
        *(
            zeroifnull(F.sum(name).over(offset_window)).alias(name)
            for name in increments
        ),
        *(
            F.sum(f"running_{m}").over(group_window).alias(f"total_{m}")
            for m in measures
        ),
    )
    joined = partition_if_large(partitioned, *range_keys).join(
        offsets, range_keys, "left"
    )
    return joined.withColumns(
        {
            name: col(name) + F.sum(expr).over(running_window)
            for name, expr in increments.items()
        }
    )
