"""Best-fit bin packing of pieces into sequences, using bulk-synchronous supersteps.

Each superstep range-sorts the pending pieces and the gaps (free space in each sequence) together by
descending size. Conceptually, a scan in that order pushes gaps onto a stack, and each piece pops
the smallest free gap that fits it. The stack is never materialized: its height at any row is a
prefix sum, and a piece matches the closest preceding gap at the same height. Equal-sized pieces
competing for gaps are assigned by rank. Gap sizes are then updated for the next superstep.

A gap that fits several of the largest pending pieces is pushed that many times, so small pieces do
not need one superstep each. New sequences are opened only when a lower bound requires them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    struct,
    when,
)

from salesmix.session import materialize


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, adding or overwriting the `sequence_id` and `offset` columns.

    Each sequence holds at most `capacity`, with pieces placed contiguously from offset 0. Every row
    is placed separately, including duplicates. Ties are broken by row hash, so the result does not
    depend on partitioning. Rows whose length is null, below 1 or above `capacity` get nulls. Empty
    input gives an empty result. The supersteps process only lengths and row IDs.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed = materialize(
        rows.selectExpr(
            f"int(if(row.length BETWEEN 1 AND {capacity}, row.length, NULL)) AS size",
            "xxhash64(to_json(row)) AS tie",
            "monotonically_increasing_id() AS id",
            "row",
        )
    )
    events = indexed.filter("size IS NOT NULL").selectExpr(
        "size", "true AS is_piece", "tie", "id"
    )
    assignments = indexed.filter("size IS NULL").selectExpr(
        "id", "bigint(NULL) AS sequence_id"
    )
    pending, num_sequences = events, 0
    while not pending.isEmpty():
        matched, num_sequences = _run_superstep(events, capacity, num_sequences)
        assigned = matched.filter("is_piece AND sequence_id IS NOT NULL")
        assignments = assignments.union(assigned.select("id", "sequence_id"))
        pending = matched.filter("sequence_id IS NULL").drop("sequence_id")
        events = pending.union(_remaining_gaps(matched))

    window = Window.partitionBy(coalesce("sequence_id", -1 - col("id")))
    offset = F.sum("size").over(window.orderBy(desc("size"), "tie", "id")) - col("size")
    return indexed.join(assignments, "id").select(
        "row.*", "sequence_id", offset.alias("offset")
    )


def _run_superstep(
    events: DataFrame, capacity: int, num_sequences: int
) -> tuple[DataFrame, int]:
    """Run one round of matching pending pieces to gaps, given `num_sequences` existing sequences.

    Returns the pieces and gaps with their `sequence_id` (null for unmatched pieces), and the
    updated number of sequences.
    """
    order = [desc("size"), "is_piece", "tie", "id"]
    sorted_events = materialize(
        events.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "size",
            "is_piece",
            "id",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS place",
        )
    )
    # Safe to collect: at most two rows per size plus one per partition, regardless of piece count.
    runs = (
        sorted_events.groupBy("range_id", "size", "is_piece")
        .agg(F.count("*").alias("count"), F.min("place").alias("first_place"))
        .toArrow()
        .sort_by("first_place")
    )
    size, is_piece, count = (
        runs[name].to_numpy() for name in ("size", "is_piece", "count")
    )
    max_size = int(size[is_piece].max())
    min_size = int(size[is_piece].min())
    histograms = (
        np.bincount(size, count * mask, capacity + 1) for mask in (is_piece, ~is_piece)
    )
    num_new = min_additional_sequences(*histograms)
    slots_per_sequence = capacity // max_size
    delta = np.where(is_piece, -1, np.maximum(1, size // max_size)).astype(np.int64)
    height = num_new * slots_per_sequence + np.cumsum(delta * count) - delta * count
    run_heights = runs.append_column("change", [delta]).append_column(
        "first_height", [height]
    )

    spark = events.sparkSession
    active_events = (
        sorted_events.filter(col("size") >= min_size)
        .join(
            broadcast(spark.createDataFrame(run_heights)),
            ["range_id", "size", "is_piece"],
        )
        .withColumn("height", expr("first_height + (place - first_place) * change"))
    )
    new_gaps = spark.range(
        num_new, numPartitions=len(runs["range_id"].unique())
    ).selectExpr(
        f"{capacity} AS size",
        "false AS is_piece",
        f"id + {num_sequences} AS id",
        "-1L AS place",
        f"{slots_per_sequence}L AS change",
        f"id * {slots_per_sequence} AS height",
    )
    return (
        materialize(
            _match_pieces_to_gaps(
                active_events.select(new_gaps.columns).union(new_gaps)
            )
        ),
        num_sequences + num_new,
    )


def _match_pieces_to_gaps(events: DataFrame) -> DataFrame:
    """Match each piece to the preceding gap at the same stack level, if any.

    Gaps and pieces alternate in descending size within a level, so it has at most two rows per size.
    """
    levels = "if(is_piece, array(height), sequence(height + 1, height + change))"
    previous_id = lag("id").over(Window.partitionBy("level").orderBy("place"))
    return (
        events.selectExpr("*", f"posexplode({levels}) AS (slot, level)")
        .withColumn(
            "sequence_id", when(col("is_piece"), previous_id).otherwise(col("id"))
        )
        .filter("slot = 0")
        .selectExpr("size", "is_piece", "place AS tie", "id", "sequence_id")
    )


def _remaining_gaps(matched: DataFrame) -> DataFrame:
    return (
        matched.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(expr("int(sum(if(is_piece, -size, size))) AS size"))
        .filter("size > 0")
        .selectExpr(
            "size", "false AS is_piece", "sequence_id AS tie", "sequence_id AS id"
        )
    )


def min_additional_sequences(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given size histograms up to capacity.

    For every size, the pieces of at least that size must fit into the gaps of at least that size,
    both by total volume and by count.
    """
    pieces, gaps, capacity = (
        pieces.astype(np.int64),
        gaps.astype(np.int64),
        len(pieces) - 1,
    )

    def suffix_sums(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    excess_volume = suffix_sums((pieces - gaps) * np.arange(capacity + 1)).max()
    pieces_at_least = suffix_sums(pieces)
    gaps_at_least = suffix_sums(gaps)
    count_bounds = (
        -(
            (gaps_at_least[size::size].sum() - pieces_at_least[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(pieces)
    )
    return int(max(0, -(-excess_volume // capacity), *count_bounds))
