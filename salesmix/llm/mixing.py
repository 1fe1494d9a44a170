"""Resample sources to target weights using hash thresholds computed from histograms.

If a source's target is 2.4 times its size, every document is included twice, and a third time if
its hash is below a threshold. To find the threshold, word counts are summed by source and hash
prefix. The bucket where the running total crosses the budget is then repeatedly split on the next
bits until it holds one document. Documents are only filtered, never sorted, and no source is
collected into a single task. Samples are nested, so a larger budget yields a superset of a smaller
budget's mix. Only native DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from salesmix.llm.documents import text_or_empty, word_count
from salesmix.operators.skew import with_running_totals
from salesmix.session import materialize

# Weights keyed by source name, or a sequence cycled over the sorted sources (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS, _BITS_PER_LEVEL = 60, 12

# Each source row is about 100 bytes, since the source name is replaced by a digest.
_MAX_BROADCAST_SOURCES = 100_000


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken` and
    the number of `copies`. A total of `budget` times the corpus size is allocated by weight. Each
    target is capped at `max_repeats` times the source size, and the excess is redistributed to the
    other sources. Documents are never split, so a source is within half a document of its target.

    A null text has size 0, and a null source is treated as a regular source. Sources without a
    positive weight get no copies. Rows with the same source and `doc_id`, including nulls, are
    sampled as one document. Empty input gives an empty result. The output is deterministic.
    """
    doc_sizes, plan = _build_sampling_plan(docs, weights, budget, max_repeats, seed)
    return _with_copy_counts(doc_sizes, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from `mix_sources`, preserving all columns."""
    _, plan = _build_sampling_plan(docs, weights, budget, max_repeats, seed)
    keyed = docs.select(*_source_and_hash(seed), struct("*").alias("row"))
    repeated = _with_copy_counts(keyed, plan).selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    )
    return repeated.select("row.*")


def _source_and_hash(seed: int) -> list[Column]:
    source = coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b""))
    hashed = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    return [
        source.alias("source_key"),
        shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("hash"),
    ]


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, budget: float, max_repeats: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return document sizes and a plan of each source's target, full passes and hash threshold."""
    if budget < 0 or max_repeats < 1 or not len(weights):
        raise ValueError(
            "budget must not be negative, max_repeats below 1, or weights empty"
        )
    doc_sizes = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            word_count(text_or_empty()).alias("size"),
            *_source_and_hash(seed),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source_key", "source").agg(F.sum("size").alias("words"))
    )
    targets = _allocate_budget(_with_weights(sources, weights), budget, max_repeats)
    passes = "coalesce(floor(try_divide(target, source_size)), 0)"
    budgets = materialize(
        targets.selectExpr(
            "*", f"{passes} AS passes", f"target - {passes} * source_size AS rest"
        )
    )
    plan = budgets.join(
        _find_hash_thresholds(doc_sizes, budgets), "source_key", "left"
    ).drop("rest")
    return doc_sizes, materialize(plan)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        position = array_position(
            lit(list(by_name)).cast("array<string>"), col("source")
        )
        named_weight = get(lit([0.0, *by_name.values()]), position.cast("int"))
        weight = coalesce(named_weight, lit(float(weights.get(None, 0))))
        return sources.withColumn("weight", weight)
    ranked = _with_running_totals(sources, [col("source").asc_nulls_last()], [])
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_idx)
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (water-filling).

    Sources are sorted by the level, in words per unit of weight, at which they reach their cap.
    Each source gives a candidate level by assuming that exactly the earlier sources are capped and
    the rest share the remaining budget. The true level is the maximum of these candidates.
    """
    total_budget = budget * (sources.agg(F.sum("words")).first()[0] or 0)
    capped = sources.withColumn("cap", col("words") * max_repeats)
    saturation_order = [col("cap") / col("weight"), col("source_key")]
    ranked = _with_running_totals(
        capped.filter("weight > 0"), saturation_order, ["cap", "weight"]
    )
    remaining_budget = total_budget - (col("running_cap") - col("cap"))
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    level = ranked.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    target = least(col("cap").cast("double"), level * greatest("weight", lit(0.0)))
    return capped.select(
        "source_key", col("words").alias("source_size"), target.alias("target")
    )


def _with_running_totals(
    sources: DataFrame, order: list[Column], measures: list[str]
) -> DataFrame:
    return with_running_totals(
        sources.withColumn("corpus", lit(0)), ["corpus"], order, measures
    )


def _find_hash_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with `rest` > 0, find the hash threshold sampling closest to `rest` words."""
    boundaries = budgets.filter("rest > 0").selectExpr(
        "source_key", "0L AS bucket", "rest"
    )
    non_empty = doc_sizes.filter("size > 0").select("source_key", "hash", "size")
    window = Window.partitionBy("source_key").orderBy("bucket")
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucketed = non_empty.withColumn(
            "bucket", shiftright("hash", shift + _BITS_PER_LEVEL)
        )
        boundaries = materialize(
            _join_sources(bucketed, boundaries, ["source_key", "bucket"])
            .groupBy("source_key", "rest", shiftright("hash", shift).alias("bucket"))
            .agg(
                *map(
                    expr,
                    ["sum(size) AS words", "min(hash) AS low", "max(hash) AS high"],
                )
            )
            .withColumn(
                "rest", col("rest") - (F.sum("words").over(window) - col("words"))
            )
            .filter("rest > 0 AND rest <= words")
        )
        if boundaries.filter("low < high").isEmpty():
            break
    return boundaries.selectExpr(
        "source_key", "low + int(2 * rest >= words) AS threshold"
    )


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr("passes + int(hash < coalesce(threshold, 0))")
    return _join_sources(df, plan, ["source_key"]).withColumn("copies", copies)


def _join_sources(df: DataFrame, per_source: DataFrame, keys: list[str]) -> DataFrame:
    """Join a materialized per-source table: broadcast if small, otherwise let Spark handle skew."""
    can_broadcast = per_source.count() <= _MAX_BROADCAST_SOURCES
    return df.join(
        broadcast(per_source) if can_broadcast else per_source.hint("rebalance"), keys
    )
