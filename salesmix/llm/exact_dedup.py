"""Incremental exact deduplication of document batches against immutable snapshots.

Each snapshot has one static binary fuse filter per shard of its digests, so filter size is bounded
and no filter is broadcast. These filters prefilter a batch's digests, and only the positives are
looked up in the snapshot's exact buckets. Duplicates within the batch are grouped separately.
Digest matches are always verified by a byte comparison before a document is dropped. Texts with no
digest match are never shuffled.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null text is treated as empty, and rows with a null `doc_id` are excluded. Repeated rows all
get the same result, and each counts towards the group size. Empty input produces an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from salesmix.llm.documents import (
    keep_representatives,
    collapse_whitespace,
    select_texts,
)
from salesmix.llm.fuse_filter import FuseFilter
from salesmix.operators.screening import bloom_anti_join, bloom_semi_join
from salesmix.operators.skew import join_skewed
from salesmix.session import materialize
from salesmix.storage import Folder

# Approximate number of keys per filter. Each task builds or probes one filter.
KEYS_PER_SHARD = 2**16

Digest = Callable[[Column], Column]

_TABLES = ("texts", "buckets", "filters")
_MANIFEST = "snapshot.json"


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash of `text` as binary. This is the default digest."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class Snapshot:
    """An index of the texts first seen in a batch, used to deduplicate later batches."""

    texts: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shard_count: int

    @classmethod
    def seal(
        cls,
        batch: DataFrame,
        match_results: DataFrame,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> Snapshot:
        """Index a batch's retained documents, given its `match_results` from `match_batch`."""
        buckets = match_results.filter("doc_id = keep_id").select("digest", "doc_id")
        shard_count = _compute_shard_count(buckets.count(), keys_per_shard)
        keys = buckets.select(xxhash64("digest").alias("key")).distinct()
        filters = (
            keys.withColumn("shard", pmod("key", lit(shard_count)))
            .groupBy("shard")
            .applyInArrow(_build_filter, "shard bigint, filter binary")
        )
        return cls(select_texts(batch), buckets, materialize(filters), shard_count)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Snapshot:
        """Load a snapshot committed by `write`."""
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
        return cls(
            *(spark.read.parquet(f"{path}/{table}") for table in _TABLES), **manifest
        )

    def write(self, path: str) -> None:
        """Save the snapshot to a new directory, writing the manifest last as the commit marker."""
        bloom_semi_join(self.texts, self.buckets, ["doc_id"]).write.parquet(
            f"{path}/texts"
        )
        self.buckets.write.parquet(f"{path}/buckets")
        self.filters.write.parquet(f"{path}/filters")
        manifest = json.dumps({"shard_count": self.shard_count})
        Folder(self.texts.sparkSession, path).create_text(_MANIFEST, manifest)

    def screen(self, digests: DataFrame, digest_count: int) -> DataFrame:
        """Return digests that may be in the snapshot (no false negatives, 0.4% false positives).

        If the input needs more shards than the snapshot has, each filter is replicated across
        several probe partitions (the `lane` column).
        """
        partitions = max(
            self.shard_count, _compute_shard_count(digest_count, KEYS_PER_SHARD)
        )
        probes = digests.selectExpr(
            "digest",
            "xxhash64(digest) AS key",
            f"pmod(xxhash64(digest), {partitions}) AS lane",
        )
        filters = self.filters.selectExpr(
            "filter",
            f"explode(sequence(shard, {partitions - 1}, {self.shard_count})) AS lane",
        )
        cogrouped = probes.groupBy("lane").cogroup(filters.groupBy("lane"))
        return cogrouped.applyInArrow(_probe_filter, "digest binary")


def match_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), digest: Digest = sha256
) -> DataFrame:
    """Return each row's `doc_id`, `digest` and `keep_id`, the ID of its canonical document.

    A matching document in a snapshot takes precedence. For a new text, the row with the smallest
    `doc_id` is canonical. All snapshots must use the same `digest`, which may be a weak hash.
    """
    texts = select_texts(batch).filter("doc_id IS NOT NULL")
    doc_digests = materialize(_with_digest(texts, digest).drop("text"))
    digests = materialize(doc_digests.groupBy("digest").count())

    digest_count = digests.count() if snapshots else 0
    shared_digests = digests.filter("count > 1").select("digest")
    existing = texts.limit(0)
    for snapshot in snapshots:
        positives = materialize(snapshot.screen(digests, digest_count))
        matches = materialize(bloom_semi_join(snapshot.buckets, positives, ["digest"]))
        shared_digests = shared_digests.union(matches.select("digest"))
        existing = existing.union(bloom_semi_join(snapshot.texts, matches, ["doc_id"]))

    candidate_ids = materialize(
        bloom_semi_join(doc_digests, shared_digests, ["digest"]).select("doc_id")
    )
    candidates = materialize(
        _with_digest(bloom_semi_join(texts, candidate_ids, ["doc_id"]), digest)
    )
    verified = _verify_digest_matches(candidates, _with_digest(existing, digest))
    unique = bloom_anti_join(doc_digests, candidate_ids, ["doc_id"]).withColumn(
        "keep_id", col("doc_id")
    )
    return materialize(unique.unionByName(verified))


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest: Digest = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for every row of a table.

    The table is split into `batches` by ascending `doc_id`, each matched against the snapshots of
    earlier batches. The row with the smallest `doc_id` is therefore kept for any batch count.
    """
    *earlier_batches, last_batch = _batches_by_id(select_texts(docs), batches)
    snapshots, results = [], []
    for batch in earlier_batches:
        results.append(match_batch(batch, snapshots, digest))
        snapshots.append(Snapshot.seal(batch, results[-1]))
    combined = reduce(
        DataFrame.unionByName, results, match_batch(last_batch, snapshots, digest)
    )
    group_sizes = combined.groupBy("keep_id").agg(count("*").alias("group_size"))
    return join_skewed(combined, group_sizes, ["keep_id"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest `doc_id` and all its columns."""
    duplicates = find_exact_duplicates(docs, batches).filter("group_size > 1")
    return keep_representatives(docs, duplicates.selectExpr("doc_id", "kept AS stays"))


def _with_digest(texts: DataFrame, digest: Digest) -> DataFrame:
    normalized = texts.withColumn("text", collapse_whitespace(col("text")))
    # With a nullable digest, joins would push a null check down to the scan and rehash every text.
    return normalized.withColumn("digest", coalesce(digest(col("text")), lit(b"")))


def _verify_digest_matches(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign `keep_id` to rows that share a digest, comparing texts to rule out hash collisions."""
    join_keys = ["digest", "text"]
    new_ids = candidates.groupBy(*join_keys).agg(F.min("doc_id").alias("new_id"))
    old_ids = existing.groupBy(*join_keys).agg(F.min("doc_id").alias("old_id"))
    keep_ids = new_ids.join(old_ids, join_keys, "left").withColumn(
        "keep_id", coalesce("old_id", "new_id")
    )
    return join_skewed(candidates, keep_ids, join_keys).select(
        "doc_id", "digest", "keep_id"
    )


def _batches_by_id(texts: DataFrame, batch_count: int) -> list[DataFrame]:
    if batch_count < 1:
        raise ValueError(f"batches must be at least 1, not {batch_count}")
    quantiles = [i / batch_count for i in range(1, batch_count)]
    bounds = (
        texts.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], texts
    for upper_bound in sorted(set(bounds or ())):
        batches.append(remaining.filter(col("doc_id") <= upper_bound))
        remaining = texts.filter(col("doc_id") > upper_bound)
    return [*batches, remaining]


def _compute_shard_count(key_count: int, keys_per_shard: int) -> int:
    """Return a power-of-two shard count, so that smaller counts evenly divide larger ones."""
    return 1 << (max(key_count - 1, 0) // keys_per_shard).bit_length()


def _build_filter(shard: pa.Table) -> pa.Table:
    serialized = FuseFilter.build(shard["key"].to_numpy()).to_bytes()
    return pa.table({"shard": shard["shard"][:1], "filter": [serialized]})


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    digests = probes.select(["digest"])
    if not len(probes) or not len(filters):
        return digests.slice(0, 0)
    fuse_filter = FuseFilter.from_bytes(filters["filter"][0].as_py())
    return digests.filter(fuse_filter.may_contain(probes["key"].to_numpy()))
