"""Write and read web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    encode,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    sha2,
    unhex,
    when,
)

from salesmix.llm.documents import text_or_empty
from salesmix.llm.warc_source import register_warc
from salesmix.operators.screening import screen
from salesmix.operators.skew import join_skewed
from salesmix.session import materialize

_PAGE_ID_FIELD = "Page-ID"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to `archive_dir`.

    Among pages that share a payload of at least `min_revisit_bytes`, the largest `page_id` is
    written as the response and the rest as revisit records. Finding duplicates shuffles only
    digests, and flagging them shuffles only the candidate pages.

    A null `html` becomes an empty payload, and a null `url` is written as about:blank. A row with
    a null `page_id` is always a response. Duplicate rows produce duplicate records. Empty input
    produces an empty directory.
    """
    payload = encode(text_or_empty("html"), "UTF-8")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        # Deduplicate on SHA-256: the records' SHA-1 digest is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("content"),
    )
    eligible = hashed_pages.filter(length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    digests = materialize(eligible)
    originals = digests.groupBy("content").agg(F.max("page_id").alias("original"))
    revisits = materialize(
        join_skewed(digests, originals, ["content"])
        .filter("page_id < original")
        .distinct()
    )

    candidates, unmatched = screen(hashed_pages, revisits, ["page_id"])
    flagged = join_skewed(candidates, revisits, ["page_id", "content"], "left")
    records = _build_warc_records(
        unmatched.unionByName(flagged, allowMissingColumns=True), captured_at
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(archive_dir)


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the output of `archive_pages` and compute each page's stored payload size and digest.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type` and `refers_to`, the
    ID of the page that a revisit references. Content blocks of revisit records are skipped.
    """
    register_warc(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"record_type string, other_headers map<string,string>, {extra_fields}"
        return (
            spark.read.load(
                archive_dir, "warc", schema, partitionBytes=max_partition_bytes
            )
            .filter(col("record_type") == record_type)
            .withColumn(
                "page_id", col("other_headers")[_PAGE_ID_FIELD.lower()].cast("bigint")
            )
        )

    responses = materialize(
        read_records("response", "record_id string, payload binary").selectExpr(
            "record_id",
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
        )
    )
    revisits = read_records("revisit", "refers_to string").selectExpr(
        "refers_to AS record_id", "page_id", "record_type"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_skewed(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _build_warc_records(pages: DataFrame, captured_at: str) -> DataFrame:
    is_revisit = col("original").isNotNull()
    other_headers = create_map(
        lit(_PAGE_ID_FIELD),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, _REVISIT_PROFILE),
    )
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(captured_at).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        other_headers.alias("other_headers"),
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page ID and content hash, so a revisit can reference its response."""
    hex_digest = md5(concat_ws(" ", page_id_col, F.hex("content")))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
