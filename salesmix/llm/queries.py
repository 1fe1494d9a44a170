"""Predefined corpus queries. Each takes a session and a data directory, and returns a DataFrame.

documents    doc_id, text, lang, source
labels       doc_id, toxic
embeddings   vec_id, embedding
pages        page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, octet_length

from salesmix.llm.exact_dedup import find_exact_duplicates
from salesmix.llm.jaccard_join import jaccard_join
from salesmix.llm.language_id import fit_language_model, identify_languages
from salesmix.llm.mixing import mix_sources
from salesmix.llm.packing import pack_best_fit
from salesmix.llm.page_archive import archive_pages, audit_archive
from salesmix.llm.pieces import tokenize_and_chunk
from salesmix.llm.token_counts import token_count, with_prefix_counts
from salesmix.llm.tokenizing import read_tokenizer
from salesmix.llm.top_k import quantize, search_top_k
from salesmix.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from salesmix.llm.url_filter import UrlRule, apply_url_rules
from salesmix.llm.workers import small_batches
from salesmix.session import new_scratch_path
from salesmix.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the size of its exact-duplicate group."""
    dedup_results = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8, five-word shingles)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth vector."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_prefix_counts(docs, read_tokenizer(tokenizer_file)).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > TOKEN_LIMIT).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied URL rule and verdict for each page. Unmatched pages are allowed."""
    rules = [UrlRule.parse(line) for line in URL_RULES]
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` third from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back for auditing."""
    folder = folder or new_scratch_path(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return audit_archive(spark, folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights cycling 1, 2, 3."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`, holding out one third."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_in_fold(1, of=3)))


def build_packing_layout(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token IDs with a CRC32 checksum."""
    chunks = tokenize_and_chunk(
        docs, read_tokenizer(tokenizer_file), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    with small_batches(docs.sparkSession):
        return pack_best_fit(checksummed, SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
