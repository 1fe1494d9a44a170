"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are checkpointed as Parquet on
shared storage and read back, so losing an executor never requires recomputing more than one stage.

Every stage except the last preserves its input columns, whatever their names. Null text is treated
as empty, and a null source as a separate source. The first stage drops rows without a `doc_id`, and
the second drops duplicate rows. Source mixing intentionally duplicates rows, and the last stage
packs every copy. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.llm import queries
from salesmix.llm.exact_dedup import drop_exact_duplicates
from salesmix.llm.jaccard_join import drop_near_duplicates
from salesmix.llm.mixing import resample_documents
from salesmix.llm.toxicity import drop_toxic
from salesmix.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return resample_documents(docs, queries.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
