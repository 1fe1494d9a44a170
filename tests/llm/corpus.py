"""Builders for small corpora. All test text is synthetic, including unusual and toxic examples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "bits word digest keep_id count row wording stays score evidence toxic weight size hash copies"
    " path links class_id id length offset sequence_id label rule verdict payload content vector"
).split()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame with up to three partitions, adding any missing `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").cache()


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ten ur sha po ne"
) -> list:
    pool = syllables.split()
    return ["".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int, *syllables: str) -> str:
    return " ".join(random_words(rng, count, *syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace randomly chosen words in `text` with unique new words."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.getrandbits(40)}"
    return " ".join(words)
