"""Tests for the predefined queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salesmix.llm import crosschecks, queries
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import replace_random_words, random_text, make_df
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import count_sequences, sequential_best_fit
from tests.llm.test_token_counts import ids
from tests.llm.test_top_k import brute_force_top_k
from tests.llm.test_toxicity import make_labelled_texts
from tests.together import start_concurrent_cases


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_sql_check(sql: str):
    def check(result, folder):
        expected = connect_duckdb(folder).sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())

    return check


def check_languages(result, folder):
    labels = dict(read_rows(folder, "documents", "doc_id", "lang"))
    held_out = result.where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def check_near_copies(result, folder):
    assert_same_rows(
        result,
        brute_force_jaccard_join(read_rows(folder, "documents", "doc_id", "text")),
    )


def check_nearest_vectors(result, folder):
    rows = read_rows(folder, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        result, brute_force_top_k({n: np.floor(64 * np.array(x)) for n, x in rows}, 20)
    )


def check_tokens(result, folder):
    texts = read_rows(folder, "documents", "doc_id", "text")
    sizes = [(doc_id, len(text.encode()), len(ids(text))) for doc_id, text in texts]
    assert_same_rows(result, [(*row, row[2] > 2048) for row in sizes])


def check_toxicity(result, folder):
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    held_out = [
        row for row in result.where("held_out").collect() if row.doc_id in labels
    ]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def check_packing(result, folder):
    expected, packed = [], result.collect()
    for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
        token_ids = np.array([*ids(text), 1], "<u4")
        for chunk_idx, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, chunk_idx, 4096 * chunk_idx, len(chunk), zlib.crc32(chunk))
            )
    assert_same_rows([row[:5] for row in packed], expected)
    assert (
        count_sequences(packed, 4096)
        <= sequential_best_fit([r[3] for r in expected], 4096) + 1
    )


def check_mix(result, folder):
    mix = result.toPandas()
    by_source = mix.groupby(
        mix.doc_id.map(dict(read_rows(folder, "documents", "doc_id", "source")))
    )
    assert by_source.target.first().sum() == pytest.approx(mix["size"].sum())
    target_errors = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (
        target_errors <= by_source["size"].max() / 2
    ).all() and mix.copies.max() <= 3


CHECKS = {
    "exact_copies": ("sf0.01", make_sql_check(crosschecks.EXACT_DUPLICATES_SQL)),
    "document_languages": ("sf0.01", check_languages),
    "near_copies": ("sf0.001", check_near_copies),
    "nearest_vectors": ("sf0.1", check_nearest_vectors),
    "document_tokens": ("sf0.001", check_tokens),
    "url_verdicts": ("sf0.1", make_sql_check(crosschecks.URL_VERDICTS_SQL)),
    "toxicity_scores": ("sf0.01", check_toxicity),
    "archived_pages": ("sf0.01", make_sql_check(crosschecks.ARCHIVED_PAGES_SQL)),
    "packed_documents": ("sf0.01", check_packing),
    "source_mix": ("sf0.01", check_mix),
}


@pytest.fixture(scope="module")
def on_sample_corpus(request, spark, data_root):
    def check(name: str) -> None:
        scale_factor, validate = CHECKS[name]
        validate(
            getattr(queries, name)(spark, str(data_root / scale_factor)),
            str(data_root / scale_factor),
        )

    yield from start_concurrent_cases(request, "test_sample_corpus", check)


@pytest.fixture(scope="module")
def on_empty_corpus(request, spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")

    def check(name: str) -> None:
        query = corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        assert query(spark, str(folder)).collect() == []

    yield from start_concurrent_cases(request, "test_empty_corpus", check)


@pytest.mark.parametrize("name", CHECKS)
def test_sample_corpus(on_sample_corpus, name):
    on_sample_corpus[name].result()


@pytest.mark.parametrize("name", ["pipeline", *CHECKS])
def test_empty_corpus(on_empty_corpus, name):
    on_empty_corpus[name].result()


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path: Path):
    rng = random.Random(1)
    texts = make_labelled_texts(1, 240)
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, (text, _) in enumerate(texts)]
    base_text = max((text for text, toxic in texts if not toxic), key=len)
    rows += [
        (300, texts[1][0].replace(" ", "\n"), "a"),
        (301, replace_random_words(rng, base_text, 1), "b"),
    ]
    rows += [
        (302, None, "a"),
        (303, "", "a"),
        (304, random_text(rng, 9000), None),
        rows[2],
    ]
    docs = make_df(
        spark,
        [*rows, (None, "no id", "a")],
        "doc_id bigint, text string, source string",
    )
    labels = [(n, toxic) for n, (_, toxic) in enumerate(texts)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        doc_level_df = docs.where("piece = 0") if "piece" in docs.columns else docs
        id_counts_by_stage.append(
            Counter(row.doc_id for row in doc_level_df.select("doc_id").collect())
        )

    non_toxic, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert non_toxic == Counter(n for n, *_ in rows if n >= 240 or not texts[n][1])
    assert exact_deduped == non_toxic - Counter([2, 300, 303])
    assert near_deduped == exact_deduped - Counter([301])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    assert packed == mixed and count_sequences(docs.collect(), queries.SEQUENCE_TOKENS)
