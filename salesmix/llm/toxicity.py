"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

A document's `evidence` is its length-normalized log-likelihood ratio under the two models. A
logistic calibration curve fitted to the labels converts it to a score.

Toxic examples are scarce, so over a full vocabulary the models would differ mostly by noise. A word
therefore gets its own token only if it is discriminative, meaning its frequency differs clearly
between classes. A rare word backs off to its longest discriminative stem, and all other words map
to one out-of-vocabulary (OOV) token. Counts are aggregated in Spark over all labelled documents.
Duplicates and near-duplicates share the weight of one document, so a heavily duplicated document
does not make all its words look typical of its class.

Words are lowercased alphanumeric sequences. Null text is treated as empty. A document without words
has null evidence; its score is the proportion of toxic examples, capped at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    median,
    zeroifnull,
)

from salesmix.llm.arrays import (
    NON_ALPHANUMERICS,
    SpanHasher,
    factorize,
    matrix_to_list_array,
    bounds_to_segment_ids,
    split_words,
    slice_text_batches,
)
from salesmix.llm.documents import select_texts
from salesmix.llm.kneser_ney import ClassModels
from salesmix.llm.shingles import compute_minhash_signatures
from salesmix.llm.workers import map_batches, small_batches
from salesmix.operators.screening import bloom_anti_join, screen
from salesmix.operators.skew import join_skewed
from salesmix.session import materialize

_STEM_BYTES = np.arange(8, 3, -1)
_CLASSES = ("ordinary", "toxic")
_COUNTS_SCHEMA = "key bigint, ordinary bigint, toxic bigint"
_COUNTING_BYTES = 2**21

# Weights are integers so that their sums do not depend on row order.
_FULL_WEIGHT = 2**16

# Added to each document's word count to shrink the evidence of very short documents toward zero.
_LENGTH_PRIOR = 20

# A word may be quoted from the other class, so these odds bound each word's likelihood ratio.
_LOG_QUOTING_ODDS = np.log(0.01)

# The calibration curve is fitted on an evidence histogram whose outermost bins are open-ended.
_BINS_PER_UNIT = 1000
_MAX_ABS_BIN = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity model.

    A word or stem is selected if its document frequency in one class is at least `min_ratio` times
    that in the other, after normalization, and its G statistic is at least `min_contrast`.
    `max_expressions` and `max_pairs` limit the size of the model, which is broadcast. Beyond these
    limits, the least discriminative terms map to the OOV token and the rarest bigrams use backoff.
    """

    discount: float = 0.75
    min_ratio: float = 4.0
    min_contrast: float = 15.0
    max_expressions: int = 200_000
    max_pairs: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative term hashes, per-class language models and calibration parameters."""

    expressions: np.ndarray
    models: ClassModels
    toxic_share: float = 0.5
    slope: float = 0.0
    intercept: float = 0.0
    floor: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on all documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    A document with conflicting labels is treated as toxic. If either class has no examples, no
    terms are selected and no document scores above 0.5.
    """
    doc_labels = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled_docs, _ = screen(select_texts(docs), doc_labels, ["doc_id"])
    with small_batches(docs.sparkSession):
        weighted_labels = doc_labels.join(
            _downweight_duplicates(labelled_docs), "doc_id"
        )
        examples = materialize(
            join_skewed(labelled_docs, weighted_labels, ["doc_id"]).drop("doc_id")
        )

        expressions = _select_discriminative_terms(examples, settings)
        model = ToxicityModel(
            expressions, _fit_class_models(examples, expressions, settings)
        )
        return _calibrate_model(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1] and `evidence` for every row, including duplicates."""
    logit = model.slope * col("evidence") + model.intercept
    probability = 1 - (1 - model.floor) / (1 + exp(logit))
    score = coalesce(probability, lit(min(model.toxic_share, 0.5)))
    return _compute_evidence(select_texts(docs), model).select(
        "doc_id", score.alias("score"), "evidence"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Drop documents that score at or above `threshold`, preserving all columns.

    Rows with the same `doc_id` are dropped together. Rows with a null `doc_id` are also dropped.
    """
    toxic_ids = (
        score_toxicity(docs, model).filter(col("score") >= threshold).select("doc_id")
    )
    with small_batches(docs.sparkSession):
        return bloom_anti_join(
            docs.filter("doc_id IS NOT NULL"), materialize(toxic_ids), ["doc_id"]
        )


def _downweight_duplicates(texts: DataFrame) -> DataFrame:
    """Weight each document by the inverse median frequency of its MinHash-sampled shingles."""

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = matrix_to_list_array(
                compute_minhash_signatures(batch["text"], shingle_words=3, count=5)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    signatures = materialize(
        map_batches(texts, sample_shingles, "doc_id bigint, shingles array<bigint>")
    )
    doc_shingles = signatures.selectExpr("doc_id", "explode(shingles) AS shingle")
    return (
        join_skewed(doc_shingles, doc_shingles.groupBy("shingle").count(), ["shingle"])
        .groupBy("doc_id")
        .agg(ceil(_FULL_WEIGHT / median("count")).alias("weight"))
    )


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return sorted hashes of the words and stems whose frequency differs between classes."""
    counts = map_batches(examples, _count_document_frequencies, _COUNTS_SCHEMA)
    doc_freqs = materialize(counts.groupBy("key").agg(*_weighted_class_sums()))
    totals = doc_freqs.agg(*_sums()).first()
    if not all(totals):
        return np.empty(0, np.int64)

    def g_statistic_term(name: str) -> Column:
        expected = (col("ordinary") + col("toxic")) * (totals[name] / sum(totals))
        return zeroifnull(col(name) * log(col(name) / expected))

    rates = [col(name) / totals[name] for name in _CLASSES]
    selected_terms = (
        doc_freqs.filter(greatest(*rates) >= settings.min_ratio * least(*rates))
        .select(
            "key",
            (2 * (g_statistic_term("ordinary") + g_statistic_term("toxic"))).alias(
                "contrast"
            ),
        )
        .filter(col("contrast") >= settings.min_contrast)
        .orderBy(desc("contrast"), "key")
        .limit(settings.max_expressions)
    )
    return np.sort(selected_terms.toArrow()["key"].to_numpy())


def _fit_class_models(
    examples: DataFrame, expressions: np.ndarray, settings: ToxicitySettings
) -> ClassModels:
    vocab_size = len(expressions) + 1
    count_fn = partial(_count_bigrams, expressions=expressions)
    bigrams = materialize(
        map_batches(examples, count_fn, _COUNTS_SCHEMA)
        .groupBy("key")
        .agg(*_weighted_class_sums())
    )

    def aggregate_by_token(token_expr: str, aggs: list[Column]) -> np.ndarray:
        counts = bigrams.groupBy(expr(token_expr).alias("token")).agg(*aggs).toArrow()
        matrix = np.zeros((len(_CLASSES), vocab_size))
        matrix[:, counts["token"].to_numpy()] = _to_class_matrix(counts)
        return matrix

    # The OOV token represents many words, so each occurrence as a context counts as distinct.
    continuation_aggs = [
        expr(f"sum(if(key < {vocab_size}, {c}, least({c}, 1))) AS {c}")
        for c in _CLASSES
    ]
    top_bigrams = bigrams.orderBy(expr("ordinary + toxic").desc(), "key").limit(
        settings.max_pairs
    )
    bigram_table = top_bigrams.toArrow()
    return ClassModels.estimate(
        bigram_table["key"].to_numpy(),
        _to_class_matrix(bigram_table),
        context_counts=aggregate_by_token(f"key DIV {vocab_size}", _sums()),
        continuations=aggregate_by_token(f"key % {vocab_size}", continuation_aggs),
        discount=settings.discount,
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate scores as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999)."""
    clipped = f"least(greatest(evidence, -{_MAX_ABS_BIN}), {_MAX_ABS_BIN})"
    bins = (
        _compute_evidence(examples, model)
        .filter("evidence IS NOT NULL")
        .selectExpr(
            "evidence", "weight * (1 - toxic) AS ordinary", "weight * toxic AS toxic"
        )
        .groupBy(
            expr(f"rint({clipped} * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT} AS evidence")
        )
        .agg(*_weighted_class_sums())
        .toArrow()
        .sort_by("evidence")
    )
    ordinary, toxic = _to_class_matrix(bins)
    prior = (toxic.sum() + 1) / (toxic.sum() + ordinary.sum() + 2)
    if len(bins) < 2 or not len(model.expressions):
        return replace(
            model, toxic_share=prior, intercept=min(np.log(prior / (1 - prior)), 0)
        )
    slope, intercept, floor = _fit_logistic_curve(
        bins["evidence"].to_numpy(), ordinary, toxic
    )
    return replace(
        model, toxic_share=prior, slope=slope, intercept=intercept, floor=floor
    )


def _fit_logistic_curve(
    evidence: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray
) -> list[float]:
    """Fit a logistic curve by expectation-maximization and return its slope, intercept and floor.

    The floor is the rate of toxic labels not explained by the text, which would otherwise flatten
    the curve. Platt's smoothed targets keep the slope finite if the classes are separable.
    """
    design = np.column_stack([evidence, np.ones(len(evidence))])
    trials = ordinary + toxic
    weights = np.zeros(2)
    floor = 1 / (trials.sum() + 2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        explained = toxic * probs / (floor + (1 - floor) * probs)
        floor = ((toxic - explained).sum() + 1) / ((trials - explained).sum() + 2)
        targets = explained * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
            ordinary.sum() + 2
        )

        hessian = design.T * (trials * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (targets - trials * probs))
        candidate_weights = weights + np.outer(0.5 ** np.arange(12), newton_step)
        logits = candidate_weights @ design.T
        weights = candidate_weights[
            np.argmin(np.logaddexp(0, logits) @ trials - logits @ targets)
        ]
    return [*weights.tolist(), float(floor)]


def _compute_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with `evidence`, which is null for documents without words."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bigrams, bounds = _encode_bigrams(batch["text"], model.expressions)
            codes, unique_idx = factorize(bigrams)
            log_probs = model.models.log_probabilities(bigrams[unique_idx])
            ordinary, toxic = np.logaddexp(
                log_probs, log_probs[::-1] + _LOG_QUOTING_ODDS
            )
            log_ratios = np.bincount(
                bounds_to_segment_ids(bounds), (toxic - ordinary)[codes], len(batch)
            )
            lengths = np.diff(bounds)
            evidence = pa.array(
                log_ratios / (lengths + _LENGTH_PRIOR), mask=lengths == 0
            )
            yield batch.drop_columns("text").append_column("evidence", evidence)

    schema = texts.drop("text").withColumn("evidence", lit(None).cast("double")).schema
    return map_batches(texts, score_batches, schema)


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _weighted_class_sums() -> list[Column]:
    return [(F.sum(name) / _FULL_WEIGHT).alias(name) for name in _CLASSES]


def _to_class_matrix(counts: pa.Table) -> np.ndarray:
    return np.array([counts[name].to_numpy() for name in _CLASSES])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted document frequency of each word and stem, by class."""
    for batch in slice_text_batches(batches, _COUNTING_BYTES):
        term_hashes, word_ids, bounds = _hash_words_and_stems(batch["text"])
        codes, unique_idx = factorize(term_hashes.ravel())
        word_doc_keys = _sorted_unique(
            word_ids * len(batch) + bounds_to_segment_ids(bounds)
        )
        term_offsets = codes.reshape(term_hashes.shape)[
            word_doc_keys // len(batch)
        ] * len(batch)
        term_ids, doc_idx = np.divmod(
            _sorted_unique(term_offsets + word_doc_keys[:, None] % len(batch)),
            len(batch),
        )
        yield _class_counts(term_hashes.ravel()[unique_idx], term_ids, batch, doc_idx)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], expressions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute weighted token bigram counts, by class."""
    for batch in slice_text_batches(batches):
        bigrams, bounds = _encode_bigrams(batch["text"], expressions)
        codes, unique_idx = factorize(bigrams)
        yield _class_counts(
            bigrams[unique_idx], codes, batch, bounds_to_segment_ids(bounds)
        )


def _class_counts(
    keys: np.ndarray, codes: np.ndarray, examples: pa.RecordBatch, rows: np.ndarray
) -> pa.RecordBatch:
    """Sum example weights by key and class, where `keys[codes[i]]` occurs in example `rows[i]`."""
    labels, weights = (examples[name].to_numpy()[rows] for name in ("toxic", "weight"))
    counts = np.bincount(codes * 2 + labels, weights, 2 * len(keys)).astype(np.int64)
    return pa.record_batch(
        {"key": keys, "ordinary": counts[0::2], "toxic": counts[1::2]}
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each distinct word and its stems, longest first, using the word hash for missing stems.

    Also returns the texts encoded as word ids, and the offsets of the document boundaries.
    """
    words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERICS)
    hash_spans = SpanHasher(words.data)
    hashes = hash_spans(words.starts, words.ends)
    codes, unique_idx = factorize(hashes)
    starts, ends, word_hashes = (
        column[unique_idx, None] for column in (words.starts, words.ends, hashes)
    )
    stem_ends = np.minimum(starts + _STEM_BYTES, ends)
    # Invert the hash bits so a stem does not collide with a word that has the same spelling.
    stem_hashes = np.where(
        stem_ends < ends, ~hash_spans(starts, stem_ends), word_hashes
    )
    return np.hstack([word_hashes, stem_hashes]).view(np.int64), codes, words.bounds


def _encode_bigrams(
    texts: pa.Array, expressions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode token bigrams as integer keys. Token 0 is both the OOV and the start-of-text token."""
    term_hashes, word_ids, bounds = _hash_words_and_stems(texts)
    vocab_idx = pc.index_in(term_hashes.ravel(), pa.array(expressions)).fill_null(-1)
    term_tokens = vocab_idx.to_numpy().reshape(term_hashes.shape).astype(np.int64) + 1
    tokens = term_tokens[np.arange(len(term_tokens)), (term_tokens > 0).argmax(axis=1)][
        word_ids
    ]
    prev_tokens = np.append(0, tokens)
    prev_tokens[bounds] = 0
    return prev_tokens[:-1] * (len(expressions) + 1) + tokens, bounds
