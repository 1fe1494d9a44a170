"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Subwords are byte n-grams (n = 2 to 4) of a lowercased word padded with a space on each side. Shards
are trained in parallel with stochastic gradient descent (SGD), and their weights are averaged.

A fifth of the examples is held out to calibrate the scores and choose the rejection threshold.
Texts made up mostly of unseen subwords, such as those in an unknown script, are also rejected.
Training and calibration use short snippets as well as full texts, so that a text of only a few
words gets an appropriately low score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from salesmix.llm.arrays import (
    NON_LETTERS,
    lengths_to_bounds,
    factorize,
    matrix_to_list_array,
    mix_hash64,
    bounds_to_segment_ids,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from salesmix.llm.documents import select_texts
from salesmix.session import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_SUBWORD_LENGTH = 4
_SNIPPET_WORDS = (1, 2, 4, 8, 16, 32)
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    The model learns the `max_languages` most frequent labels, each from a hash sample of about
    `examples_per_language` full texts. In each of the `averagings` rounds, every shard trains for
    `epochs` epochs before the weights are averaged. `precision` is the fraction of accepted
    predictions that must be correct on the calibration texts and snippets.
    """

    examples_per_language: int = 1000
    max_languages: int = 256
    bucket_bits: int = 17
    dimensions: int = 16
    shards: int = 4
    averagings: int = 2
    epochs: int = 2
    learning_rate: float = 0.2
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Model weights, a mask of the buckets `seen` in training, and calibration parameters.

    Logits are scaled by `sharpness * n / (n + half_evidence)`, where n counts the seen subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_score: float = 0.5
    min_familiar: float = 0.5


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on `text` and `lang`, skipping duplicates, unlabeled rows and texts with no letters.

    If there are no examples, the model has no languages and labels every text as undetermined.
    """
    labeled = select_texts(docs, col("lang").cast("string")).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    ranked_langs = labeled.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = dict(sorted(ranked_langs.take(settings.max_languages)))
    model = _init_model(tuple(lang_counts), settings)
    if not lang_counts:
        return model

    examples = materialize(_sample_examples(labeled, lang_counts, settings))
    for round_idx in range(settings.averagings):
        model = _train_and_average(
            examples.filter("NOT held_back"), model, settings, round_idx
        )
    return _calibrate_model(model, examples.filter("held_back"), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for every row, including duplicates.

    `lang_pred` is the most likely language, even if rejected, with ties broken alphabetically. A
    text that is null or has no letters is labeled `und`, scores 0 and is rejected.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _build_bucket_table(model)
        labels = np.array([*model.languages, UNDETERMINED])
        for batch in slice_text_batches(batches):
            sums = _sum_over_subwords(batch["text"], table)
            decidable = batch["decidable"].to_numpy(zero_copy_only=False)
            probs = _calibrated_probabilities(
                sums, model.sharpness, model.half_evidence
            )
            score = probs.max(axis=1) * decidable
            accepted = (score >= model.min_score) & (
                _seen_subword_ratio(sums) >= model.min_familiar
            )
            predicted = labels[np.where(decidable, probs.argmax(axis=1), -1)]
            columns = {
                "lang_pred": predicted,
                "score": score,
                "rejected": ~(accepted & decidable),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    decidable = col("text").rlike(_LETTER) & lit(bool(model.languages))
    texts = select_texts(docs).withColumn("decidable", decidable)
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return texts.mapInArrow(predict_batches, schema)


def _init_model(
    languages: tuple[str, ...], settings: LanguageSettings
) -> LanguageModel:
    bucket_count = 2**settings.bucket_bits
    shape = (settings.dimensions, max(1, len(languages)))
    output = np.random.default_rng(settings.seed).normal(
        0, settings.dimensions**-0.5, shape
    )
    embeddings = np.zeros((bucket_count, settings.dimensions), np.float32)
    return LanguageModel(
        languages, embeddings, output.astype(np.float32), np.zeros(bucket_count, bool)
    )


def _sample_examples(
    labeled: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample examples and flag the holdout set. Very rare languages get no holdout examples."""
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    doc_count = get(lit(list(lang_counts.values())), "label")
    sample_key = pmod(xxhash64("text", lit(settings.seed)), doc_count)
    return (
        labeled.select(label.alias("label"), "text")
        .filter(sample_key < settings.examples_per_language)
        .distinct()
        .withColumn("draw", shiftrightunsigned(xxhash64("label", "text"), 1))
        .withColumn(
            "held_back", (col("draw") % _CALIBRATION_SHARE == 0) & (doc_count >= 10)
        )
    )


def _train_and_average(
    examples: DataFrame,
    model: LanguageModel,
    settings: LanguageSettings,
    round_idx: int,
) -> LanguageModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        return _run_sgd(shard.sort_by("draw"), model, settings, round_idx)

    schema = "shard bigint, buckets array<bigint>, embeddings array<float>, output array<float>"
    shards = examples.withColumn("shard", shiftright("draw", 8) % settings.shards)
    trained = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .toArrow()
        .sort_by("shard")
    )
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    seen = model.seen.copy()
    for row in range(len(trained)):
        buckets, shard_embeddings, shard_output = (
            trained[name][row].values.to_numpy()
            for name in ("buckets", "embeddings", "output")
        )
        delta = shard_embeddings.reshape(len(buckets), -1) - model.embeddings[buckets]
        embeddings[buckets] += delta / len(trained)
        output += (shard_output.reshape(output.shape) - model.output) / len(trained)
        seen[buckets] = True
    return replace(model, embeddings=embeddings, output=output, seen=seen)


def _run_sgd(
    shard: pa.Table, model: LanguageModel, settings: LanguageSettings, round_idx: int
) -> pa.Table:
    """Run SGD on one shard. The learning rate decays linearly to 0 across all rounds."""
    rng = np.random.default_rng([settings.seed, round_idx, shard["shard"][0].as_py()])
    examples = [
        (label, *_bag_of_subwords(variant, len(model.seen)))
        for label, text in zip(shard["label"].to_pylist(), shard["text"].to_pylist())
        for variant in (text, _snippet(text, rng))
    ]
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    seen = np.zeros_like(model.seen)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, example_idx in enumerate(order):
        label, buckets, freqs = examples[example_idx]
        lr = settings.learning_rate * (
            1 - (round_idx + step / len(order)) / settings.averagings
        )
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        # Scale the update so the mean embedding moves by the same step regardless of text length.
        embeddings[buckets] = vectors - lr * np.outer(
            freqs / (freqs @ freqs), output @ error
        )
        output -= lr * np.outer(hidden, error)
        seen[buckets] = True
    weights = {
        "buckets": np.flatnonzero(seen),
        "embeddings": embeddings[seen],
        "output": output,
    }
    columns = {
        name: matrix_to_list_array(values.reshape(1, -1))
        for name, values in weights.items()
    }
    return pa.table({"shard": shard["shard"][:1], **columns})


def _calibrate_model(
    model: LanguageModel, holdout: DataFrame, settings: LanguageSettings
) -> LanguageModel:
    """Fit the logit scale by maximum likelihood, then choose the rejection thresholds."""
    measure = partial(_measure_with_snippets, table=_build_bucket_table(model))
    measured = holdout.mapInArrow(
        measure, "draw bigint, label int, sums array<double>"
    ).toArrow()
    if not len(measured):
        return model
    measured = measured.sort_by("draw")
    labels = measured["label"].to_numpy()
    sums = pc.list_flatten(measured["sums"]).to_numpy().reshape(len(labels), -1)
    # Label smoothing keeps the scale finite when every calibration text is classified correctly.
    targets = np.eye(len(model.languages))[labels] + 1 / (
        len(labels) * len(model.languages)
    )

    def cross_entropy(params: tuple[float, float]) -> float:
        return -(
            targets * np.log(_calibrated_probabilities(sums, *params) + 1e-300)
        ).sum()

    param_grid = [(2 ** (a / 2), 2.0**b) for a in range(-4, 13) for b in range(9)]
    sharpness, half_evidence = min(param_grid, key=cross_entropy)

    probs = _calibrated_probabilities(sums, sharpness, half_evidence)
    by_score = np.argsort(-probs.max(axis=1), kind="stable")
    num_correct = np.cumsum((probs.argmax(axis=1) == labels)[by_score])
    valid_cutoffs = by_score[
        num_correct >= settings.precision * np.arange(1, len(labels) + 1)
    ]
    return replace(
        model,
        sharpness=sharpness,
        half_evidence=half_evidence,
        min_score=max(0.5, probs[valid_cutoffs].max(axis=1).min(initial=1.0)),
        min_familiar=np.median(_seen_subword_ratio(sums)) / 2,
    )


def _measure_with_snippets(
    batches: Iterator[pa.RecordBatch], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rngs = map(np.random.default_rng, batch["draw"].to_pylist())
        snippets = pa.array(map(_snippet, batch["text"].to_pylist(), rngs), pa.string())
        for texts in (batch["text"], snippets):
            sums = matrix_to_list_array(_sum_over_subwords(texts, table))
            yield batch.select(["draw", "label"]).append_column("sums", sums)


def _snippet(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + rng.choice(_SNIPPET_WORDS)])


def _build_bucket_table(model: LanguageModel) -> np.ndarray:
    """Build a lookup table with each bucket's logits, its seen flag and a constant 1 for counting.

    The model is linear, so a text's logits are the mean of its subwords' logits.
    """
    return np.vstack(
        [(model.embeddings @ model.output).T, model.seen, np.ones(len(model.seen))]
    )


def _calibrated_probabilities(
    sums: np.ndarray, sharpness: float, half_evidence: float
) -> np.ndarray:
    logits = sums[:, :-2] / np.maximum(sums[:, -1:], 1)
    seen_counts = sums[:, -2:-1]
    return _softmax(logits * sharpness * seen_counts / (seen_counts + half_evidence))


def _seen_subword_ratio(sums: np.ndarray) -> np.ndarray:
    return sums[:, -2] / np.maximum(sums[:, -1], 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sum_over_subwords(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum each row of the bucket lookup table over the subwords of each text."""
    buckets, subword_to_word, word_ids, bounds = _hash_subwords(texts, table.shape[1])
    text_ids = bounds_to_segment_ids(bounds)
    word_sums = (np.bincount(subword_to_word, row[buckets]) for row in table)
    return np.column_stack(
        [np.bincount(text_ids, row[word_ids], len(texts)) for row in word_sums]
    )


def _bag_of_subwords(text: str, bucket_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct subword buckets and their relative frequencies."""
    buckets, subword_to_word, word_ids, _ = _hash_subwords(
        pa.array([text]), bucket_count
    )
    codes, unique_idx = factorize(buckets)
    counts = np.bincount(codes, np.bincount(word_ids)[subword_to_word])
    return buckets[unique_idx], (counts / max(counts.sum(), 1)).astype(np.float32)


def _hash_subwords(texts: pa.Array, bucket_count: int) -> tuple[np.ndarray, ...]:
    """Hash the subwords of each distinct word in `texts`.

    Returns each subword's bucket, each subword's word ID, the texts encoded as word IDs, and the
    offsets that delimit the texts.
    """
    words = split_words(pc.utf8_lower(texts), NON_LETTERS)
    word_ids, unique_idx = factorize(words.hashes())
    starts = words.starts[unique_idx]
    lengths = (words.ends - words.starts)[unique_idx]
    offsets = lengths_to_bounds(lengths + 2)
    padded = np.full(offsets[-1], ord(" "), np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(starts, lengths)
    ]

    byte_to_word = bounds_to_segment_ids(offsets)
    ngrams = padded
    subwords = []
    subword_to_word = []
    for shift in range(1, _MAX_SUBWORD_LENGTH):
        ngrams = ngrams[:-1] << 8 | padded[shift:]
        within_word = byte_to_word[:-shift] == byte_to_word[shift:]
        subwords.append(ngrams[within_word])
        subword_to_word.append(byte_to_word[shift:][within_word])
    buckets = (mix_hash64(np.concatenate(subwords)) & (bucket_count - 1)).astype(
        np.intp
    )
    return buckets, np.concatenate(subword_to_word), word_ids, words.bounds
