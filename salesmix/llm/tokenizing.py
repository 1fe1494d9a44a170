"""Tokenizer file loading and shared helpers for token counting and encoding.

A word-end BPE tokenizer drops whitespace and never merges across it. A text's encoding is therefore
the concatenation of its words' encodings, so each distinct word only needs to be processed once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmix.llm.arrays import lengths_to_bounds, slice_text_batches

# The `tokenizers` settings that identify a lowercasing word-end BPE tokenizer.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Words are deduplicated within spans of about this many bytes.
_VOCABULARY_SPAN_BYTES = 2**25
_WORDS_PER_STEP = 2**15


def read_tokenizer(path: str, base_dir: str | None = None) -> str:
    """Read a `tokenizers` JSON file. Tasks receive its content, so executors do not need the file.

    A relative `path` is resolved against `base_dir`, which defaults to $TOKENIZER_DIR.
    """
    return Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )


def is_word_end_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is a supported lowercasing BPE with an end-of-word suffix."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(len(token["content"].split()) == 1 for token in config["added_tokens"])
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def expand_words(
    batches: Iterable[pa.RecordBatch], map_words: Callable[[pa.Array], pa.ListArray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Map each word in the `text` column to a list of values.

    `map_words` receives distinct words in sorted order. Yields each batch slice with the flattened
    values of its words and the offsets that delimit its texts.
    """
    for span in _group_vocabulary_spans(slice_text_batches(batches)):
        codes, word_bounds, vocabulary = _dictionary_encode_words(span)
        order = pc.sort_indices(vocabulary).to_numpy()
        index_chunks = np.split(
            order, range(_WORDS_PER_STEP, len(order), _WORDS_PER_STEP)
        )
        values = pa.concat_arrays(
            [map_words(vocabulary.take(indices)) for indices in index_chunks]
        )
        inverse_order = np.argsort(order)
        for batch, word_codes, bounds in zip(span, codes, word_bounds):
            word_values = values.take(inverse_order[word_codes])
            value_bounds = lengths_to_bounds(word_values.value_lengths().to_numpy())
            yield batch, word_values.flatten().to_numpy(), value_bounds[bounds]


def _group_vocabulary_spans(
    slices: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group slices that will share a vocabulary. The yielded list is cleared and reused."""
    span, span_bytes = [], 0
    for batch in slices:
        span.append(batch)
        span_bytes += batch.nbytes
        if span_bytes >= _VOCABULARY_SPAN_BYTES:
            yield span
            span.clear()
            span_bytes = 0
    if span:
        yield span


def _dictionary_encode_words(
    span: list[pa.RecordBatch],
) -> tuple[list[np.ndarray], list[np.ndarray], pa.Array]:
    """Dictionary-encode words against a shared vocabulary, splitting only one slice at a time."""
    encoded, bounds = [], []
    for batch in span:
        words = pc.ascii_split_whitespace(batch["text"])
        encoded.append(words.flatten().dictionary_encode())
        bounds.append(lengths_to_bounds(words.value_lengths().to_numpy()))
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    return (
        [chunk.indices.to_numpy() for chunk in encoded],
        bounds,
        encoded[0].dictionary,
    )
