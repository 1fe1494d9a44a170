"""Split documents into chunks of token IDs, and assemble packed chunks into training sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from salesmix.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    slice_text_batches,
)
from salesmix.llm.documents import select_texts
from salesmix.llm.tokenizing import expand_words, is_word_end_bpe
from salesmix.llm.word_encoder import WordEncoder, load_tokenizer
from salesmix.llm.workers import map_batches

_ID_TYPE = np.dtype("<u4")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit
    integers). `tokenizer_json` is the content of any `tokenizers` file. Null text is treated as
    empty and produces one chunk of length 1. Duplicate rows and null document IDs are preserved.
    """
    encode = _encode_by_word if is_word_end_bpe(tokenizer_json) else _encode_by_text

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in encode(batches, tokenizer_json):
            ids_with_eos = np.insert(token_ids.astype(_ID_TYPE), bounds[1:], eos_id)
            yield _build_piece_batch(
                batch["doc_id"], ids_with_eos, np.diff(bounds) + 1, max_tokens
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs), chunk_batches, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the chunks assigned by `packing.pack_best_fit` into one row per sequence.

    Returns `sequence_id`, `length`, `ids`, and the `doc_ids` and `offsets` of the chunks in order.
    """
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _encode_by_text(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    encoder = load_tokenizer(tokenizer_json)
    for batch in slice_text_batches(batches):
        encoded = [
            encoder.encode(t, add_special_tokens=False).ids
            for t in batch["text"].tolist()
        ]
        token_ids = pa.array(encoded, pa.list_(pa.uint32()))
        yield batch, token_ids.values.to_numpy(), token_ids.offsets.to_numpy()


def _encode_by_word(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    return expand_words(batches, WordEncoder(tokenizer_json).encode)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_bounds = lengths_to_bounds(-(-doc_lengths // max_tokens))
    doc_idx = bounds_to_segment_ids(chunk_bounds)
    chunk_idx = np.arange(len(doc_idx)) - chunk_bounds[doc_idx]
    chunk_lengths = np.minimum(
        doc_lengths[doc_idx] - chunk_idx * max_tokens, max_tokens
    )
    byte_offsets = (lengths_to_bounds(chunk_lengths) * _ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
