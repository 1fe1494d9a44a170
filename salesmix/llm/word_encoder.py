"""Vectorised word encoding for a BPE tokenizer with an end-of-word suffix. Runs on executors.

The tokenizer spends most of its time on normalisation and pre-tokenization, which plain words
barely need. Plain words are therefore batch-encoded here; all others fall back to the tokenizer.
"""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmix.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
    utf8_bytes,
)

# A plain word is a short sequence of these letters with optional trailing punctuation. The letters
# are limited to ASCII, Latin-1 and Russian, which are stable across Unicode versions.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x410, 0x450)]))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PLAIN_WORD_BYTES = 64


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Batch encoder that produces the same token ids as the tokenizer, several times faster."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._inner, self._final = np.zeros((2, 256), np.int64)
        for char in _LETTERS + _PUNCTUATION:
            ((symbols, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(char)
            for byte, symbol in zip(char.encode(), symbols):
                self._inner[byte] = vocab[symbol]
                self._final[byte] = vocab[symbol + model["end_of_word_suffix"]]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(words).to_numpy() <= _PLAIN_WORD_BYTES
        encoded = [
            self._merge(words.filter(is_plain)),
            self._ask(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _ask(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_pylist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoded.word_ids, np.intp), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.uint32), lengths_to_bounds(token_counts)
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Run BPE on all words at once, applying each word's leftmost lowest-rank merge per pass.

        No merge starts with an end-of-word token, so merges never cross pre-token or word boundaries.
        """
        data, bounds = utf8_bytes(pc.utf8_lower(words))
        is_punctuation = np.isin(data, list(_PUNCTUATION.encode()))
        word_ids = bounds_to_segment_ids(bounds)
        is_pretoken_end = np.diff(2 * word_ids + is_punctuation, append=-1) != 0
        tokens = np.where(is_pretoken_end, self._final[data], self._inner[data])
        keep_mask = np.ones(len(data), bool)
        active_indices = np.arange(len(data))
        no_merge_rank = len(self._merged)
        while len(active_indices):
            active_tokens = tokens[active_indices]
            ranks = pc.index_in(
                active_tokens << 32 | np.roll(active_tokens, -1), self._pairs
            ).fill_null(no_merge_rank)
            candidates = ranks.to_numpy().astype(np.int64) << 32 | np.arange(
                len(active_indices)
            )
            word_starts = np.flatnonzero(np.diff(word_ids[active_indices], prepend=-1))
            best_rank, best_pos = np.divmod(
                np.minimum.reduceat(candidates, word_starts), 2**32
            )
            still_active = np.repeat(
                best_rank < no_merge_rank,
                np.diff(word_starts, append=len(active_tokens)),
            )
            has_merge = best_rank < no_merge_rank
            tokens[active_indices[best_pos[has_merge]]] = self._merged[
                best_rank[has_merge]
            ]
            keep_mask[active_indices[best_pos[has_merge] + 1]] = still_active[
                best_pos[has_merge] + 1
            ] = False
            active_indices = active_indices[still_active]
        return to_list_array(
            tokens[keep_mask].astype(np.uint32), lengths_to_bounds(keep_mask)[bounds]
        )
