"""Count the BPE tokens of every prefix of a word using dynamic programming. Runs on executors.

Removing the last token from a byte-pair encoding leaves the encoding of a shorter prefix, so

    count(prefix) = count(prefix without its last token) + 1,

and the last token can be derived from the last tokens of shorter prefixes. Each character extends
the state of an earlier prefix, so the cost is linear in word length and no prefix is ever encoded.

Most words are *plain*: short, with no combining marks, apostrophes or special tokens. These take a
vectorized path, one byte position at a time. The rest use a scalar version of the same algorithm.
"""

from __future__ import annotations

import json
import os.path
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmix.llm.arrays import lengths_to_bounds, to_list_array, bounds_to_segment_ids
from salesmix.llm.tokenizing import CONTRACTIONS

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_CONTRACTION_PREFIXES = {contraction[:2] for contraction in CONTRACTIONS}
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 2**19
_MAX_PLAIN_WORD_LENGTH = 128

# Prefix state: (token count, count before the last pre-token, that pre-token's character class,
# history, pending contraction). The history holds (last token, count) for the pre-token's prefixes,
# longest first, without the end-of-word suffix. The pending contraction holds the partial match
# and the token count before it.
_State = tuple[int, int, int, tuple[tuple[int, int], ...], tuple[str, int] | None]


class _CharacterInfo(NamedTuple):
    """Normalization, character class and byte-level token IDs for one character."""

    normalised: str
    combines: bool
    kind: int
    inner_tokens: list[int]
    final_token: int


_NOT_PLAIN = _CharacterInfo("", False, _SPACE, [], _NO_TOKEN)


class PrefixCounter:
    """Computes prefix token counts for a word-end BPE tokenizer. Fastest on sorted words."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._suffix = config["model"]["end_of_word_suffix"]
        self._contractions = {
            c: len(self._tokenizer.model.tokenize(c)) for c in CONTRACTIONS
        }
        self._read_merges(config["model"])
        self._characters: dict[str, _CharacterInfo] = {}
        self._grown: dict[int, int] = {}
        self._word = ""
        self._states = [_piece_boundary_state(0)]
        self._clusters = [(0, "")]

    def steps(self, words: pa.Array) -> pa.ListArray:
        """Return the token count delta at each character of each word."""
        texts = words.to_pylist()
        bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy())
        code_points = pa.array(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"))
        encoded = code_points.dictionary_encode()
        word_idx = bounds_to_segment_ids(bounds)
        alphabet = [self._if_plain(chr(cp)) for cp in encoded.dictionary.to_pylist()]
        codes = encoded.indices.to_numpy()
        is_plain = np.diff(bounds) <= _MAX_PLAIN_WORD_LENGTH
        is_plain[
            word_idx[np.array([c is _NOT_PLAIN for c in alphabet], bool)[codes]]
        ] = False

        deltas = np.empty(len(word_idx), np.int32)
        plain_mask = is_plain[word_idx]
        if plain_mask.any():
            deltas[plain_mask] = self._plain_steps(
                alphabet, codes[plain_mask], word_idx[plain_mask]
            )
        for i in np.flatnonzero(~is_plain):
            deltas[bounds[i] : bounds[i + 1]] = np.diff(self.counts(texts[i]))
        return to_list_array(deltas, bounds)

    def counts(self, word: str) -> list[int]:
        """Return the token count of `word[:i]` for each i from 0 through `len(word)`."""
        states, clusters = self._states, self._clusters
        common_length = len(os.path.commonprefix([word, self._word]))
        del states[common_length + 1 :], clusters[common_length + 1 :]
        self._word = word
        for end in range(common_length + 1, len(word) + 1):
            if word.endswith(self._specials, 0, end):
                special_length = max(
                    len(s) for s in self._specials if word.endswith(s, 0, end)
                )
                states.append(
                    _piece_boundary_state(states[end - special_length][0] + 1)
                )
                clusters.append((end, ""))
                continue
            char_info = self._characters.get(word[end - 1]) or self._probe(
                word[end - 1]
            )
            if char_info.combines:
                state, new_chars = self._recombine(end)
            else:
                state, new_chars = states[-1], char_info.normalised
                clusters.append((end - 1, new_chars))
            for normalized_char in new_chars:
                state = self._extend(state, normalized_char)
            states.append(state)
        return [state[0] for state in states]

    def _if_plain(self, char: str) -> _CharacterInfo:
        """Return info for the normalized `char`, or `_NOT_PLAIN` if it needs the scalar path."""
        raw_info = self._characters.get(char) or self._probe(char)
        may_start_special = raw_info.normalised == "'" or any(
            s[0] == char for s in self._specials
        )
        if may_start_special or raw_info.combines or len(raw_info.normalised) != 1:
            return _NOT_PLAIN
        char_info = self._characters.get(raw_info.normalised) or self._probe(
            raw_info.normalised
        )
        return _NOT_PLAIN if char_info.kind == _SPACE else char_info

    def _plain_steps(
        self, alphabet: list[_CharacterInfo], codes: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Compute deltas for all pre-tokens at once. `codes` and `word_idx` are per character."""
        kinds = np.array([c.kind for c in alphabet])[codes]
        starts_pretoken = (np.diff(word_idx, prepend=-1) > 0) | (
            np.diff(kinds, prepend=_SPACE) != 0
        )
        starts_pretoken |= kinds == _DIGIT
        byte_tokens = pa.array(
            [c.inner_tokens for c in alphabet], pa.list_(pa.int64())
        ).take(codes)
        last_tokens = np.array(byte_tokens.flatten())
        offsets = byte_tokens.offsets.to_numpy()
        starts = offsets[:-1][starts_pretoken]
        counts = np.ones(len(last_tokens), np.int32)
        local_offsets = np.arange(len(last_tokens)) - np.repeat(
            starts, np.diff(starts, append=len(last_tokens))
        )

        def merge_left(
            positions: np.ndarray, tokens: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            totals = np.ones(len(positions), np.int32)
            active = np.flatnonzero(local_offsets[positions])
            while len(active):
                left = positions[active] - self._length_table[tokens[active]]
                merged = self._first_merges(last_tokens[left], tokens[active])
                is_done = merged == _NO_TOKEN
                totals[active[is_done]] += counts[left[is_done]]
                active = active[~is_done]
                merged = merged[~is_done]
                tokens[active] = merged
                active = active[
                    self._length_table[merged] <= local_offsets[positions[active]]
                ]
            return tokens, totals

        positions, has_next = starts, np.append(local_offsets[1:] > 0, False)
        while len(positions := positions[has_next[positions]] + 1):
            last_tokens[positions], counts[positions] = merge_left(
                positions, last_tokens[positions]
            )
        _, totals = merge_left(
            offsets[1:] - 1, np.array([c.final_token for c in alphabet])[codes]
        )
        return np.where(starts_pretoken, totals, np.diff(totals, prepend=0))

    def _first_merges(self, left: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = pa.array(left << 32 | tokens).dictionary_encode()
        merge_cache = self._grown
        merged = [
            (
                merge_cache[pair]
                if pair in merge_cache
                else self._first_merge(*divmod(pair, 2**32))
            )
            for pair in pairs.dictionary.to_numpy().tolist()
        ]
        return np.array(merged)[pairs.indices.to_numpy()]

    def _recombine(self, end: int) -> tuple[_State, str]:
        """Add a combining mark to the last cluster. Return the base state and text to append."""
        start, old_text = self._clusters[-1]
        new_text = self._tokenizer.normalizer.normalize_str(self._word[start:end])
        self._clusters.append((start, new_text))
        if new_text.startswith(old_text):
            return self._states[-1], new_text[len(old_text) :]
        return self._states[start], new_text

    def _extend(self, state: _State, normalized_char: str) -> _State:
        total, base_count, kind, history, contraction = state
        char_info = self._characters.get(normalized_char) or self._probe(
            normalized_char
        )
        if contraction:
            text = contraction[0] + normalized_char
            if text in self._contractions:
                return _piece_boundary_state(contraction[1] + self._contractions[text])
            contraction = (
                (text, contraction[1]) if text in _CONTRACTION_PREFIXES else None
            )
        if char_info.kind == _SPACE:
            return _piece_boundary_state(total)
        if char_info.kind != kind or kind == _DIGIT:
            base_count, history = total, ()
            contraction = ("'", total) if normalized_char == "'" else contraction
        for token in char_info.inner_tokens:
            prev_history = history
            history = (self._last_token(prev_history, token),) + prev_history[
                : self._longest
            ]
        total = base_count + self._last_token(prev_history, char_info.final_token)[1]
        return total, base_count, char_info.kind, history, contraction

    def _last_token(
        self, history: tuple[tuple[int, int], ...], token: int
    ) -> tuple[int, int]:
        """Return a pre-token's last token and count after appending the single-byte `token`."""
        merge_cache = self._grown
        lengths = self._lengths
        token_length = 1
        while token_length <= len(history):
            left, count = history[token_length - 1]
            merged = merge_cache.get(left << 32 | token)
            if merged is None:
                merged = self._first_merge(left, token)
            if merged == _NO_TOKEN:
                return token, count + 1
            token, token_length = merged, lengths[merged]
        return token, 1

    def _first_merge(self, left: int, token: int) -> int:
        """Find the first merge of `token` with `left` or a node on its merge tree's right spine.

        A node is only available until an earlier-ranked merge consumes it.
        """
        result = _NO_TOKEN
        node = left
        parent_rank = len(self._merges)
        while node != _NO_TOKEN:
            merged = self._merges.get((node, token))
            if merged is not None and self._ranks[merged] < parent_rank:
                result = merged
            node, parent_rank = self._right_parts[node], self._ranks[node]
        if len(self._grown) >= _PAIR_CACHE_SIZE:
            self._grown.clear()
        self._grown[left << 32 | token] = result
        return result

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        size = max(model["vocab"].values()) + 1
        self._merges: dict[tuple[int, int], int] = {}
        self._ranks, self._right_parts, self._lengths = (
            [-1] * size,
            [_NO_TOKEN] * size,
            [1] * size,
        )
        seen_tokens = set()
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[parts[0]]
            right = vocab[parts[1]]
            merged = vocab["".join(parts)]
            if merged in seen_tokens:
                raise ValueError(
                    "each token must come from one merge, before any that uses it"
                )
            seen_tokens.update((left, right, merged))
            self._merges[left, right] = merged
            self._ranks[merged], self._right_parts[merged] = rank, right
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
        self._longest, self._length_table = max(self._lengths), np.array(self._lengths)

    def _probe(self, char: str) -> _CharacterInfo:
        """Classify and cache a character using the tokenizer itself, to match its Unicode tables."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        symbols = "".join(pretoken for pretoken, _ in pre_tokenize(char))
        if not symbols:
            kind = _SPACE
        elif len(pre_tokenize(char + char)) == 2:
            kind = _DIGIT
        else:
            kind = _LETTER if len(pre_tokenize("a" + char)) == 1 else _OTHER
        self._characters[char] = _CharacterInfo(
            normalised=self._tokenizer.normalizer.normalize_str(char),
            # Combining marks and Hangul vowel and final jamo may compose with preceding characters.
            combines=unicodedata.category(char)[0] == "M"
            or 0x1160 <= ord(char) <= 0x11FF,
            kind=kind,
            inner_tokens=[self._tokenizer.token_to_id(symbol) for symbol in symbols],
            final_token=self._tokenizer.token_to_id(symbols[-1:] + self._suffix),
        )
        return self._characters[char]


@lru_cache(maxsize=1)
def open_counter(tokenizer_json: str) -> PrefixCounter:
    """Return a cached counter, reused by successive tasks in the same worker process."""
    return PrefixCounter(tokenizer_json)


def _piece_boundary_state(total: int) -> _State:
    return total, total, _SPACE, (), None
