"""URL allow and block rules, matched in a single pass by a bit-parallel wildcard automaton.

Each URL is normalized to `.host#path`, and each rule to the glob `*.host#path*`. The globs are
concatenated into one bitmask, with a bit per character, and matched with the Shift-And algorithm of
Baeza-Yates and Gonnet (1992). A `*` adds a self-loop to a state. The mask spans as many 64-bit
words as needed, and matching is vectorized across URLs, one byte per step.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, regexp_extract, translate

from salesmix.llm.arrays import utf8_bytes
from salesmix.llm.documents import text_or_empty

Verdict = Literal["allow", "block"]

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# This character cannot appear in a host or path, and no wildcard matches it.
_SEPARATOR = "#"
_ANY_BYTE = np.arange(256) != ord(_SEPARATOR)
_CONTINUATION_BYTES = np.arange(256) >> 6 == 0b10

_STATE_WORDS_PER_STEP = 2**18


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all its subdomains.

    In `host` and `path`, `*` matches any sequence of characters and `?` any single character.
    """

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or _SEPARATOR in self.name
            or "/" in self.host
        ):
            raise ValueError(
                f"{self} needs a verdict of allow or block, and a plain host and path"
            )

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a rule such as `block example.org/ads/`."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The pattern that a prefix of the normalized URL must match."""
        return f"*.{self.host.translate(_ASCII_LOWER)}{_SEPARATOR}{self.path}"


class WildcardAutomaton:
    """Multi-pattern matcher that finds the first glob matching a prefix of each input string."""

    def __init__(self, globs: Sequence[str]) -> None:
        state_count = sum(len(glob.replace("*", "").encode()) + 1 for glob in globs)
        word_count = state_count // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, word_count), np.uint64)
        self._initial, self._final = np.zeros((2, word_count), np.uint64)
        self._glob_of_state = np.full(64 * word_count + 1, -1, np.int32)

        state = -1
        for glob_idx, glob in enumerate(globs):
            state += 1
            self._initial[state // 64] |= _state_bitmask(state)
            for byte in glob.encode():
                if byte == ord("*"):
                    self._stay[_ANY_BYTE, state // 64] |= _state_bitmask(state)
                    continue
                state += 1
                if byte == ord("?"):
                    self._enter[
                        _ANY_BYTE & ~_CONTINUATION_BYTES, state // 64
                    ] |= _state_bitmask(state)
                    self._stay[_CONTINUATION_BYTES, state // 64] |= _state_bitmask(
                        state
                    )
                else:
                    self._enter[byte, state // 64] |= _state_bitmask(state)
            self._final[state // 64] |= _state_bitmask(state)
            self._glob_of_state[state] = glob_idx

    def first_matches(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each string, or -1 if none matches."""
        data, bounds = utf8_bytes(strings)
        batch_size = max(1, _STATE_WORDS_PER_STEP // len(self._final))
        glob_indices = np.empty(len(strings), np.int32)
        for start in range(0, len(strings), batch_size):
            accepted = (
                self._run(data, bounds[start : start + batch_size + 1]) & self._final
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            state = np.where(
                bits != 0, 64 * word_idx + np.bitwise_count(~bits & (bits - 1)), -1
            )
            glob_indices[start : start + batch_size] = self._glob_of_state[state]
        return glob_indices

    def _run(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each string's visited states, stopping early for strings with no active state."""
        rows = np.arange(len(bounds) - 1)
        cursor = bounds[:-1]
        states = np.tile(self._initial, (len(rows), 1))
        visited = states.copy()
        while (active := (cursor < bounds[rows + 1]) & states.any(axis=1)).any():
            rows = rows[active]
            cursor = cursor[active]
            states = states[active]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            states = (
                shifted & self._enter[data[cursor]] | states & self._stay[data[cursor]]
            )
            visited[rows] |= states
            cursor = cursor + 1
        return visited


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` and `verdict` columns based on each row's `url`.

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The
    path extends from there to the next `?` or `#`. Both are empty if the URL is null or has no
    `://`. The longest matching rule takes precedence; ties prefer block rules, then input order.
    If no rule matches, `rule` is null and the verdict is `default`. Rows are evaluated
    independently, so there is no shuffle, duplicates are kept, and empty input gives empty output.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
    )
    automaton = WildcardAutomaton([rule.glob for rule in ranked_rules])
    outcomes = pa.array(
        [(None, default), *((rule.name, rule.verdict) for rule in ranked_rules)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(normalized_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(normalized_urls) + 1)

    host = translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    outcome = match_rules(concat(lit("."), "host", lit(_SEPARATOR), "path"))
    return pages.withColumns({"host": host, "path": _extract_url_part(2)}).withColumns(
        {"rule": outcome["rule"], "verdict": outcome["verdict"]}
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
