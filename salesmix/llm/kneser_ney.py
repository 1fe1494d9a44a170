"""Per-class interpolated Kneser-Ney bigram models with a shared backoff distribution."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ClassModels:
    """Bigram models stored as arrays with one row per class.

        P(token | previous) = pair_shares[previous, token] + leftovers[previous] * backoff[token]

    `pairs` holds the known bigrams, encoded as `previous * vocab_size + token`, in ascending order,
    followed by a sentinel larger than any of them.
    """

    pairs: np.ndarray
    pair_shares: np.ndarray
    leftovers: np.ndarray
    backoff: np.ndarray

    @classmethod
    def estimate(
        cls,
        pairs: np.ndarray,
        pair_counts: np.ndarray,
        context_counts: np.ndarray,
        continuations: np.ndarray,
        discount: float,
    ) -> ClassModels:
        """Estimate the models from count arrays with one row per class.

        `context_counts` is how often each token precedes another, and `continuations` is how many
        distinct tokens each one follows. Probability mass discounted from a class's bigrams goes to
        its continuation distribution, as does the full count of any bigram omitted from `pairs`.
        Mass discounted from that distribution goes to the continuations pooled over all classes. A
        token unseen in one class therefore still has a nonzero probability there, which grows with
        its continuation counts in the other classes.
        """
        vocab_size = context_counts.shape[1]
        pooled = continuations.sum(axis=0) + 1.0
        class_probs = _discounted_probabilities(
            continuations, continuations.sum(axis=1, keepdims=True), discount
        )
        backoff = (
            class_probs
            + (1 - class_probs.sum(axis=1, keepdims=True)) * pooled / pooled.sum()
        )

        order = np.argsort(pairs)
        previous = pairs[order] // vocab_size
        pair_probs = _discounted_probabilities(
            pair_counts[:, order], context_counts[:, previous], discount
        )
        backoff_weights = np.array(
            [1 - np.bincount(previous, row, vocab_size) for row in pair_probs]
        )
        padded_pairs = np.append(pairs[order], vocab_size**2)
        return cls(
            padded_pairs, np.pad(pair_probs, [(0, 0), (0, 1)]), backoff_weights, backoff
        )

    def log_probabilities(self, pairs: np.ndarray) -> np.ndarray:
        """Return log P(token | previous) for encoded bigrams, with one row per class."""
        previous, tokens = np.divmod(pairs, self.backoff.shape[1])
        indices = np.searchsorted(self.pairs, pairs)
        pair_probs = self.pair_shares[:, indices] * (self.pairs[indices] == pairs)
        return np.log(
            pair_probs + self.leftovers[:, previous] * self.backoff[:, tokens]
        )


def _discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    return np.maximum(counts - discount, 0) / np.maximum(totals, 1)
