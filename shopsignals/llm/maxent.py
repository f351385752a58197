"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

Each word maps to one of ``LEAVES`` leaves, predicted as a class, a subclass and a member, each with
a ``WIDTH``-way softmax. Each (context feature, class) pair hashes to one row of a fixed-size
weight table (Mikolov et al., 2011). The weights are log-space offsets to the unigram priors, so
an all-zero table is equivalent to the unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shopsignals.llm.batches import combine_hashes, concat_ranges

WIDTH, LEVELS = 16, 3
LEAVES = WIDTH**LEVELS
# Lookback distances for each context feature: the bigram, the trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_START_OF_TEXT = np.uint64(1)
_CLASS_STRIDE = 40503
_MAX_LOGIT = 30
_ONES = np.ones(WIDTH, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))


class Tokens(NamedTuple):
    """A token sequence, stored as one leaf per token and one row of context hashes per feature."""

    leaves: np.ndarray
    contexts: np.ndarray

    def batches(self) -> Iterator["Tokens"]:
        for start in range(0, len(self.leaves), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            yield Tokens(self.leaves[batch_slice], self.contexts[:, batch_slice])


class _LevelPrediction(NamedTuple):
    rows: np.ndarray
    taken: np.ndarray
    probabilities: np.ndarray


def context_hashes(hashes: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Hash each context feature at each token. Contexts never cross text boundaries."""
    positions = concat_ranges(np.zeros_like(text_lengths), text_lengths)
    distances = {distance for feature in FEATURES for distance in feature}
    lagged_hashes = {
        d: np.where(positions >= d, np.roll(hashes, d), _START_OF_TEXT)
        for d in distances
    }
    contexts = np.empty((len(FEATURES), len(hashes)), np.uint32)
    for feature_idx, feature in enumerate(FEATURES):
        state = np.uint64(feature_idx << 8)
        for distance in feature:
            state = combine_hashes(state, lagged_hashes[distance])
        contexts[feature_idx] = state >> np.uint64(32)
    return contexts


class Softmax:
    """Class-factored softmax over a hashed weight table.

    ``len(weights)`` must be a power of two. ``leaf_mass`` holds each leaf's unigram probability.
    """

    def __init__(self, weights: np.ndarray, leaf_mass: np.ndarray):
        self.weights, self._leaf_mass = weights, leaf_mass
        self._uses = np.zeros(len(weights), np.int32)
        masses = (
            leaf_mass.reshape(WIDTH**level, WIDTH, -1).sum(axis=2)
            for level in range(LEVELS)
        )
        self._odds = [mass.astype(np.float32) for mass in masses]

    def log10_gains(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 ratio of each token's in-context probability to its unigram baseline."""
        leaf_probs = [
            np.prod(
                [pred.probabilities.take(pred.taken) for pred in self._choices(batch)],
                0,
                np.float64,
            )
            for batch in tokens.batches()
        ]
        return np.log10(np.concatenate(leaf_probs) / self._leaf_mass[tokens.leaves])

    def learn(self, tokens: Tokens, learning_rate: float) -> None:
        """Run one pass of mini-batch gradient ascent on the log-likelihood.

        A row's step size decays with the square root of its prior update count, and with its count
        in the current batch so that a text repeating a single word cannot make it overshoot.
        """
        for batch in tokens.batches():
            for rows, target_indices, error in self._choices(batch):
                error.ravel()[target_indices] -= 1
                prior_counts = self._uses.take(rows)
                np.add.at(self._uses, rows.ravel(), np.ones(rows.size, np.int32))
                batch_counts = (self._uses.take(rows) - prior_counts).astype(np.float32)
                steps = -1 / (
                    1 / learning_rate
                    + np.sqrt(prior_counts, dtype=np.float32)
                    + batch_counts / 2
                )
                deltas = (steps[:, :, None] * error).reshape(-1, WIDTH)
                self._add(rows.ravel(), deltas, np.flatnonzero(batch_counts > 1))

    def _add(
        self, rows: np.ndarray, deltas: np.ndarray, duplicate_indices: np.ndarray
    ) -> None:
        """Apply ``deltas`` with whole-row writes. Only duplicate rows need the slower scatter-add.

        The scatter-add views pairs of weights as complex numbers to halve its operation count.
        """
        delta_pairs = deltas.take(duplicate_indices, axis=0).view(np.complex64)
        deltas[duplicate_indices] = 0
        deltas += self.weights.take(rows, axis=0)
        self.weights.view(_ROW_DTYPE).put(rows, deltas.view(_ROW_DTYPE))
        flat_indices = rows[duplicate_indices, None] * delta_pairs.shape[1] + np.arange(
            delta_pairs.shape[1]
        )
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            flat_indices.ravel(),
            delta_pairs.ravel(),
        )

    def _choices(self, batch: Tokens) -> Iterator[_LevelPrediction]:
        """Yield the active weight rows, flat target indices and softmax probabilities per level."""
        token_offsets = np.arange(len(batch.leaves)) * WIDTH
        for level, priors in enumerate(self._odds):
            parents, targets = np.divmod(
                batch.leaves // WIDTH ** (LEVELS - level - 1), WIDTH
            )
            class_offsets = (parents * LEVELS + level) * _CLASS_STRIDE
            rows = (batch.contexts + class_offsets) & (len(self.weights) - 1)
            scores = self.weights.take(rows, axis=0).sum(axis=0)
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            scores *= priors.take(parents, axis=0)
            scores /= (scores @ _ONES)[:, None]
            yield _LevelPrediction(rows, token_offsets + targets, scores)
