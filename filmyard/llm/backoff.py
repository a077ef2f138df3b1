"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al. 2003).

A state is a history of fewer than ``order`` tokens, and a seen n-gram is an arc from its history.
A token without an arc backs off along failure arcs to shorter histories, adding their weights.

Smoothing has two stages (Zhai and Lafferty 2002): the next lower order serves as a Dirichlet prior,
and is then interpolated with a fixed weight. This requires only counts, so any part of the
automaton can be built from the counts of its own n-grams, and no task has to load the full model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from filmyard.llm.batches import mix64

# End-of-text token. As a history, it also marks the start of the next text.
END_TOKEN = 0
# The lowest bits of an n-gram's key store its length; key 0 is the empty history.
LENGTH_MASK = np.uint64(7)
ROOT_STATE = 0
LANE_TOKENS = 256


@dataclass(frozen=True)
class SmoothingConfig:
    """Maximum n-gram order, and the smoothing weights given to the next lower order."""

    order: int = 2
    prior_tokens: float = 100.0
    backoff_share: float = 0.1

    def __post_init__(self):
        if not 1 <= self.order <= LENGTH_MASK:
            raise ValueError(f"the order must lie between 1 and {LENGTH_MASK}")
        if self.prior_tokens <= 0 or not 0 <= self.backoff_share < 1:
            raise ValueError("the prior must be positive and the backoff share below 1")


def extend_ngram_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their history keys and last tokens."""
    return (
        mix64(mix64(histories) + tokens) & ~LENGTH_MASK | (histories & LENGTH_MASK) + 1
    )


def iter_ngram_keys(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the keys of the n-grams ending at each token.

    Every text in ``tokens`` must end with ``END_TOKEN``. The key is 0 near the start of a text,
    where no n-gram of that length exists.
    """
    keys = extend_ngram_keys(np.zeros_like(tokens), tokens)
    yield keys
    for length in range(2, order + 1):
        histories = np.roll(keys, 1)
        exists = (histories != 0) & ((length == 2) | (np.roll(tokens, 1) != END_TOKEN))
        keys = np.where(exists, extend_ngram_keys(histories, tokens), 0)
        yield keys


def count_ngrams(tokens: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram keys and their counts for texts ending in ``END_TOKEN``."""
    keys = np.concatenate(list(iter_ngram_keys(tokens, order)))
    return np.unique(keys[keys != 0], return_counts=True)


class BackoffAutomaton:
    """The part of a model's automaton that is reachable from the given texts.

    ``counts`` are the training counts of the texts' n-grams, in ``count_ngrams`` order. N-gram ids
    start at 1 and follow that order. A seen n-gram's id identifies its arc, and also its state if
    it can be a history. Unigrams use add-one smoothing, so ``unigram_total`` is the number of
    training tokens, plus the vocabulary size, plus one for all out-of-vocabulary words.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        unigram_total: int,
        smoothing: SmoothingConfig,
    ):
        self._order = smoothing.order
        self._unknown_weight = -math.log10(unigram_total)
        self._keys, ngram_ids = np.unique(
            np.concatenate(
                [np.zeros(1, np.uint64), *iter_ngram_keys(tokens, smoothing.order)]
            ),
            return_inverse=True,
        )
        ngram_ids = ngram_ids[1:].astype(np.int32).reshape(smoothing.order, -1)
        self._counts = np.concatenate(([0], counts))
        self.unigram_counts = self._counts[ngram_ids[0]]

        count_scales = (1 - smoothing.backoff_share) / (
            self._counts + smoothing.prior_tokens
        )
        backoff_weights = 1 - self._counts * count_scales
        probabilities = (self._counts + 1) / unigram_total
        self._failures = np.full(len(self._keys), ROOT_STATE, np.int32)
        self._targets = np.full(len(self._keys), ROOT_STATE, np.int32)
        if smoothing.order > 1:
            self._targets[ngram_ids[0]] = ngram_ids[0]
        for length in range(2, smoothing.order + 1):
            positions = np.flatnonzero(ngram_ids[length - 1])
            arcs = ngram_ids[length - 1, positions]
            lower_order_ids = ngram_ids[length - 2]
            histories = lower_order_ids[positions - 1]
            suffixes = lower_order_ids[positions]
            probabilities[arcs] = (
                self._counts[arcs] * count_scales[histories]
                + backoff_weights[histories] * probabilities[suffixes]
            )
            is_state = (tokens[positions] != END_TOKEN) & (length < smoothing.order)
            self._targets[arcs] = np.where(is_state, arcs, self._targets[suffixes])
            self._failures[arcs] = suffixes
        self._weights = np.log10(probabilities)
        self._failure_weights = np.log10(backoff_weights)

    def _arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Look up the outgoing arc for each state and token, or 0 if there is none."""
        keys = extend_ngram_keys(self._keys[states], tokens)
        arcs = self._keys.searchsorted(keys, "right") - 1
        return np.where((self._keys[arcs] == keys) & (self._counts[arcs] > 0), arcs, 0)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and summed log10 weights."""
        states, weights = states.copy(), np.zeros(len(states))
        arcs = self._arcs(states, tokens)
        while len(unmatched := np.flatnonzero((arcs == 0) & (states != ROOT_STATE))):
            weights[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failures[states[unmatched]]
            arcs[unmatched] = self._arcs(states[unmatched], tokens[unmatched])
        weights += np.where(arcs > 0, self._weights[arcs], self._unknown_weight)
        return self._targets[arcs], weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in a single left-to-right pass.

        Tokens are split into lanes that advance in lockstep. A state depends on fewer than
        ``order`` tokens, so each lane recovers its exact initial state from the preceding tokens.
        """
        n_context = self._order - 1
        padded = np.pad(
            tokens, (n_context, -len(tokens) % LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, n_context + LANE_TOKENS
        )
        lanes = lanes[::LANE_TOKENS]
        states = np.full(len(lanes), ROOT_STATE)
        weights = np.empty(lanes.shape)
        for position, step_tokens in enumerate(lanes.T):
            states, weights[:, position] = self.step(states, step_tokens)
        return weights[:, n_context:].ravel()[: len(tokens)]
