"""One shard of a backoff language model, stored as a trie of Elias-Fano encoded levels.

Histories are stored most recent word first, so one traversal visits all lower-order histories.
Each history node points to its successors, the words observed after that history.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from roomtide.llm.arrays import offsets_to_parent_indices, run_offsets, segment_sums
from roomtide.llm.elias_fano import Level

# A cost is -log10(probability), quantised to one byte with this many steps per power of ten.
STEPS_PER_DECADE = 16


def quantise(probs: np.ndarray) -> np.ndarray:
    return np.rint(-STEPS_PER_DECADE * np.log10(probs)).clip(0, 255).astype(np.uint8)


@dataclass(frozen=True)
class TrieLevel:
    """Histories of one length with their backoff costs, and their successors with n-gram costs."""

    histories: Level
    successors: Level
    backoffs: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class NgramTrie:
    depths: tuple[TrieLevel, ...] = ()

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray], order: int) -> "NgramTrie":
        def read_trie_level() -> TrieLevel:
            levels = Level.from_arrays(arrays), Level.from_arrays(arrays)
            return TrieLevel(*levels, next(arrays), next(arrays))

        return cls(tuple(read_trie_level() for _ in range(order - 1)))

    def arrays(self) -> list[np.ndarray]:
        arrays = []
        for level in self.depths:
            arrays += level.histories.arrays() + level.successors.arrays()
            arrays += [level.backoffs, level.costs]
        return arrays

    def deepen(
        self,
        history: Sequence[np.ndarray],
        token_ids: np.ndarray,
        counts: np.ndarray,
        unigram_costs: np.ndarray,
        discounts: Sequence[float],
    ) -> "NgramTrie":
        """Return a new trie extended with n-grams of the next higher order.

        The n-grams must be distinct and sorted. Uses interpolated absolute discounting: each count
        is discounted, and the freed mass is redistributed according to the lower-order model.
        """
        offsets = run_offsets(*history)
        nodes = offsets_to_parent_indices(offsets)
        ngram_discounts = np.array(discounts)[np.minimum(counts, len(discounts)) - 1]
        totals = segment_sums(counts, offsets)
        backoff_weights = segment_sums(ngram_discounts, offsets) / totals
        backoff_probs = 10.0 ** (
            self.costs(history, token_ids, unigram_costs) / -STEPS_PER_DECADE
        )
        probs = (counts - ngram_discounts) / totals[nodes] + backoff_weights[
            nodes
        ] * backoff_probs

        *path, labels = (column[offsets[:-1]] for column in history)
        parents = np.zeros(len(labels), np.int64)
        parent_count = 1
        for level, column in zip(self.depths, path):
            parents = level.histories.find(parents, column)
            parent_count = len(level.histories)
        levels = Level.of(parents, labels, parent_count), Level.of(
            nodes, token_ids, len(labels)
        )
        return NgramTrie(
            (
                *self.depths,
                TrieLevel(*levels, quantise(backoff_weights), quantise(probs)),
            )
        )

    def costs(
        self,
        history: Sequence[np.ndarray],
        token_ids: np.ndarray,
        unigram_costs: np.ndarray,
    ) -> np.ndarray:
        """Return the cost of each token given its history, backing off to ``unigram_costs``."""
        costs = unigram_costs[token_ids].astype(np.int32)
        rows = np.arange(len(token_ids))
        nodes = np.zeros(len(token_ids), np.int64)
        for level, column in zip(self.depths, history):
            nodes = level.histories.find(nodes, column[rows])
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            costs[rows] += level.backoffs[nodes]
            successors = level.successors.find(nodes, token_ids[rows])
            costs[rows[successors >= 0]] = level.costs[successors[successors >= 0]]
        return costs
