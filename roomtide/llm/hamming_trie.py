"""Binary trie self-join that finds all pairs of fingerprints within a given Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roomtide.llm.arrays import lengths_to_offsets, expand_ranges

# Maximum number of node pairs processed in one step of the depth-first traversal.
_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries over n fingerprints. Nodes with index >= n are internal.

    Attributes:
        sample: A representative fingerprint from each node's subtree.
        varying: Mask of the bits that differ among the fingerprints in each node's subtree.
        children: The two children of each internal node.
    """

    sample: np.ndarray
    varying: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "Tries":
        """Build one trie for each group of sorted, distinct, unsigned ``fingerprints``."""
        adjacent_xors = fingerprints[1:] ^ fingerprints[:-1]
        sample = [fingerprints]
        varying = [np.zeros_like(fingerprints)]
        children = [np.zeros(0, np.int64)]
        num_nodes = len(fingerprints)
        is_internal = np.diff(offsets) > 1
        first = offsets[:-1][is_internal]
        last = offsets[1:][is_internal] - 1
        while len(first):
            # Split each node between the adjacent fingerprints that differ in the highest bit.
            indices = expand_ranges(first, last - first)
            starts = lengths_to_offsets(last - first)[:-1]
            xors = adjacent_xors[indices]
            splits = indices[
                xors == np.repeat(np.maximum.reduceat(xors, starts), last - first)
            ]
            sample.append(fingerprints[first])
            varying.append(np.bitwise_or.reduceat(xors, starts))
            num_nodes += len(first)
            first = np.ravel([first, splits + 1], "F")
            last = np.ravel([splits, last], "F")
            is_internal = first < last
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, first)
            )
            first = first[is_internal]
            last = last[is_internal]
        sample, varying, children = map(np.concatenate, (sample, varying, children))
        return cls(sample, varying, children.reshape(-1, 2))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in blocks, all leaf pairs in the same trie within ``max_distance`` bits.

        Every pair of leaves has one lowest common ancestor, so the traversal starts from all
        sibling pairs. Bits that are fixed in both nodes and differ give a lower bound on the
        distance. A pair is pruned once that bound exceeds ``max_distance``; otherwise the node
        with the larger ``varying`` mask is replaced by its two children.
        """
        num_leaves = len(self.sample) - len(self.children)
        stack = [tuple(self.children.T)]
        while stack:
            a, b = stack.pop()
            if len(a) > _BLOCK_SIZE:
                stack.append((a[_BLOCK_SIZE:], b[_BLOCK_SIZE:]))
                a, b = a[:_BLOCK_SIZE], b[:_BLOCK_SIZE]
            varying_a = self.varying[a]
            varying_b = self.varying[b]
            varying = varying_a | varying_b
            in_range = (
                np.bitwise_count((self.sample[a] ^ self.sample[b]) & ~varying)
                <= max_distance
            )
            if (is_match := in_range & (varying == 0)).any():
                yield a[is_match], b[is_match]
            if len(to_expand := np.flatnonzero(in_range & ~is_match)):
                a = a[to_expand]
                b = b[to_expand]
                swap = varying_a[to_expand] < varying_b[to_expand]
                higher = np.where(swap, b, a)
                lower = np.where(swap, a, b)
                stack.append(
                    (self.children[higher - num_leaves].ravel(), np.repeat(lower, 2))
                )


def label_components(
    num_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest node in its component, using union-find on edge blocks."""
    parents = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while ((ancestors := parents[roots]) != roots).any():
            parents[roots] = roots = parents[ancestors]
        parents[nodes] = roots
        return roots

    for a, b in edges:
        while len(a):
            a, b = find_roots(a), find_roots(b)
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(parents, a, b)
    return find_roots(np.arange(num_nodes))
