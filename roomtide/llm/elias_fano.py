"""Elias-Fano encoded sequences and the trie levels built from them.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets". Queries read
the packed bits in place, so the arrays can be backed by a memory-mapped file.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roomtide.llm.arrays import lengths_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << 7
# Lookup table: entry 8 * byte + k is the position of the byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()
# The low bits of a value must fit in a single eight-byte read at any bit offset.
_MAX_LOW_BITS = 56


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    Attributes:
        low: The lowest ``low_bits`` bits of every value, bit-packed.
        high: The remaining bits in unary, with a zero starting each bucket and a one per value.
        ones_before: The number of ones before each word of ``high``.
        zeros_before: The number of zeros before each word of ``high``.
    """

    low_bits: int
    buckets: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype("<i8")
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        low = np.pad(np.packbits(bits, bitorder="little"), (0, 8))
        num_buckets = (max_value >> low_bits) + 2
        unary = np.zeros(64 * ((len(values) + num_buckets) // 64 + 1), bool)
        unary[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        counts = (
            lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            for words in (high, ~high)
        )
        return cls(low_bits, num_buckets, low, high, *counts)

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> "EliasFano":
        return cls(*next(arrays).tolist(), *(next(arrays) for _ in range(4)))

    def arrays(self) -> list[np.ndarray]:
        header = np.array([self.low_bits, self.buckets])
        return [header, self.low, self.high, self.ones_before, self.zeros_before]

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bucket = self._select(indices, ones=True) - indices - 1
        return bucket << self.low_bits | self._low_part(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        bucket = np.minimum(values >> self.low_bits, self.buckets - 1)
        target_low = values & ((1 << self.low_bits) - 1)
        start, end = (
            self._select(rank, ones=False) - rank for rank in (bucket, bucket + 1)
        )
        rows = np.flatnonzero(start < end)
        left, right = start[rows], end[rows]
        while len(rows):
            mid = (left + right) >> 1
            is_less = self._low_part(mid) < target_low[rows]
            left = np.where(is_less, mid + 1, left)
            right = np.where(is_less, right, mid)
            start[rows] = left
            active = np.flatnonzero(left < right)
            rows = rows[active]
            left = left[active]
            right = right[active]
        return start, (start < end) & (self._low_part(start) == target_low)

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        bit_offset = indices * self.low_bits
        return words[bit_offset >> 3] >> (bit_offset & 7) & ((1 << self.low_bits) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit positions in `high` of the ones (or zeros) with the given ranks."""
        prefix_counts = self.ones_before if ones else self.zeros_before
        word_index = (
            np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
        )
        word = self.high[word_index] if ones else ~self.high[word_index]
        rank = (ranks - prefix_counts[word_index]).astype(np.uint64)
        byte_sums = np.bitwise_count(word.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        shift = 8 * np.bitwise_count(
            ((rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_sums) & _BYTE_MSB_MASK
        )
        rank -= byte_sums << 8 >> shift & 0xFF
        return (
            64 * word_index + shift + _SELECT_IN_BYTE[8 * (word >> shift & 0xFF) + rank]
        )


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of a trie, ordered by parent and label.

    Attributes:
        pointers: The offset of each parent's first child.
        labels: Each label plus one, added to the last stored value before its sibling group. This
            makes the whole level a single increasing sequence.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, labels: np.ndarray, parent_count: int) -> "Level":
        """Build a level from distinct, sorted (parent, label) pairs."""
        is_first_child = np.diff(parents, prepend=-1) > 0
        deltas = np.where(is_first_child, labels + 1, np.diff(labels, prepend=0))
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        return cls(EliasFano.of(pointers), EliasFano.of(lengths_to_offsets(deltas)))

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> "Level":
        return cls(EliasFano.from_arrays(arrays), EliasFano.from_arrays(arrays))

    def arrays(self) -> list[np.ndarray]:
        return self.pointers.arrays() + self.labels.arrays()

    def __len__(self) -> int:
        return len(self.labels) - 1

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given label, or -1 if there is none."""
        is_run_start = np.diff(parents, prepend=-1) != 0
        run_parents = parents[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        base = self.labels[self.pointers[run_parents]]
        end = self.pointers[run_parents + 1]
        pos, is_exact = self.labels.successor(base[run_ids] + labels + 1)
        return np.where(is_exact & (pos <= end[run_ids]), pos - 1, -1)
