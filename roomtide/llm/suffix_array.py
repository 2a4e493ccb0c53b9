"""Suffix arrays by induced sorting (SA-IS), and permuted longest common prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction",
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array".
"""

import numpy as np

from roomtide.llm.arrays import sliding_uint64, lengths_to_offsets, expand_ranges

_PENDING = -1
# An induction pass processes up to 2 ** _STRIDE_BITS slots per batch, and falls back to a scalar
# loop when fewer than _SMALL_BATCH_THRESHOLD slots are ready.
_STRIDE_BITS = 15
_SMALL_BATCH_THRESHOLD = 48


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order."""
    if not data:
        return np.zeros(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by position.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size, blocks = len(data), sliding_uint64(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    prev_byte = np.insert(np.frombuffer(data, np.uint8).astype(np.int16), 0, -1)
    prev_byte[size] = -2
    starts = np.flatnonzero(prev_byte[:size] != prev_byte.take(predecessor))
    lengths = np.zeros(len(starts), np.int64)
    max_lengths = size - np.maximum(starts, predecessor[starts])
    active = np.arange(len(starts))
    left = starts
    right = predecessor[starts]
    offset = 0
    while len(active):
        diff_bits = blocks[left + offset] ^ blocks[right + offset]
        lengths[active] = np.bitwise_count(
            ~diff_bits & (diff_bits - 1)
        ) // 8 + np.int64(offset)
        offset += 8
        still_matching = (diff_bits == 0) & (max_lengths[active] > offset)
        active = active[still_matching]
        left = left[still_matching]
        right = right[still_matching]
    ends = (starts + np.minimum(lengths, max_lengths)).astype(np.int32)
    return np.repeat(ends, np.diff(starts, append=size)) - np.arange(
        size, dtype=np.int32
    )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more ``symbols`` that end in a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(symbols, is_s_type)

    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_by_symbol = (
        np.sort(symbols[lms_positions].astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    lms_order = lms_indices.take(sorter.induce(lms_by_symbol))
    lms_order = lms_order[lms_order >= 0]
    lms_names = _name_substrings(symbols, lms_positions, lms_order)
    if lms_names[lms_order[-1]] < len(lms_names) - 1:
        lms_order = _sort_suffixes(lms_names)
    return sorter.induce(lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    A run of equal symbols takes the type of its last position.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    positions = expand_ranges(starts[same_length], lengths[same_length])
    left_symbols = symbols.take(positions)
    positions += np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    mismatches = np.flatnonzero(left_symbols != symbols.take(positions))
    differs[
        same_length[
            np.searchsorted(
                lengths_to_offsets(lengths[same_length]), mismatches, "right"
            )
            - 1
        ]
    ] = True
    lms_names = np.empty(len(lms_positions), np.int32)
    lms_names[lms_order] = lengths_to_offsets(differs)
    return lms_names


class _InducedSorter:
    """Induced sorter for one text. Each symbol's bucket holds its L-type, then S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        sub_bucket_sizes = np.bincount(
            2 * symbols + is_s_type, minlength=2 * symbols.max() + 2
        )
        self.symbols = symbols
        self.bounds = lengths_to_offsets(sub_bucket_sizes)[::2]
        self.smaller_slots = np.repeat(
            np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes
        )
        # Bucket of suffix i - 1 if it is L-type (larger) or S-type (smaller) respectively, else -1.
        self.larger_before = np.insert(np.where(is_s_type, -1, symbols)[:-1], 0, -1)
        self.smaller_before = np.insert(np.where(is_s_type, symbols, -1)[:-1], 0, -1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes."""
        size = len(self.symbols)
        buckets = self.symbols[sorted_lms]
        # Suffix 0 has no preceding suffix, so it acts as a placeholder in slots a pass should skip.
        order = np.where(self.smaller_slots, np.int32(0), np.int32(_PENDING))
        tail_offsets = np.cumsum(np.bincount(buckets))[buckets] - np.arange(
            len(sorted_lms)
        )
        order[self.bounds[buckets + 1] - tail_offsets] = sorted_lms
        _induce_pass(order, self.bounds[:-1].copy(), self.larger_before)
        order[1:][self.smaller_slots[1:]] = _PENDING
        reversed_order = order[::-1].copy()
        _induce_pass(reversed_order, size - self.bounds[1:], self.smaller_before)
        return reversed_order[::-1]


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``order`` and, for each suffix i, insert suffix i - 1 at the head of its bucket.

    Slots before the first pending slot are independent, so they are processed as a batch.
    """
    order_view, heads_view, prev_buckets_view = map(
        memoryview, (order, heads, prev_buckets)
    )
    indices = np.arange(1 << _STRIDE_BITS)
    cursor, batch_size = 0, 4 * _SMALL_BATCH_THRESHOLD
    while cursor < len(order):
        suffixes = order[cursor : cursor + batch_size]
        if suffixes[min_idx := suffixes.argmin()] == _PENDING:
            suffixes = suffixes[:min_idx]
        batch_size = min(4 * max(len(suffixes), _SMALL_BATCH_THRESHOLD), len(indices))
        if len(suffixes) < _SMALL_BATCH_THRESHOLD:
            for suffix in order_view[cursor : cursor + _SMALL_BATCH_THRESHOLD]:
                if (bucket := prev_buckets_view[suffix]) >= 0:
                    order_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            cursor += _SMALL_BATCH_THRESHOLD
            continue
        cursor += len(suffixes)
        buckets = prev_buckets.take(suffixes)
        positions = (buckets >= 0).nonzero()[0]
        sort_keys = buckets.take(positions).astype(np.int64) << _STRIDE_BITS | positions
        sort_keys.sort()
        buckets = sort_keys >> _STRIDE_BITS
        ranks = indices[: len(sort_keys)]
        bucket_starts = ranks.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        target_slots = (
            heads.take(buckets) + ranks - np.maximum.accumulate(bucket_starts)
        )
        order[target_slots] = suffixes.take(sort_keys & (len(indices) - 1)) - 1
        np.add.at(heads, buckets, 1)
