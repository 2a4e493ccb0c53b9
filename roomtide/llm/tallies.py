"""Counts of distinct integer rows, and a compact encoding for shuffling them.

As a Spark row, an n-gram takes about twenty bytes of shuffle. Sorted and delta-encoded with the
others in its shard, it takes two or three. Packing and unpacking are vectorized over a whole batch,
so many small payloads cost little more than plain rows would.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    stable_argsort,
    segment_sums,
)
from roomtide.llm.texts import Texts, to_list_array

# Merge the buffered rows once they outnumber the previous merge result by more than this.
_MERGE_ROWS = 1 << 21


@dataclass(frozen=True)
class Tally:
    """Sorted, distinct rows of non-negative integers in columnar form, with their counts."""

    columns: Sequence[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of(
        cls, columns: Sequence[np.ndarray], weights: np.ndarray | None = None
    ) -> "Tally":
        distinct, offsets, order = _sort_rows(columns, with_order=weights is not None)
        counts = (
            np.diff(offsets)
            if weights is None
            else segment_sums(weights[order], offsets)
        )
        return cls(distinct, counts)

    @classmethod
    def merge(
        cls, payload_batches: Iterable[pa.ListArray], num_columns: int
    ) -> "Tally":
        """Sum packed tallies of ``num_columns`` columns, in memory proportional to the result."""

        def merge_chunks(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
            *columns, counts = map(np.concatenate, zip(*chunks))
            chunks.clear()
            merged = cls.of(columns, counts)
            return [*merged.columns, merged.counts]

        chunks, buffered_rows = [[np.zeros(0, np.int64)] * (num_columns + 1)], 0
        for payloads in payload_batches:
            chunks.append(unpack_rows(payloads, num_columns + 1)[0])
            buffered_rows += len(chunks[-1][0])
            if buffered_rows > len(chunks[0][0]) + _MERGE_ROWS:
                chunks, buffered_rows = [merge_chunks(chunks)], 0
        *columns, counts = merge_chunks(chunks)
        return cls(columns, counts)

    def __len__(self) -> int:
        return len(self.counts)

    def deal(self, shards: np.ndarray) -> pa.RecordBatch:
        return pack_rows_by_shard([*self.columns, self.counts], shards)


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the index of each input row among them."""
    distinct, offsets, order = _sort_rows(columns, with_order=True)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = offsets_to_parent_indices(offsets)
    return distinct, inverse


def pack_rows_by_shard(
    columns: Sequence[np.ndarray], shards: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted rows into one ``payload`` per non-empty destination ``shard``.

    A value is stored as a delta from the previous row if all columns to its left are unchanged.
    """
    order = stable_argsort(shards)
    offsets = run_offsets(shards[order])
    same_prefix = np.ones(len(order), bool)
    packed = []
    same_prefix[offsets[:-1]] = False
    for column in columns:
        values = column[order]
        values[1:] -= values[:-1] * same_prefix[1:]
        same_prefix &= values == 0
        packed.append(encode_varints(values, offsets))
    indices = np.arange(len(columns) * (len(offsets) - 1)).reshape(len(columns), -1)
    by_shard = pa.concat_arrays(packed).take(indices.ravel("F"))
    payloads = to_list_array(np.arange(len(offsets)) * len(columns), by_shard)
    return pa.record_batch(
        {"shard": np.int32(shards[order[offsets[:-1]]]), "payload": payloads}
    )


def unpack_rows(
    payloads: pa.ListArray, num_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode ``payloads`` and return the columns and the row offsets of the payloads."""
    columns = []
    for column_index in range(num_columns):
        values, offsets = decode_varints(pc.list_element(payloads, column_index))
        if not columns:
            restarts = np.zeros(len(values), bool)
            restarts[offsets[offsets < len(values)]] = True
        prefix_sums = np.cumsum(values)
        starts = np.flatnonzero(restarts)
        bases = prefix_sums[starts] - values[starts]
        columns.append(
            prefix_sums - np.repeat(bases, np.diff(starts, append=len(values)))
        )
        restarts |= values != 0
    return columns, offsets


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as a binary string of varints.

    Each byte holds seven data bits, and its high bit is the continuation flag.
    """
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return Texts(data.tobytes(), starts[offsets]).to_arrow()


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary strings of varints and return the flat values and their segment offsets."""
    packed = Texts.of(encoded)
    data = np.frombuffer(b"\0" + packed.data, np.uint8)
    last_positions = np.flatnonzero(data[1:] <= 0x7F)
    values = data[last_positions + 1].astype(np.int64)
    pending = np.flatnonzero(data[last_positions] > 0x7F)
    positions = last_positions[pending]
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        continued = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[continued]
        positions = positions[continued] - 1
    return values, np.searchsorted(last_positions, packed.offsets)


def _sort_rows(
    columns: Sequence[np.ndarray], with_order: bool
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray | None]:
    """Return the distinct rows, their run offsets in the sorted input, and the sort indices."""
    bit_widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(bit_widths) > 63:
        order = np.lexsort(columns[::-1])
        offsets = run_offsets(*(column[order] for column in columns))
        return (
            [column[order[offsets[:-1]]].astype(np.int64) for column in columns],
            offsets,
            order,
        )
    keys = np.zeros(len(columns[0]), np.int64)
    for column, bit_width in zip(columns, bit_widths):
        keys <<= bit_width
        keys |= column
    order = keys.argsort() if with_order else None
    keys = keys[order] if with_order else np.sort(keys)
    offsets = run_offsets(keys)
    keys, distinct = keys[offsets[:-1]], []
    for bit_width in reversed(bit_widths):
        distinct.insert(0, keys & ((1 << bit_width) - 1))
        keys >>= bit_width
    return distinct, offsets, order
