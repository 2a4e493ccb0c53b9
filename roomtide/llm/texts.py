"""Flat array representations of texts and words, used by the operators inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roomtide.llm.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    slices_by_size,
    expand_ranges,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A task processes this much text at a time to keep its arrays small.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary array. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def casefold(self) -> "Texts":
        """Apply Unicode case folding. Text lengths may change."""
        folded = [
            self.data[start:end].decode(errors="replace").casefold().encode()
            for start, end in pairwise(self.offsets.tolist())
        ]
        return Texts(
            b"".join(folded), lengths_to_offsets([len(text) for text in folded])
        )

    def words(self, separators: str = WHITE_SPACE) -> "Words":
        """Split each text into non-empty words on any of the ASCII ``separators``."""
        table = bytes(chr(byte) not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + self.data.translate(table) + b"\0", bool)
        before, after = in_word[:-1], in_word[1:]
        boundaries = before != after
        boundaries[self.offsets] = True
        starts = np.flatnonzero(boundaries & after)
        ends = np.flatnonzero(boundaries & before)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans in a text buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``. The words of text ``i`` start at word ``offsets[i]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for pos in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - pos
            block = (
                blocks[self.starts[pending] + pos]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        bounds = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in bounds
        ]
        return hashes

    def spaced(self) -> Texts:
        """Return each word as a separate text with one trailing space."""
        lengths = self.ends - self.starts + 1
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(self.data + b" ", np.uint8)[
            expand_ranges(self.starts, lengths)
        ]
        data[offsets[1:] - 1] = ord(" ")
        return Texts(data.tobytes(), offsets)


def text_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return similarly sized slices of whole texts, each up to roughly ``max_bytes``."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    total_bytes = int(sizes.sum())
    target_bytes = total_bytes / max(1, -(-total_bytes // max_bytes))
    return slices_by_size(sizes, int(1.02 * target_bytes))


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
