"""Byte-level BPE encoding and decoding.

Each pre-tokenized piece starts as a sequence of byte tokens. A segment tree stores the merge rank
of each adjacent pair, keyed so that the root is the leftmost pair with the lowest rank. Merging
that pair updates three leaves, located through a doubly linked list of the remaining tokens, and
each update propagates to the root. Encoding a piece of n bytes therefore takes O(n log n) time.
Neither encoding nor decoding requires a shuffle.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from roomtide.llm import pieces
from roomtide.llm.arrays import lengths_to_offsets, slices_by_size, expand_ranges
from roomtide.llm.documents import BroadcastValue, map_texts, unique_column_name
from roomtide.llm.texts import Texts, to_list_array

# Pieces are deduplicated within chunks of this size, so each is encoded once per chunk.
_CHUNK_BYTES = 4 << 20
# Trees up to this width use the vectorized merge, in batches of up to `_LOCKSTEP_LEAVES` leaves.
_LOCKSTEP_WIDTH = 128
_LOCKSTEP_LEAVES = 1 << 17
_DECODE_TOKENS = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer whose token ids are also its merge ranks.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        pairs: Every pair of ids that merges into a token, packed into a single integer.
        pair_ranks: The merged token id for each of ``pairs``, followed by `size` as the sentinel
            for pairs that cannot be merged.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Tokenizer":
        """Build a tokenizer. ``ranks`` must be contiguous from zero and cover all single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from zero without gaps or repeats")
        merges = {
            ranks[token[:split]] * (len(ranks) + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(sorted(ranks, key=ranks.get), pa.binary()),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), len(ranks)]),
            pieces.character_classes(),
        )

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the first unused token id."""
        return len(self.tokens)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text as token ids, without special tokens."""
        text_pieces = pieces.split(texts, self.classes)
        dict_array = text_pieces.to_arrow().dictionary_encode()
        ids = self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        piece_offsets = np.searchsorted(text_pieces.offsets, texts.offsets)
        return to_list_array(ids.offsets.to_numpy()[piece_offsets], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = to_list_array(
            offsets, self.tokens.take(pc.if_else(in_vocab, flat_ids, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    def _encode_pieces(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(unique_pieces, self.tokens).fill_null(-1).to_numpy()
        piece_texts = Texts.of(unique_pieces)
        symbols = self.byte_ids[np.frombuffer(piece_texts.data, np.uint8)]
        lengths = np.diff(piece_texts.offsets)
        widths = np.where(
            vocab_ids < 0, 1 << np.frexp(lengths - 1)[1].astype(np.int64), 0
        )
        indices = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [to_list_array(np.arange(len(indices[0]) + 1), vocab_ids[indices[0]])]
        for width in np.unique(widths[vocab_ids < 0]).tolist():
            width_group = np.flatnonzero(widths == width)
            merge = (
                self._merge_in_lockstep
                if width <= _LOCKSTEP_WIDTH
                else self._merge_in_turn
            )
            for batch_slice in slices_by_size(widths[width_group], _LOCKSTEP_LEAVES):
                batch = width_group[batch_slice]
                indices.append(batch)
                batch_symbols = symbols[
                    expand_ranges(piece_texts.offsets[batch], lengths[batch])
                ]
                encoded.append(merge(batch_symbols, lengths[batch], width))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.get_indexer(left * (self.size + 1) + right)]

    def _plant(
        self, symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build each piece's symbol row, padded with at least one sentinel, and its segment tree.

        Leaves store ``rank * width + position``, internal nodes store the minimum of their
        children, and node 1 is the root.
        """
        rows = np.full((len(lengths), width + 1), self.size)
        rows[np.arange(width + 1) < lengths[:, None]] = symbols
        ranks = self._rank(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(-1, width)
        trees = np.zeros((len(lengths), 2 * width), np.int64)
        trees[:, width:] = ranks * width + np.arange(width)
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return rows, trees

    def _merge_in_lockstep(
        self, symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> pa.ListArray:
        """Encode short pieces as a vectorized batch, with one merge per active piece per step."""
        rows, trees = self._plant(symbols, lengths, width)
        sentinel = self.size
        symbols = rows.ravel()
        nodes = trees.ravel()
        next_pos = np.arange(rows.size) + 1
        prev_pos = np.arange(rows.size) - 1
        active = np.arange(len(rows))
        while len(active := active[trees[active, 1] < sentinel * width]):
            row_start = active * (width + 1)
            tree_start = active * 2 * width
            root = trees[active, 1]
            rank = root // width
            left = row_start + (root & (width - 1))
            right, before = next_pos[left], prev_pos[left]
            after = next_pos[right]
            symbols[left], symbols[right] = rank, sentinel
            next_pos[left], prev_pos[after] = after, left
            pos = (
                np.stack([np.where(before < row_start, right, before), left, right])
                - row_start
            )
            ranks = self._rank(symbols[before], rank), self._rank(rank, symbols[after])
            min_key = np.stack([*ranks, symbols[right]]) * width + pos
            node = pos + width
            nodes[tree_start + node] = min_key
            for _ in range(width.bit_length() - 1):
                min_key = np.minimum(min_key, nodes.take(tree_start + (node ^ 1)))
                node >>= 1
                nodes[tree_start + node] = min_key
        valid = rows != sentinel
        return to_list_array(
            lengths_to_offsets(valid.sum(axis=1)), rows[valid].astype(np.int32)
        )

    def _merge_in_turn(
        self, symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> pa.ListArray:
        """Encode long pieces sequentially, as there are too few to benefit from vectorization."""
        rows, trees = self._plant(symbols, lengths, width)
        sentinel = self.size

        def update_leaf(tree: memoryview, pos: int, left: int, right: int) -> None:
            key = left * (sentinel + 1) + right
            rank = (
                self.pair_ranks.item(self.pairs.get_loc(key))
                if key in self.pairs
                else sentinel
            )
            min_key, node = rank * width + pos, pos + width
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        for row, tree in zip(map(memoryview, rows), map(memoryview, trees)):
            next_pos, prev_pos = (
                memoryview(np.arange(width + 1) + step) for step in (1, -1)
            )
            while tree[1] < sentinel * width:
                rank, left = divmod(tree[1], width)
                right, before = next_pos[left], prev_pos[left]
                after = next_pos[right]
                row[left], row[right] = rank, sentinel
                next_pos[left], prev_pos[after] = after, left
                update_leaf(tree, right, sentinel, sentinel)
                update_leaf(tree, left, rank, row[after])
                if before >= 0:
                    update_leaf(tree, before, row[before], rank)
        valid = rows != sentinel
        return to_list_array(
            lengths_to_offsets(valid.sum(axis=1)), rows[valid].astype(np.int32)
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``token_ids`` column by encoding the full text of each document.

    Null or empty text gives an empty array. Rows are encoded independently, regardless of their
    other columns.
    """
    broadcast = BroadcastValue(docs.sparkSession, tokenizer)
    ids = map_texts(
        lambda texts: broadcast.value.encode(texts), "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if any id is null or unknown."""
    broadcast = BroadcastValue(df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slices_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _DECODE_TOKENS
            ):
                yield broadcast.value.decode(ids[rows])

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")("token_ids"))


def encode_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run `encode` and `decode` in a single UDF, using one Python worker per task, not two."""
    broadcast = BroadcastValue(docs.sparkSession, tokenizer)
    temp_col = unique_column_name(docs, "both")

    def round_trip(texts: Texts) -> pa.Array:
        ids = broadcast.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast.value.decode(ids)], ["token_ids", "decoded"]
        )

    results = map_texts(
        round_trip, "token_ids array<int>, decoded binary", _CHUNK_BYTES
    )
    columns = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return docs.withColumn(temp_col, results).withColumns(columns).drop(temp_col)
