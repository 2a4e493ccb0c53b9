"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is the hash of the tokens selected by a fixed mask. The masks are chosen so that any
window within the substitution limit has at least one exactly matching seed (Kucherov, Noé and
Roytberg, "Multiseed Lossless Filtration"). Each task joins its document seeds with the benchmark
seeds, then verifies the windows around every hit token by token.

The benchmark is broadcast in size-bounded blocks, and all documents are scanned against each block.
Document text is never shuffled, and a passage shared by many documents costs only one check per
document.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from roomtide.llm.arrays import (
    mix64,
    offsets_to_parent_indices,
    run_offsets,
    slices_by_size,
    expand_ranges,
)
from roomtide.llm.documents import (
    BroadcastValue,
    row_key,
    text_bytes,
    unique_column_name,
)
from roomtide.llm.texts import WHITE_SPACE, Texts, to_list_array, text_chunks
from roomtide.sources.scratch import store

# Maximum bytes of benchmark text per broadcast. The seed index is about fifteen times as large.
BLOCK_BYTES = 8 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_FILTER_BITS = 24
_HIT_BATCH_SIZE = 1 << 15
_OVERLAP_SCHEMA = "struct<item_id: long, start: long, end: long, n_tokens: long>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for an overlap between a document and a benchmark item.

    Tokens are case-folded words without ASCII punctuation. A document overlaps an item when
    ``window`` consecutive tokens match with at most ``substitutions`` mismatches. Shorter items
    must match exactly and in full. Items shorter than the shortest contiguous mask never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111111", "1110010111", "111010111", "1101110011")

    def __post_init__(self):
        shifted_masks = [
            {shift + pos for pos in self.places(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in shifted_masks
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @staticmethod
    def places(mask: str) -> list[int]:
        return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class _Tokens:
    """Token hashes for a batch of texts, with the offset of each text's first token."""

    hashes: np.ndarray
    offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def seeds(self, mask: str) -> np.ndarray:
        """Compute the seed at each position. Seeds that cross a text boundary fail verification."""
        seeds = np.zeros(max(len(self.hashes) - len(mask) + 1, 0), np.uint64)
        for pos in MatchConfig.places(mask):
            seeds += self.hashes[pos : pos + len(seeds)]
            seeds *= _HASH_MULTIPLIER
        return seeds


@dataclass(frozen=True)
class _SeedIndex:
    """Index of a benchmark block: sorted seeds, positions and a hash-prefix filter per mask."""

    matching: MatchConfig
    item_ids: pa.Array
    tokens: _Tokens
    filter_bits: int
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, config: MatchConfig) -> "_SeedIndex":
        words = Texts.of(items["text"].combine_chunks()).casefold().words(_SEPARATORS)
        tokens = _Tokens(words.hashes(), words.offsets)
        # Deduplicate positions within an item that have identical surrounding tokens.
        radius = config.window - 1
        context = _Tokens(np.pad(tokens.hashes, radius), words.offsets).seeds(
            "1" * (2 * radius + 1)
        )
        context += mix64(offsets_to_parent_indices(words.offsets).astype(np.uint64))
        unique_positions = np.unique(context, return_index=True)[1]
        tables = []
        filter_bits = min(len(unique_positions).bit_length() + 6, _MAX_FILTER_BITS)
        for mask in config.masks:
            seeds = tokens.seeds(mask)
            positions = unique_positions[unique_positions < len(seeds)]
            positions = positions[np.argsort(seeds[positions])].astype(np.int32)
            bitmap = np.zeros(1 << filter_bits, bool)
            bitmap[seeds >> (64 - filter_bits)] = True
            tables.append((seeds[positions], positions, bitmap))
        return cls(
            config, items["item_id"].combine_chunks(), tokens, filter_bits, tables
        )

    def overlaps(self, texts: Texts) -> pa.Array:
        """Return, for each text, the maximal token spans that match windows of a single item."""
        words = texts.casefold().words(_SEPARATORS)
        tokens = _Tokens(words.hashes(), words.offsets)
        matches = [np.zeros(0, np.int64)]
        matches += [
            np.unique(self._verify(tokens, *hits)) for hits in self._hits(tokens)
        ]
        items, starts = np.divmod(np.unique(np.concatenate(matches)), 1 << 32)
        ends = starts + np.minimum(
            np.diff(self.tokens.offsets)[items], self.matching.window
        )
        text_indices = tokens.text_of(starts)
        runs = run_offsets(items, text_indices, np.cumsum(starts > np.roll(ends, 1)))
        order = np.argsort(starts[runs[:-1]], kind="stable")
        run_starts = runs[:-1][order]
        ends = ends[runs[1:][order] - 1]
        raw_words = texts.words(_SEPARATORS)
        columns = {
            "item_id": self.item_ids.take(items[run_starts]),
            "start": raw_words.starts[starts[run_starts]]
            - texts.offsets[text_indices[run_starts]],
            "end": raw_words.ends[ends - 1] - texts.offsets[text_indices[run_starts]],
            "n_tokens": ends - starts[run_starts],
        }
        offsets = np.searchsorted(text_indices[run_starts], np.arange(len(texts) + 1))
        return to_list_array(offsets, pa.record_batch(columns).to_struct_array())

    def _hits(self, tokens: _Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document positions, item positions) whose seeds match."""
        for mask, (item_seeds, positions, bitmap) in zip(
            self.matching.masks, self.tables
        ):
            seeds = tokens.seeds(mask)
            candidates = np.flatnonzero(
                bitmap.take((seeds >> (64 - self.filter_bits)).view(np.int64))
            )
            starts = np.searchsorted(item_seeds, seeds[candidates])
            counts = np.searchsorted(item_seeds, seeds[candidates], "right") - starts
            for batch_slice in slices_by_size(counts, _HIT_BATCH_SIZE):
                item_hits = positions[
                    expand_ranges(starts[batch_slice], counts[batch_slice])
                ]
                yield np.repeat(candidates[batch_slice], counts[batch_slice]), item_hits

    def _verify(
        self, tokens: _Tokens, doc_hits: np.ndarray, item_hits: np.ndarray
    ) -> np.ndarray:
        """Return the matching windows around the hits, as ``item << 32 | document token start``."""
        window = self.matching.window
        deltas = np.arange(1 - window, window)
        in_bounds = True
        contexts = []
        for side, hits in ((tokens, doc_hits), (self.tokens, item_hits)):
            text_indices = side.text_of(hits)
            positions = hits[:, None] + deltas
            in_bounds &= positions >= side.offsets[text_indices, None]
            in_bounds &= positions < side.offsets[text_indices + 1, None]
            contexts.append(side.hashes.take(positions, mode="clip"))
        # Penalize positions outside either text so their windows exceed the substitution limit.
        mismatches = np.cumsum(
            np.where(in_bounds, contexts[0] != contexts[1], window), axis=1
        )
        mismatches = np.pad(mismatches, [(0, 0), (1, 0)])
        items = self.tokens.text_of(item_hits)
        widths = np.minimum(
            self.tokens.offsets[items + 1] - self.tokens.offsets[items], window
        )
        end_mismatches = np.take_along_axis(
            mismatches, np.arange(window) + widths[:, None], axis=1
        )
        max_mismatches = np.where(widths == window, self.matching.substitutions, 0)[
            :, None
        ]
        rows, shifts = np.nonzero(
            end_mismatches - mismatches[:, :window] <= max_mismatches
        )
        return items[rows] << 32 | doc_hits[rows] + deltas[shifts]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the sorted ``overlaps`` with ``benchmark`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null item ids are reported as null,
    and duplicate items are reported once. Each overlap has the ``item_id``, ``start`` and ``end``
    as UTF-8 byte offsets in the document, and ``n_tokens``. The documents are scanned once per
    ``block_bytes`` of benchmark text.

    Null or empty text, or an empty benchmark, gives no overlaps. Rows with null or duplicate ids
    are each matched on their own full text. Other columns are ignored.
    """
    matches_df = _find_contaminated_rows(docs, benchmark, config, block_bytes)
    overlaps = array_sort(array_distinct(flatten(collect_set("overlaps"))))
    overlaps_df = matches_df.groupBy("row").agg(overlaps.alias("overlaps"))
    empty_array = array().cast(f"array<{_OVERLAP_SCHEMA}>")
    joined_df = docs.select(row_key()).join(overlaps_df, "row", "left")
    return joined_df.select(
        "row.doc_id", coalesce("overlaps", empty_array).alias("overlaps")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds an overlap, leaving the rest unchanged."""
    key_col = unique_column_name(docs, "contaminated")
    keys_df = _find_contaminated_rows(docs, benchmark, config, block_bytes).select(
        col("row").alias(key_col)
    )
    return docs.join(store(keys_df.distinct()), row_key() == col(key_col), "left_anti")


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    """Return the key and overlaps of each contaminated row, once per matching benchmark block."""
    spark = docs.sparkSession
    texts_df = docs.select(row_key(), text_bytes())
    schema = (
        f"row struct<doc_id: long, digest: long>, overlaps array<{_OVERLAP_SCHEMA}>"
    )

    def match_block(block: pa.Table) -> DataFrame:
        index = BroadcastValue(spark, _SeedIndex.of(block, config))

        def find_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                overlaps = index.value.overlaps(Texts.of(chunk["text"]))
                rows = pa.record_batch({"row": chunk["row"], "overlaps": overlaps})
                yield rows.filter(overlaps.value_lengths().to_numpy() > 0)

        matches_df = store(texts_df.mapInArrow(find_overlaps, schema))
        index.broadcast.destroy()
        return matches_df

    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_bytes()
    )
    return reduce(
        DataFrame.union,
        map(
            match_block, _iter_benchmark_blocks(store(items_df.distinct()), block_bytes)
        ),
    )


def _iter_benchmark_blocks(
    items_df: DataFrame, block_bytes: int, salt: int = 0
) -> Iterator[pa.Table]:
    """Hash-partition deduplicated items until each block fits ``block_bytes`` or has one item."""
    size, count = items_df.select(
        F.sum(octet_length("text") + 16), F.count("*")
    ).first()
    if count <= 1 or size <= block_bytes:
        yield items_df.toArrow()
        return
    num_partitions = math.ceil(1.2 * size / block_bytes)
    partition_id = pmod(xxhash64("item_id", "text", lit(salt)), lit(num_partitions))
    for i in range(num_partitions):
        yield from _iter_benchmark_blocks(
            items_df.filter(partition_id == i), block_bytes, salt + 1
        )
