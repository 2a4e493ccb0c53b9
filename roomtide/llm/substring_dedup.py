"""Exact substring deduplication using sharded suffix arrays.

A large corpus does not fit in one suffix array, and arbitrary sharding would miss matches across
shards, so the corpus is sharded by content. Each sliding window of the minimum match length has an
anchor (minimizer): the minimum hash of its short substrings. Consecutive windows with the same
anchor form a segment. Identical windows have the same anchor, so all segments for an anchor go into
one suffix array, where the longest common prefixes (LCP) of adjacent suffixes identify duplicate
windows. Anchors that occur only once are skipped.

Boilerplate can cause skew, giving an anchor more segments than one task should hold. These segments
are counted, deduplicated and re-segmented with progressively longer anchors, up to the full window
size. At that point each anchor has few distinct segments, and one copy of each goes into the suffix
array.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex

from roomtide.llm.arrays import (
    sliding_uint64,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    run_offsets,
    slices_by_size,
    expand_ranges,
    segment_sums,
)
from roomtide.llm.documents import disable_broadcast
from roomtide.llm.packs import PackStore
from roomtide.llm.suffix_array import permuted_lcp_array, suffix_array
from roomtide.llm.texts import Texts, to_list_array
from roomtide.operators.groups import map_groups
from roomtide.sources.scratch import create_scratch_folder, store

# Number of windows hashed per chunk. This also bounds the segment length.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANGE_SCHEMA = "pack long, start int, length int"
_RANGE_COLUMNS = ("pack", "start", "length")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All
    occurrences are removed, including the first, and duplicate rows count as separate occurrences.
    Null texts are treated as empty, null ids pass through, and other columns are ignored.

    Returns, for each input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    ``end``) and the remaining bytes as ``kept``, which may contain partial characters.
    ``shard_bytes`` limits the text size per suffix array and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("passages must be at least 8 bytes long")
    packs = PackStore(create_scratch_folder(docs.sparkSession))
    ranges = full_ranges = (
        packs.fill(docs).withColumn("start", lit(0)).select(*_RANGE_COLUMNS)
    )
    candidates = []
    spans = [full_ranges.withColumn("length", lit(0))]
    for anchor_bytes in sorted(
        {max(8, min_bytes * numerator // 25) for numerator in (6, 16, 25)}
    ):
        anchor_segments = _find_candidate_segments(
            packs, ranges, min_bytes, anchor_bytes
        )
        candidates.append(anchor_segments.filter(col("crowd") <= shard_bytes // 4))
        skewed_segments = anchor_segments.filter(col("crowd") > shard_bytes // 4)
        if skewed_segments.isEmpty():
            break
        duplicate_ranges, ranges = _deduplicate_segments(packs, skewed_segments)
        spans.append(duplicate_ranges)
    else:
        candidates.append(_find_candidate_segments(packs, ranges, min_bytes, min_bytes))

    def find_batch_duplicates(
        batch: pa.RecordBatch, group_sizes: np.ndarray
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(group_sizes)
        shards = slices_by_size(
            segment_sums(batch["length"].to_numpy(), offsets), shard_bytes
        )
        return pa.concat_batches(
            [
                _find_duplicate_ranges(
                    batch[offsets[shard.start] : offsets[shard.stop]], min_bytes
                )
                for shard in shards
            ]
        )

    segments = _with_text(packs, reduce(DataFrame.union, candidates))
    spans.append(
        map_groups(segments, ["anchor"], "length", find_batch_duplicates, _RANGE_SCHEMA)
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return disable_broadcast(
        packs.visit(reduce(DataFrame.union, spans), _remove_spans, schema)
    )


def _to_range_columns(
    pack_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "pack": pack_ids,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }


def _range_bounds(ranges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    starts = ranges["start"].to_numpy().astype(np.int64)
    return starts, starts + ranges["length"].to_numpy()


def _extract_substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Texts:
    view = memoryview(data)
    joined = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return Texts(joined, lengths_to_offsets(ends - starts))


def _split_at_text_boundaries(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges at text boundaries. Return each non-empty part's start, end and text index."""
    first_text_indices = np.searchsorted(offsets, starts, "right") - 1
    part_counts = np.maximum(np.searchsorted(offsets, ends) - first_text_indices, 0)
    text_indices = expand_ranges(first_text_indices, part_counts)
    starts = np.maximum(np.repeat(starts, part_counts), offsets[text_indices])
    ends = np.minimum(np.repeat(ends, part_counts), offsets[text_indices + 1])
    return starts[starts < ends], ends[starts < ends], text_indices[starts < ends]


def _find_candidate_segments(
    packs: PackStore, ranges: DataFrame, window_size: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments of ``ranges`` whose ``anchor`` occurs more than once.

    The ``crowd`` column is the total size in bytes of all segments with that anchor.
    """

    def segment_pack(pack: pa.RecordBatch, pack_ranges: pa.Table) -> pa.Table:
        texts = Texts.of(pack["text"])
        starts, ends, _ = _split_at_text_boundaries(
            *_range_bounds(pack_ranges), texts.offsets
        )
        substrings = _extract_substrings(texts.data, starts, ends)
        segment_starts, lengths, anchors, recurs = _segment_texts(
            substrings, window_size, anchor_bytes
        )
        substring_indices = (
            np.searchsorted(substrings.offsets, segment_starts, "right") - 1
        )
        segment_starts += (starts - substrings.offsets[:-1])[substring_indices]
        pack_ids = np.full(len(segment_starts), pack_ranges["pack"][0].as_py())
        return pa.table(
            _to_range_columns(pack_ids, segment_starts, lengths)
            | {"anchor": anchors, "recurs": recurs}
        )

    segments = store(
        packs.visit(
            ranges, segment_pack, f"{_RANGE_SCHEMA}, anchor long, recurs boolean"
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("length").alias("crowd"),
            F.sum(1 + col("recurs").cast("int")).alias("uses"),
        )
        .filter(col("uses") > 1)
    )
    return store(
        segments.drop("recurs").join(store(repeated_anchors.drop("uses")), "anchor")
    )


def _segment_texts(
    texts: Texts, window_size: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return each segment's start, length and anchor, and whether the anchor recurs within it."""
    lengths = np.diff(texts.offsets)
    window_counts = np.maximum(lengths - window_size + 1, 0)
    run_lengths = np.ravel([window_counts, lengths - window_counts], "F")
    is_window_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    blocks = sliding_uint64(texts.data + bytes(window_size))
    chunk_results = []
    for chunk_start in range(0, len(is_window_start) + 1, _CHUNK_SIZE):
        is_valid = is_window_start[chunk_start : chunk_start + _CHUNK_SIZE]
        hashes = _string_hashes(
            blocks[chunk_start : chunk_start + len(is_valid) + window_size - 8],
            anchor_bytes,
        )
        min_hashes = _sliding_minimum(hashes, window_size - anchor_bytes + 1)
        run_bounds = run_offsets(min_hashes, is_valid)
        if anchor_bytes == window_size:
            # Runs of a single byte can have any length. Split them to limit the distinct segments.
            run_bounds = run_offsets(
                min_hashes, is_valid, np.arange(len(min_hashes)) // window_size
            )
        # An anchor recurs if it slides out of a window but the next window has the same minimum.
        repeat_positions = np.flatnonzero(
            (hashes[: len(min_hashes)] == min_hashes)[:-1]
            & (min_hashes[:-1] == min_hashes[1:])
        )
        recurs = np.diff(np.searchsorted(repeat_positions, run_bounds)) > 0
        starts, anchors = run_bounds[:-1], mix64(min_hashes[run_bounds[:-1]]).view(
            np.int64
        )
        columns = (
            chunk_start + starts,
            np.diff(run_bounds) + window_size - 1,
            anchors,
            recurs,
        )
        chunk_results.append([column[is_valid[starts]] for column in columns])
    return [np.concatenate(column) for column in zip(*chunk_results)]


def _string_hashes(blocks: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by prefix doubling from the 8-byte ``blocks``."""
    hashes, width = blocks * _HASH_MULTIPLIER, 8
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window by repeatedly doubling the width."""
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _with_text(packs: PackStore, segments: DataFrame) -> DataFrame:
    def append_text(pack: pa.RecordBatch, pack_ranges: pa.Table) -> pa.Table:
        substrings = _extract_substrings(
            Texts.of(pack["text"]).data, *_range_bounds(pack_ranges)
        )
        return pack_ranges.append_column("text", substrings.to_arrow())

    ranges = segments.select(*_RANGE_COLUMNS, "anchor")
    return packs.visit(
        ranges, append_text, f"{_RANGE_SCHEMA}, anchor long, text binary"
    )


def _deduplicate_segments(
    packs: PackStore, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of all duplicated segments, and one range per distinct segment."""
    digest = unhex(sha2("text", 256)).alias("digest")
    hashed_ranges = store(_with_text(packs, segments).select(*_RANGE_COLUMNS, digest))
    distinct_segments = hashed_ranges.groupBy("digest").agg(
        count("*").alias("copies"), F.min(struct(*_RANGE_COLUMNS)).alias("first")
    )
    distinct_segments = store(distinct_segments)
    duplicates = hashed_ranges.join(
        distinct_segments.filter(col("copies") > 1), "digest", "left_semi"
    )
    return duplicates.select(*_RANGE_COLUMNS), distinct_segments.select("first.*")


def _find_duplicate_ranges(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Return the ranges covered by duplicate windows. Identical segments are indexed only once."""
    encoded = segments["text"].dictionary_encode()
    distinct_texts = Texts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    lengths = np.diff(distinct_texts.offsets)
    # Occurrence count of the window at each position, capped at 2, or 0 if no full window fits.
    weights = np.repeat(np.minimum(np.bincount(codes), 2).astype(np.int8), lengths)
    weights[
        expand_ranges(
            distinct_texts.offsets[1:] - window_size + 1,
            np.full(len(lengths), window_size - 1),
        )
    ] = 0

    order = suffix_array(distinct_texts.data)
    lcp = permuted_lcp_array(distinct_texts.data, order).take(order)
    group_offsets = np.append(np.flatnonzero(lcp < window_size), len(order))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = np.repeat(
        segment_sums(weights.take(order), group_offsets) > 1, np.diff(group_offsets)
    )
    run_bounds = np.flatnonzero(np.diff(is_duplicate & (weights > 0), prepend=False))
    span_starts = run_bounds[::2]
    span_lengths = run_bounds[1::2] - run_bounds[::2] + window_size - 1

    span_offsets = np.searchsorted(span_starts, distinct_texts.offsets)
    span_counts = np.diff(span_offsets)[codes]
    shifts = segments["start"].to_numpy() - distinct_texts.offsets[codes]
    span_indices = expand_ranges(span_offsets[codes], span_counts)
    pack_ids = np.repeat(segments["pack"].to_numpy(), span_counts)
    starts_in_pack = span_starts[span_indices] + np.repeat(shifts, span_counts)
    return pa.record_batch(
        _to_range_columns(pack_ids, starts_in_pack, span_lengths[span_indices])
    )


def _remove_spans(pack: pa.RecordBatch, spans: pa.Table) -> pa.Table:
    texts = Texts.of(pack["text"])
    starts, ends, text_indices = _split_at_text_boundaries(
        *merge_ranges(*_range_bounds(spans)), texts.offsets
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    remaining = _extract_substrings(
        texts.data, np.append(0, ends), np.append(starts, len(texts.data))
    )
    bounds = starts - texts.offsets[text_indices], ends - texts.offsets[text_indices]
    return pa.table(
        {
            "doc_id": pack["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": to_list_array(
                span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
            ),
            "kept": Texts(
                remaining.data,
                texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).to_arrow(),
        }
    )
