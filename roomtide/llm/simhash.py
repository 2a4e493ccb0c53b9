"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Documents are first deduplicated by fingerprint. To distribute the join, the 64 bits are split into
more blocks than the maximum Hamming distance, so any two close fingerprints match exactly on some
blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling"). Fingerprints that
match on a combination of blocks form a subtrie, which one task self-joins. To handle skew,
oversized subtries are split into tiles and each pair of tiles is joined separately. Tasks emit a
spanning forest rather than all matching pairs.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from roomtide.llm.arrays import lengths_to_offsets, expand_ranges
from roomtide.llm.documents import doc_id, map_texts, row_key, unique_column_name
from roomtide.llm.hamming_trie import Tries, label_components
from roomtide.llm.texts import Texts
from roomtide.operators.graphs import connected_components
from roomtide.operators.groups import map_groups
from roomtide.sources.scratch import store

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
# Blocks are added until the expected subtrie size for unrelated fingerprints is at most this.
_USUAL_SUBTRIE = 256
_MOST_AGREEING_BLOCKS = 4


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased words joined by spaces. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    ).alias("fingerprint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1 << 14,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. ``component_id`` is
    the component's smallest id, and is null only if all its ids are null. Null and empty texts are
    matched by fingerprint like any other, duplicate rows are preserved, and other columns are
    ignored. ``tile_size`` limits the size of a task's tries and does not affect the result.
    """
    rows = store(docs.select(doc_id(), fingerprint(shingle_words)))
    representatives = _find_representatives(
        rows, col("doc_id"), max_distance, tile_size
    )
    joined = rows.join(representatives, "fingerprint")
    return joined.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1 << 14,
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each `find_near_duplicates` component.

    Texts are joined only to a materialized list of rows to drop, so they are not shuffled if Spark
    can broadcast that list, and are shuffled once otherwise. If the representative row is itself
    duplicated, one copy is kept.
    """
    rows = store(docs.select(row_key(), fingerprint(shingle_words)))
    representatives = _find_representatives(
        rows, struct(col("row.doc_id").isNull(), "row"), max_distance, tile_size
    )
    key_col = unique_column_name(docs, "row")
    is_representative = col("row") == col("leader.row")
    duplicate_keys = store(
        rows.groupBy("row", "fingerprint")
        .agg(count("*").alias("twins"))
        .join(representatives, "fingerprint")
        .filter(~is_representative | (col("twins") > 1))
        .select(col("row").alias(key_col), is_representative.alias("leads"))
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    duplicated_representatives = duplicate_keys.filter("leads")
    unique_docs = keyed_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)
    if duplicated_representatives.isEmpty():
        return unique_docs
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ranked_docs = keyed_docs.join(
        store(duplicated_representatives), key_col, "left_semi"
    ).withColumn(key_col, row_num)
    return unique_docs.union(ranked_docs.filter(col(key_col) == 1).drop(key_col))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = texts.lower().words()
    spaced_words = words.spaced()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = expand_ranges(words.offsets[:-1], shingle_counts)
    starts = spaced_words.offsets[first_words]
    ends = (
        spaced_words.offsets[
            first_words + np.minimum(word_counts, shingle_words)[text_indices]
        ]
        - 1
    )
    bit_counts = np.zeros((len(texts), 64), np.int32)
    for chunk_start in range(0, len(first_words), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist())
        shingles = [spaced_words.data[start:end] for start, end in bounds]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        # Add four 16-bit counters at a time. Chunks are small enough that they cannot overflow.
        chunk_text_indices, run_starts = np.unique(
            text_indices[chunk], return_index=True
        )
        packed_counts = np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), run_starts
        )
        bit_counts[chunk_text_indices] += packed_counts.view(np.uint16)
    majority_bits = 2 * bit_counts > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _find_representatives(
    rows: DataFrame, rank: Column, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum ``rank`` in its component, as ``leader``."""
    vertices = store(rows.groupBy("fingerprint").agg(F.min(rank).alias("leader")))
    edges = _build_edges(vertices.select("fingerprint"), max_distance, tile_size)
    components = vertices.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint"
    )
    components = store(components)
    min_ranks = store(components.groupBy("root").agg(F.min("leader").alias("best")))
    joined = vertices.join(
        components.drop("leader").join(min_ranks, "root"), "fingerprint", "left"
    )
    return store(
        joined.select("fingerprint", coalesce("best", "leader").alias("leader"))
    )


def _block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two close fingerprints match under at least one."""
    if not 0 <= max_distance < 64 - _MOST_AGREEING_BLOCKS:
        raise ValueError("the distance must leave some of the 64 bits equal")
    for num_matching in range(1, _MOST_AGREEING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if num_fingerprints <= _USUAL_SUBTRIE * 2 ** (64 * num_matching / num_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, num_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges ``(a, b)`` between the distinct ``fingerprints``.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = lit(_block_masks(fingerprints.count(), max_distance)).cast("array<long>")
    trie_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "trie"
    )
    trie_members = fingerprints.withColumn("mask", explode(masks)).select(
        "fingerprint", trie_key
    )
    tile_counts = trie_members.groupBy("trie").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    skewed_tries = store(tile_counts.filter(col("tiles") > 2))
    tile = pmod(xxhash64("fingerprint"), col("tiles"))
    other_tile = col("other")
    join_key = struct("trie", least(tile, other_tile), greatest(tile, other_tile))
    keyed_fingerprints = (
        trie_members.join(skewed_tries, "trie", "left")
        .withColumn("other", explode_outer(sequence(lit(0), col("tiles") - 1)))
        .filter(other_tile.isNull() | (other_tile != tile))
        .select(xxhash64(join_key).alias("cell"), "fingerprint")
    )

    def build_spanning_forest(
        batch: pa.RecordBatch, group_sizes: np.ndarray
    ) -> pa.RecordBatch:
        signed = batch["fingerprint"].to_numpy()
        offsets = lengths_to_offsets(group_sizes)
        # Flipping the sign bit maps signed order to unsigned order and preserves Hamming distances.
        tries = Tries.of(signed.view(np.uint64) ^ np.uint64(1 << 63), offsets)
        roots = signed[label_components(len(signed), tries.close_pairs(max_distance))]
        return pa.record_batch(
            {"a": signed[roots != signed], "b": roots[roots != signed]}
        )

    return map_groups(
        keyed_fingerprints,
        ["cell"],
        "fingerprint",
        build_spanning_forest,
        "a long, b long",
    )
