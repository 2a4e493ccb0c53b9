"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from roomtide.llm import plans, simhash
from roomtide.llm.hamming_trie import Tries, label_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_text,
    read_sample_rows,
    split_words,
)
from tests.support import physical_plan, setting

ROWS = [
    (n, f"{make_text(n % 6, 200)} {make_text(n, n % 9)}") for n in range(80)
] + EDGE_CASE_ROWS
ROWS += [(100, "Three\tshort  words"), (101, "three short words"), (102, "a b c d e")]
ROWS += [(103, "again and " * 40_000)]


def fingerprint(text):
    words = split_words(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def first_reachable(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


def make_clustered_fingerprints(count):
    """Generate distinct fingerprints clustered around a few random centres."""
    rng = np.random.default_rng(count)
    fingerprints = rng.choice(rng.integers(0, 2**64, 4, np.uint64), count)
    for _ in range(6):
        fingerprints ^= np.uint64(1) << rng.integers(0, 32, count, np.uint64) * 2 + 1
    return np.unique(fingerprints)


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = first_reachable(close(fingerprints, 4)) if rows else []
    for (doc_id, _), doc_fingerprint, label in zip(rows, fingerprints, labels):
        member_ids = [
            n
            for (n, _), other_label in zip(rows, labels)
            if other_label == label and n is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None), label


@pytest.mark.parametrize("budget", [0, 2, 4, 64])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    fingerprints = make_clustered_fingerprints(900)
    blocks = Tries.of(fingerprints, np.array([0, len(fingerprints)])).close_pairs(
        budget
    )
    actual = sorted(
        tuple(sorted(pair)) for a, b in blocks for pair in zip(a.tolist(), b.tolist())
    )
    assert actual == list(
        map(tuple, np.argwhere(np.triu(close(fingerprints, budget), 1)).tolist())
    )


def test_label_components_handles_long_chains():
    chain = np.random.default_rng(0).permutation(5000)
    blocks = zip(np.array_split(chain[:-1], 7), np.array_split(chain[1:], 7))
    assert not label_components(5000, blocks).any()
    assert not label_components(5000, [(np.arange(4999), np.arange(1, 5000))]).any()


@pytest.mark.parametrize(("usual", "tile_size"), [(256, 5), (1e-4, 1000), (0, 1000)])
def test_tiling_and_extra_blocks_preserve_connected_components(
    spark, monkeypatch, usual, tile_size
):
    monkeypatch.setattr(simhash, "_USUAL_SUBTRIE", usual)
    fingerprints = make_clustered_fingerprints(1200)
    node_ids = {
        signed: n for n, signed in enumerate(fingerprints.view(np.int64).tolist())
    }
    fingerprints_df = spark.createDataFrame(
        [(signed,) for signed in node_ids], "fingerprint long"
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for a, b in simhash._build_edges(fingerprints_df, 4, tile_size).collect():
        adjacency[node_ids[a], node_ids[b]] = adjacency[node_ids[b], node_ids[a]] = True
    expected = first_reachable(close(fingerprints, 4))
    assert 4 < len(set(expected)) < len(fingerprints) / 2
    assert (first_reachable(adjacency) == expected).all()


@pytest.mark.parametrize("rows", [ROWS, []])
def test_fingerprints_and_components_match_brute_force(spark, rows):
    actual = simhash.find_near_duplicates(make_documents_df(spark, rows)).collect()
    unsigned_rows = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert to_multiset(unsigned_rows) == to_multiset(
        row[:3] for row in brute_force(rows)
    )


def test_dedup_keeps_one_unmodified_row_per_component(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_rows = simhash.drop_near_duplicates(docs_df).collect()
    canonical_ids = {label: doc_id for _, _, doc_id, label in brute_force(ROWS)}
    assert to_multiset(row[:1] for row in deduped_rows) == to_multiset(
        [doc_id] for doc_id in canonical_ids.values()
    )
    assert to_multiset(deduped_rows) <= to_multiset(docs_df)


def test_plan_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force(read_sample_rows(data_dir))
    assert to_multiset(plans.near_copies(spark, data_dir)) == to_multiset(
        (doc_id, f"{doc_fingerprint:016x}", component_id)
        for doc_id, doc_fingerprint, component_id, _ in expected
    )


def test_dedup_does_not_shuffle_text_when_duplicates_are_few(spark):
    rows = [(n, make_text(n % 45, 30)) for n in range(50)]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    assert sorted(row[:2] for row in deduped_df.collect()) == rows[:45]
    final_plan, _, initial_plan = physical_plan(deduped_df).partition(
        "== Initial Plan =="
    )
    assert initial_plan and "Exchange hashpartitioning" not in final_plan


def test_removes_duplicate_texts_and_rows_with_broadcast_disabled(spark):
    unique_rows = [(n, make_text(n, 30)) for n in range(20)] + [
        (None, make_text(20, 30))
    ]
    duplicate_rows = [(n, make_text(0, 30)) for n in [*range(20, 40), None, None]]
    docs_df = make_documents_df(spark, unique_rows + duplicate_rows + unique_rows[::5])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert to_multiset(
            simhash.drop_near_duplicates(docs_df).select("doc_id", "text")
        ) == to_multiset(unique_rows)
