"""Test exact deduplication against a group-by-text reference, and the hash index structure."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from roomtide.llm import plans
from roomtide.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df, make_text
from tests.llm.sql import assert_matches_sql
from tests.support import physical_plan

ROWS = [(n, make_text(n % 150 if n % 3 else 0, 20)) for n in range(400)]
NEAR_DUPLICATE_ROWS = list(enumerate(["café", "café", "Café", "café ", "café"], 500))


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_bytes": 20_000}, {"bucket_bytes": 20_000, "hash_bits": 2}]
)
def test_bucket_splits_and_hash_collisions_do_not_change_groups(
    spark, tmp_path, settings
):
    rows = ROWS + NEAR_DUPLICATE_ROWS + EDGE_CASE_ROWS
    groups = find_exact_duplicates(
        make_documents_df(spark, rows), str(tmp_path), **settings
    )
    assert to_multiset(groups.drop("text_sha256")) == to_multiset(brute_force(rows))


def test_hash_directory_doubles_as_batches_are_inserted(spark, tmp_path):
    index_dir, depths = str(tmp_path), []
    for batch in (ROWS[:3], ROWS[3:40], ROWS[40:]):
        index = HashIndex.open(spark, index_dir, bucket_bytes=4_000).insert(
            make_documents_df(spark, batch)
        )
        depths.append(index.depth)
    assert 0 == depths[0] < depths[1] < depths[2]
    groups = index.groups_of(make_documents_df(spark, ROWS))
    assert to_multiset(groups.drop("text_sha256")) == to_multiset(brute_force(ROWS))

    slots = index.slots().collect()
    assert sorted(row.slot for row in slots) == list(range(2**index.depth))
    for (min_key, local_depth, file), count in Counter(
        row[1:] for row in slots
    ).items():
        assert count == 2 ** (index.depth - local_depth)
        entries = pq.read_table(tmp_path / file).to_pylist() if file else []
        assert all(
            min_key <= entry["key"] < min_key + 2 ** (62 - local_depth)
            for entry in entries
        )
        assert sum(len(entry["text"]) for entry in entries) <= 4_000

    updated_index = index.insert(make_documents_df(spark, [(1000, ROWS[1][1])]))
    assert (
        len(
            {row.file for row in updated_index.slots().collect()}
            - {row.file for row in slots}
        )
        == 1
    )
    assert (
        updated_index.groups_of(make_documents_df(spark, ROWS[1:2])).first().keep_id
        == 1000
    )


def test_batch_replay_after_restart_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path)
    first_batch = make_documents_df(spark, ROWS[:40])
    second_batch = make_documents_df(spark, ROWS[40:])
    for batch_no, batch in [
        (0, first_batch),
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
    ]:
        find_exact_duplicates(batch, index_dir, batch_no)
    index = HashIndex.open(spark, index_dir)
    groups = index.groups_of(make_documents_df(spark, ROWS))
    assert to_multiset(groups.drop("text_sha256")) == to_multiset(brute_force(ROWS))
    with pytest.raises(ValueError, match="cannot follow"):
        index.insert(first_batch, batch_no=0)


def test_empty_input(spark, tmp_path):
    assert (
        find_exact_duplicates(make_documents_df(spark, []), str(tmp_path)).collect()
        == []
    )


def test_plan_matches_sql_and_does_not_broadcast_index(spark, data_dir):
    result = plans.exact_copies(spark, data_dir)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, plans.EXACT_COPIES_SQL, data_dir)
