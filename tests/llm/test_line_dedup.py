"""Test line deduplication against a dict-based reference, and the line index lifecycle."""

import math
import re

import pyarrow.parquet as pq
import pytest

from roomtide.llm import plans
from roomtide.llm.line_dedup import LineIndex, drop_lines, find_duplicate_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_text,
)
from tests.llm.sql import assert_matches_sql
from tests.support import physical_plan

FOOTER = "All rights reserved"
ROWS = [
    (1, f"{FOOTER}\nnine char\n{FOOTER}\n"),
    (2, f"\t all RIGHTS reserved\x0b\r\nnine char\n\xa0{FOOTER}\nexactly 10"),
    (3, "EXACTLY 10\nÉcole normale\nééééééééé\n\n"),
    (4, "école normale\nÉCOLE NORMALE\nééééééééé"),
    (5, f"{FOOTER}\n{FOOTER}"),
    (None, f"{FOOTER}\nonly without an id"),
    (None, "only without an id"),
    *(
        (n, f"{make_text(n % 7, 5)}\n{make_text(n, 9)}\n{FOOTER}")
        for n in range(10, 60)
    ),
]


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ranked = [
        (math.inf if n is None else n, n, (text or "").split("\n")) for n, text in rows
    ]
    min_rank_by_key = {}
    for rank, _, lines in ranked:
        for key in map(normalize, lines):
            min_rank_by_key[key] = min(rank, min_rank_by_key.get(key, rank))
    for rank, doc_id, lines in ranked:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_key[normalize(line)] == rank
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def collect_deduplicated_rows(docs, duplicates):
    return to_multiset(
        drop_lines(docs, duplicates, "n_dropped").select("doc_id", "text", "n_dropped")
    )


@pytest.mark.parametrize(
    ("rows", "batches"),
    [(ROWS + EDGE_CASE_ROWS, 1), (ROWS + EDGE_CASE_ROWS, 5), ([], 4)],
)
def test_matches_brute_force_for_any_batch_count(spark, rows, batches):
    docs = make_documents_df(spark, rows)
    duplicates = find_duplicate_lines(docs, batches)
    assert collect_deduplicated_rows(docs, duplicates) == to_multiset(brute_force(rows))
    assert to_multiset(
        drop_lines(docs, duplicates).drop("doc_id", "text")
    ) == to_multiset([CONFLICTING_COLUMNS] * len(rows))


def test_reopened_index_compacts_and_handles_batch_replay(spark, tmp_path):
    batches = [make_documents_df(spark, ROWS[7:][start::4]) for start in range(4)]
    batch_results, runs_per_level = [], []
    for batch in [*batches, batches[1]]:
        index, duplicates = LineIndex.open(
            spark, str(tmp_path), buckets=2, fan_in=2
        ).add(batch)
        batch_results.append(collect_deduplicated_rows(batch, duplicates))
        runs_per_level.append([len(level) for level in index.levels])
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert batch_results[4] == batch_results[1]
    retained_lines = [
        line
        for batch in batch_results[:4]
        for _, text, _ in batch
        for line in text.split("\n")
    ]
    assert sorted(retained_lines) == sorted(
        {line for _, text in ROWS[7:] for line in text.split("\n")}
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_runs_are_sorted_and_merged_without_shuffle(spark, tmp_path, monkeypatch):
    write_plans, original_write = [], LineIndex._write

    def spy_write(index, entries):
        write_plans.append(physical_plan(entries))
        return original_write(index, entries)

    monkeypatch.setattr(LineIndex, "_write", spy_write)
    index = LineIndex.open(spark, str(tmp_path), buckets=3, fan_in=2)
    for batch in (ROWS[:30], ROWS[30:]):
        index, _ = index.add(make_documents_df(spark, batch))
    operator_counts = [
        (plan.count("SortMergeJoin"), plan.count("Exchange")) for plan in write_plans
    ]
    # Joining a batch to an existing run adds no extra shuffle, and merging runs needs none at all.
    assert operator_counts == [(0, 2), (1, 2), (1, 0)]
    for file in tmp_path.rglob("*.parquet"):
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(set(hashes))


def test_plan_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    result = plans.deduplicate_lines(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert_matches_sql(result, plans.REPEATED_LINES_SQL, data_dir)
