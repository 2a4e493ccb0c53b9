"""Test the corpus pipeline stages individually and end to end."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_low_quality_text,
    make_text,
)

ITEM = make_text(700, 30)
FOOTER = make_text(701, 8)
HIGH_QUALITY_ROWS = [(n, make_text(n, 60)) for n in range(100)]
LOW_QUALITY_ROWS = [(n, make_low_quality_text(n, 60)) for n in range(100, 160)]
# Synthetic cases for the deduplication and decontamination stages.
INJECTED_ROWS = [
    (200, f"{make_text(200, 60)}\n{FOOTER}"),
    (201, f"{make_text(201, 60)}\n{FOOTER}"),
    (202, make_text(202, 2000)),
    (203, f"{make_text(202, 2000)} ka"),
    (204, f"{make_text(204, 40)} {ITEM} {make_text(205, 40)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, len(text))
        for n, text in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
    ]
    tables = {
        "documents": (rows, "doc_id long, text string, n_chars long"),
        "labels": ([(n, int(n < 100)) for n in range(150)], "doc_id long, quality int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder, expected_ids):
    expected = dict(HIGH_QUALITY_ROWS) | {
        200: INJECTED_ROWS[0][1],
        201: make_text(201, 60),
        202: make_text(202, 2000),
    }
    actual = corpus_pipeline.run(spark, folder).select("doc_id", "token_ids").collect()
    assert sorted(actual) == [
        (doc_id, expected_ids(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_extra_columns_and_handles_edge_cases(spark, folder, stage):
    docs = make_documents_df(spark, HIGH_QUALITY_ROWS[:3] + EDGE_CASE_ROWS)
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert {row[2:] for row in rows} == {CONFLICTING_COLUMNS}
    assert set(HIGH_QUALITY_ROWS[:3]) <= {row[:2] for row in rows}
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []


def test_n_chars_is_recomputed_after_line_deduplication(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    assert deduplicated_df.filter("doc_id = 201").collect() == [
        (201, make_text(201, 60), len(make_text(201, 60)))
    ]
