"""Test the quality classifier's held-out accuracy and scoring invariants."""

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import plans, quality
from roomtide.llm.quality import (
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from roomtide.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_low_quality_text,
    make_text,
)

LABEL_SCHEMA = "doc_id long, label int"
ROWS = [
    (n, make_text(n, 40) if n % 3 else make_low_quality_text(n, 40)) for n in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(n, int(n % 3 > 0)) for n in range(200)]
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (903, 1),
        (900, 1),
        (5000, 0),
    ]
    labels = spark.createDataFrame(valid_labels + edge_case_labels, LABEL_SCHEMA)
    docs = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    return train_quality_model(docs, labels, TrainingConfig(shard_examples=100))


def test_shard_averaged_model_classifies_unseen_texts(spark, model):
    docs = make_documents_df(spark, ROWS[200:])
    assert to_multiset(filter_by_quality(docs, model)) == to_multiset(
        docs.filter("doc_id % 3 > 0")
    )


def test_score_is_softmax_of_row_mean_embedding(spark, model):
    scored = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS + ROWS[:5]), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored) == to_multiset(
        EDGE_CASE_ROWS + ROWS[:5]
    )
    for row in scored:
        single_text = Texts.of(pa.array([row.text], pa.string()))
        ((buckets, weights),) = quality._iter_feature_bags(single_text, model.training)
        exp_logits = np.exp(
            model.output @ np.append(weights @ model.vectors[buckets], 1)
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_char_ngrams_use_code_points_and_respect_word_boundaries():
    feature_groups = quality._hash_features(
        Texts.of(pa.array(["né  a", "", "abcd"])), TrainingConfig()
    )
    counts = [np.diff(offsets).tolist() for _, offsets in feature_groups]
    assert counts == [[1, 1, 1], [2, 0, 1], [2, 0, 1], [3, 0, 4], [1, 0, 3]]


def test_training_respects_max_examples(spark):
    docs = make_documents_df(spark, [(1, "one"), (2, "two"), (3, "six")])
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], LABEL_SCHEMA)
    model = train_quality_model(docs, labels, TrainingConfig(max_examples=1))
    assert model.vectors.any(axis=1).sum() == 8


def test_scores_are_one_half_without_training_examples(spark):
    model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    )
    scored = score_quality(make_documents_df(spark, ROWS[:3]), model)
    assert {row.score for row in scored.collect()} == {0.5}
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = plans.load(spark, data_dir, "labels")
    rows = (
        plans.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97
