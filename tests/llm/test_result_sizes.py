"""Results that tasks read directly from files must not be broadcast: Spark underestimates their size."""

import pytest

from roomtide.llm.language_model import score_texts, train_language_model
from roomtide.llm.substring_dedup import remove_duplicate_substrings
from roomtide.llm.training_order import write_training_shards
from tests.llm.corpora import make_documents_df, make_text
from tests.support import physical_plan


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, [(n, make_text(n, 50)) for n in range(3)], partitions=1
    )


def is_broadcast_in_a_join(df, join_key):
    large_df = df.sparkSession.range(10**12).toDF(join_key)
    return "BroadcastHashJoin" in physical_plan(large_df.join(df, join_key))


def test_scores_are_not_broadcast(docs, tmp_path):
    model = train_language_model(docs, str(tmp_path), id_bits=8)
    assert not is_broadcast_in_a_join(
        score_texts(docs, model).filter("score < -9"), "doc_id"
    )


def test_deduplicated_texts_are_not_broadcast(docs):
    assert not is_broadcast_in_a_join(remove_duplicate_substrings(docs), "doc_id")


def test_scanned_sequences_are_not_broadcast(spark, docs, tokenizer, tmp_path):
    shards = write_training_shards(docs, tokenizer, str(tmp_path), sequence_length=16)
    assert not is_broadcast_in_a_join(shards.scan(spark), "slot")
