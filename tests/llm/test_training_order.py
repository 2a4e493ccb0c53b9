"""Test training shard permutation, lossless round trips and resumable reads."""

from pathlib import Path

import numpy as np
import pytest

from roomtide.llm.training_order import (
    Permutation,
    TrainingShards,
    write_training_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df, make_text

ROWS = [(n, make_text(n, n)) for n in range(40)] + EDGE_CASE_ROWS
LAYOUT = {"sequence_length": 127, "shard_sequences": 200}


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards"))
    write_training_shards(
        make_documents_df(spark, ROWS), tokenizer, output_dir, key=7, **LAYOUT
    )
    return TrainingShards.open(spark, output_dir)


def read_shard_tokens(shards, *slot_range):
    return np.concatenate(list(shards.read(*slot_range)))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, key=1)
    indices = np.arange(size)
    assert np.sort(permutation.forward(indices)).tolist() == indices.tolist()
    assert (
        permutation.backward(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(10_000)
    slots, other_key_slots = (
        Permutation(len(indices), key).forward(indices) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([slots, indices, np.roll(slots, 1), other_key_slots])[0, 1:]
        ).max()
        < 0.05
    )


def test_unshuffling_recovers_every_document(shards, expected_ids):
    tokens = read_shard_tokens(shards)[
        shards.order.forward(np.arange(shards.sequences))
    ].ravel()
    assert (tokens[shards.tokens :] == shards.end_id).all()
    *documents, padding = np.split(
        tokens, np.flatnonzero(tokens[: shards.tokens] == shards.end_id) + 1
    )
    assert len(padding) == -shards.tokens % shards.sequence_length
    assert to_multiset(ids[:-1].tolist() for ids in documents) == to_multiset(
        expected_ids(text) for _, text in ROWS
    )


def test_shards_have_fixed_size_and_reads_resume_from_any_slot(spark, shards):
    file_sizes = [
        Path(shards.path(shard)).stat().st_size for shard in range(shards.shards)
    ]
    assert len(file_sizes) > 2 and set(file_sizes[:-1]) == {2 * 127 * 200}
    all_sequences = read_shard_tokens(shards)
    assert (read_shard_tokens(shards, 199, 402) == all_sequences[199:402]).all()
    rows = shards.scan(spark).orderBy("slot").collect()
    assert [bytes(row.ids) for row in rows] == [ids.tobytes() for ids in all_sequences]
    assert sum(row.n_tokens for row in rows) == shards.tokens


def test_shards_are_independent_of_input_order(spark, tokenizer, shards, tmp_path):
    reversed_df = make_documents_df(spark, ROWS[::-1], partitions=1)
    rewritten_shards = write_training_shards(
        reversed_df, tokenizer, str(tmp_path), key=7, **LAYOUT
    )
    assert (read_shard_tokens(rewritten_shards) == read_shard_tokens(shards)).all()
    with pytest.raises(FileExistsError):
        write_training_shards(reversed_df, tokenizer, str(tmp_path))


def test_empty_input_produces_no_sequences(spark, tokenizer, tmp_path):
    shards = write_training_shards(
        make_documents_df(spark, []), tokenizer, str(tmp_path)
    )
    assert list(shards.read()) == shards.scan(spark).collect() == []
