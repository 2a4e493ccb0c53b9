"""Test BPE encoding against a reference implementation, and encode/decode round trips."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import bpe, pieces, plans
from roomtide.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df

EDGE_CASE_FRAGMENTS = [
    *"'stmdSé1½!漢🙂",
    "re",
    "ve",
    "ll",
    *" \n\t\x1c\x85\xa0 ́",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_pretokenization_and_token_ids_match_reference(tokenizer, expected_ids, texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    matches = [
        match.encode()
        for text in texts
        for match in regex.findall(pieces.PRETOKENIZE_PATTERN, text)
    ]
    assert pieces.split(batch, tokenizer.classes).to_arrow().to_pylist() == matches
    assert tokenizer.encode(batch).to_pylist() == [expected_ids(text) for text in texts]


def test_unicode_character_classes_match_reference(tokenizer, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s {chr(code_point)}1"
            for code_point in code_points[n::50]
        )
        for n in range(50)
    ]
    assert tokenizer.encode(Texts.of(pa.array(texts))).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encodes_pieces_of_varying_length(tokenizer, expected_ids):
    sizes = [*range(1, 20), 127, 128, 129, 257, 20_000]
    texts = ["".join(random.Random(size).choices("thean", k=size)) for size in sizes]
    texts += [char * size for char in "a -" for size in sizes]
    assert tokenizer.encode(Texts.of(pa.array(texts))).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=30), max_size=5))
def test_arbitrary_bytes_round_trip(tokenizer, texts):
    ids = tokenizer.encode(Texts.of(pa.array(texts, pa.binary())))
    assert tokenizer.decode(ids).to_pylist() == texts


def test_ties_merge_leftmost_and_vocabulary_tokens_are_not_split():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    tokenizer = bpe.Tokenizer.of(byte_ranks | {b"aa": 256, b"xyz": 257})
    ids = tokenizer.encode(Texts.of(pa.array(["aaa", "xyz", "xyzx"])))
    assert ids.to_pylist() == [[256, 97], [257], list(b"xyzx")]
    with pytest.raises(ValueError, match="gaps"):
        bpe.Tokenizer.of(byte_ranks | {b"aa": 300})


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_dataframe_round_trip(spark, expected_ids, rows):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc_id, text or "", expected_ids(text)) for doc_id, text in rows]
    assert to_multiset(
        plans.encode_and_decode(make_documents_df(spark, rows)).drop("token_ids")
    ) == to_multiset(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    )


def test_separate_encode_and_decode_match_encode_decode(spark, tokenizer):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, partitions=1)
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded_df.collect() == bpe.encode_decode(docs, tokenizer).collect()


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [], [0, 1], [0, None], [-1], [tokenizer.size]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()]
    assert decoded == [None, b"", b'!"', None, None, None]
