"""Test block-wise token counting against splitting whole files on the separator token."""

import numpy as np
import pytest

from roomtide.llm import token_counts
from roomtide.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import to_multiset

END_TOKEN_ID = 0x0101
FILES = {
    "mixed": np.random.default_rng(0)
    .choice([END_TOKEN_ID, 1, 2, 3, 4, 5], 500)
    .tolist()
    + [END_TOKEN_ID],
    "one long document": [7] * 300 + [END_TOKEN_ID],
    "cut-off": [1, END_TOKEN_ID, 2, 3],
    "no-separator": [9] * 40,
    "only-separators": [END_TOKEN_ID] * 20,
    # The separator's byte pattern spans the boundary between the first two token IDs.
    "straddling": [0x0100, 0x0001, END_TOKEN_ID],
    "empty": [],
}


def brute_force():
    for name, tokens in FILES.items():
        end_offsets = [i for i, token in enumerate(tokens) if token == END_TOKEN_ID]
        end_offsets += [len(tokens)] if tokens and tokens[-1] != END_TOKEN_ID else []
        for ordinal, (prev_end, end) in enumerate(zip([-1, *end_offsets], end_offsets)):
            yield f"{name}.bin", ordinal, prev_end + 1, end - prev_end - 1, end < len(
                tokens
            )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), ("<u2", 1 << 21)]
)
@pytest.mark.parametrize("stretch", [3, 4096])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens, stretch
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", stretch)
    for name, tokens in FILES.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(tokens, dtype).tobytes())
    actual = count_tokens(
        list_token_files(spark, str(tmp_path)), END_TOKEN_ID, dtype, block_tokens
    ).collect()
    assert to_multiset(
        (row.path.rpartition("/")[2], *row[1:]) for row in actual
    ) == to_multiset(brute_force())


def test_ignores_null_and_duplicate_listings_and_truncated_last_token(spark, tmp_path):
    path = tmp_path / "torn.bin"
    path.write_bytes(np.array([5, 6, END_TOKEN_ID], "<u2").tobytes() + b"\x01")
    file_rows = [
        (str(path), 7, 1, 1),
        (str(path), 7, 2, 2),
        (None, 4, 3, 3),
        ("missing", None, 4, 4),
    ]
    files_df = spark.createDataFrame(
        file_rows, "path string, length long, size int, first int"
    )
    assert count_tokens(files_df, END_TOKEN_ID).collect() == [
        (str(path), 0, 0, 2, True)
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), END_TOKEN_ID).collect()
        == []
    )
