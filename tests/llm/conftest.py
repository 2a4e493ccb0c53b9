"""Fixtures for the corpus operators."""

import pytest
import tiktoken

from roomtide.llm import pieces, plans


@pytest.fixture(scope="session")
def tokenizer():
    return plans.load_tokenizer()


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    """Return a function that computes reference token IDs for a text using tiktoken."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        "", pat_str=pieces.PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")
