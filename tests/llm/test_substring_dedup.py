"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from roomtide.llm import plans
from roomtide.llm.substring_dedup import remove_duplicate_substrings
from roomtide.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_text,
    read_sample_rows,
)


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), deduped_text


def assert_equals_brute_force(spark, rows, min_length, **options):
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), min_length, **options
    ).collect()
    actual_tuples = (
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    )
    assert to_multiset(actual_tuples) == to_multiset(brute_force(rows, min_length))


@pytest.mark.parametrize("alphabet", [b"a", b"\0\xff", b"abc", bytes(range(256))])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet):
    for size in (0, 1, 2, 3, 9, 100, 1500):
        data = bytes(random.Random(size).choices(alphabet, k=size))
        data += data[size // 3 : size // 2] * 2
        suffix_starts = suffix_array(data)
        suffixes = [data[start:] for start in suffix_starts]
        assert suffixes == sorted(data[start:] for start in range(len(data)))
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert (
            permuted_lcp_array(data, suffix_starts)[suffix_starts].tolist()
            == expected_lcp
        )


def test_dedup_handles_boundary_cases(spark):
    at_threshold, below_threshold, split_text = (
        make_text(seed, 90, "ka mo ri tu se") for seed in (1, 2, 3)
    )
    rows = [
        (1, f"<{at_threshold[:200]}>"),
        (2, f"é{at_threshold[:200]}é"),
        (3, f"<{below_threshold[:199]}>"),
        (4, f"[{below_threshold[:199]}]"),
        (5, split_text[:150]),
        (6, split_text[150:300]),
        (7, split_text),
        (8, f"{make_text(4, 50)} | {make_text(5, 30)} | {make_text(4, 50)}"),
        (9, "x" * 200),
        (10, "y" * 201),
        (11, "abc" * 68),
        (12, f"é{make_text(6, 50)}è"),
        (13, f"ĩ{make_text(6, 50)}é"),
        (14, dict(EDGE_CASE_ROWS)[906][30_000:70_000]),
    ]
    assert_equals_brute_force(spark, rows + EDGE_CASE_ROWS, 200)


def test_dedup_handles_skewed_anchors(spark):
    shared_texts = make_text(1, 4), make_text(2, 30)
    rows = [
        (n, f"{make_text(n, 8)} {shared_texts[n % 2]} {make_text(1000 + n, 8)}")
        for n in range(3, 400)
    ]
    rows += [(400 + n, make_text(0, 40)) for n in range(200)]
    rows += [
        (600 + n, "".join(random.Random(n).choices("ab", [9, 1], k=150)))
        for n in range(40)
    ]
    assert_equals_brute_force(spark, rows, 50, shard_bytes=8_000)


def test_dedup_handles_periodic_runs_of_many_lengths(spark):
    rows = [
        (length, f"{length} {'=' * length} {length}") for length in range(190, 1400)
    ]
    rows += [(-length, f"<{('-+' * length)[:length]}>") for length in range(190, 1400)]
    assert_equals_brute_force(spark, rows, 200)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "too short"), (2, "too short")]]
)
def test_dedup_handles_empty_null_and_short_input(spark, rows):
    assert_equals_brute_force(spark, rows, 200)


def test_plan_matches_brute_force_on_sample_data(spark, data_dir):
    assert to_multiset(plans.repeated_passages(spark, data_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force(
            read_sample_rows(data_dir), 200
        )
    )
