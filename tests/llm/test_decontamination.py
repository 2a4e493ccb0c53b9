"""Test spaced-seed decontamination against a brute-force search over all alignments."""

import re
from itertools import combinations

import pytest

from roomtide.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df, make_text

LONG, EXACT, SHORT, TINY = (
    make_text(seed, num_words) for seed, num_words in enumerate((40, 13, 9, 5), 1)
)
BENCHMARK_ITEMS = [
    (1, LONG),
    (1, LONG),
    (2, EXACT),
    (3, SHORT),
    (4, TINY),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [
    (7, "la " * 30),
    (None, make_text(8, 20)),
    (9, f"{make_text(9, 6)} {LONG}"),
]


def replace_words(text, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


ROWS = [
    (
        1,
        f"{make_text(11, 20)}\n{LONG.replace(' ', ',  ').upper()}! {make_text(12, 20)}",
    ),
    (2, replace_words(LONG, range(0, 40, 6))),
    (3, replace_words(LONG, range(0, 40, 3))),
    (4, replace_words(EXACT, (2, 6, 10))),
    (5, f"{SHORT} {make_text(13, 3)} {SHORT}"),
    (6, replace_words(SHORT, [8])),
    (7, f"{TINY} {make_text(14, 20)}"),
    (8, " ".join(EXACT.split()[:9])),
    (9, " ".join(EXACT.split()[9:])),
    (10, "la " * 100),
    (None, f"{make_text(8, 20)} {EXACT}"),
    (11, EXACT),
    (11, EXACT),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


def brute_force(text):
    def tokenize(text):
        return list(re.finditer(rb"[^\s!-/:-@\[-`{-~]+", (text or "").lower().encode()))

    doc_tokens = tokenize(text)
    doc_words = [token[0] for token in doc_tokens]
    for item_id, item_text in set(BENCHMARK_ITEMS):
        item_words = [token[0] for token in tokenize(item_text)]
        width, max_substitutions = (
            (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
        )
        item_windows = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        covered = set()
        for pos in range(len(doc_words) - width + 1) if width >= 8 else ():
            doc_window = doc_words[pos : pos + width]
            candidates = item_windows if set(doc_window[:3]) & set(item_words) else ()
            if any(
                sum(map(bytes.__ne__, doc_window, window)) <= max_substitutions
                for window in candidates
            ):
                covered.update(range(pos, pos + width))
        span_starts, span_ends = (
            sorted(n for n in covered if n + step not in covered) for step in (-1, 1)
        )
        for first, last in zip(span_starts, span_ends):
            yield item_id, doc_tokens[first].start(), doc_tokens[
                last
            ].end(), last - first + 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_overlaps_match_brute_force(spark, benchmark, block_bytes):
    docs = make_documents_df(spark, ROWS + EDGE_CASE_ROWS, partitions=1)
    actual = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert to_multiset(
        (row.doc_id, frozenset(map(tuple, row.overlaps))) for row in actual
    ) == to_multiset(
        (doc_id, frozenset(brute_force(text))) for doc_id, text in ROWS + EDGE_CASE_ROWS
    )


def test_detects_overlap_with_any_two_substitutions(spark, benchmark):
    rows = list(
        enumerate(
            replace_words(EXACT, positions) for positions in combinations(range(13), 2)
        )
    )
    assert drop_contaminated(make_documents_df(spark, rows), benchmark).collect() == []


def test_clean_rows_stay_unchanged(spark, benchmark):
    clean_rows = [row for row in ROWS if row[0] in (3, 4, 6, 7, 8, 9)] + EDGE_CASE_ROWS
    decontaminated_df = drop_contaminated(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS), benchmark
    )
    assert to_multiset(decontaminated_df) == to_multiset(
        make_documents_df(spark, clean_rows)
    )


def test_spans_use_original_byte_offsets_when_case_folding_changes_length(
    spark, benchmark
):
    docs = make_documents_df(spark, [(1, f"İİİ ẞ {EXACT} end")])
    ((overlap,),) = (
        row.overlaps for row in find_contamination(docs, benchmark).collect()
    )
    assert docs.first().text.encode()[overlap.start : overlap.end].decode() == EXACT


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        MatchConfig(substitutions=3)


def test_empty_input(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        make_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
