"""Test the sharded language model against a dict-based reference, and its data structures."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import plans, tallies
from roomtide.llm.elias_fano import EliasFano, Level
from roomtide.llm.files import mmap_arrays, write_arrays
from roomtide.llm.language_model import LanguageModel, score_texts, train_language_model
from roomtide.llm.tallies import Tally
from roomtide.llm.texts import Texts
from roomtide.sources.scratch import store
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_text, split_words
from tests.llm.sql import assert_matches_sql

DISCOUNTS = (0.7, 1.2)
TRAINING_ROWS = [
    (n, make_text(n, 80, "ka mo ri").replace(" mo", " the mo")) for n in range(60)
] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [(500, make_text(500, 90, "ka mo ri")), (501, "the THE unheard of")]


def quantize_neg_log_prob(probability: float) -> int:
    return round(-16 * math.log10(probability))


def brute_force(rows, order, id_bits):
    def tokenize(text):
        return [*split_words(text), None]

    vocabulary = sorted({word for _, text in rows for word in split_words(text)})
    hashes = Texts.of(pa.array(vocabulary)).words().hashes()
    ids = dict(zip(vocabulary, (hashes >> (64 - id_bits)).tolist())) | {None: 0}

    def ngrams(text):
        padded = [0] * (order - 1) + [ids[token] for token in tokenize(text)]
        return [
            tuple(padded[pos : pos + order]) for pos in range(len(padded) - order + 1)
        ]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    smoothed_counts = Counter()
    for token, count in counts.items():
        smoothed_counts[ids[token]] += count + 1
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for _, text in TRAINING_ROWS for ngram in ngrams(text)):
        for start in range(order - 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    context_stats = {
        history: (
            word_counts.total(),
            sum(DISCOUNTS[min(count, 2) - 1] for count in word_counts.values()),
        )
        for history, word_counts in counts_by_context.items()
    }
    for doc_id, text in rows:
        gain, tokens = 0, tokenize(text)
        for *history, word in ngrams(text):
            unigram_cost = cost = quantize_neg_log_prob(
                max(smoothed_counts[word], 1) / smoothed_total
            )
            for length in range(1, order):
                if (context := tuple(history[-length:])) in context_stats:
                    (total, discount_mass), count = (
                        context_stats[context],
                        counts_by_context[context][word],
                    )
                    interpolated_count = (
                        count
                        - DISCOUNTS[min(count, 2) - 1]
                        + discount_mass * 10 ** (-cost / 16)
                    )
                    cost = (
                        quantize_neg_log_prob(interpolated_count / total)
                        if count
                        else cost + quantize_neg_log_prob(discount_mass / total)
                    )
            gain += unigram_cost - cost
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), base_score, base_score + gain / 16


@pytest.mark.parametrize(
    ("order", "id_bits", "shard_bytes"),
    [(2, 22, 1 << 20), (3, 22, 8_000), (4, 10, 60_000)],
)
def test_scores_match_brute_force_for_any_shard_size(
    spark, tmp_path, order, id_bits, shard_bytes
):
    docs = make_documents_df(spark, TRAINING_ROWS)
    model_dir = str(tmp_path)
    rows = TRAINING_ROWS + HELD_OUT_ROWS
    model = train_language_model(
        docs, model_dir, order, DISCOUNTS, id_bits, shard_bytes
    )
    assert model == LanguageModel.open(spark, model_dir)
    assert model.tokens == sum(len(split_words(text)) + 1 for _, text in TRAINING_ROWS)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), round(row[3], 3)))

    scored = sort_rows(score_texts(make_documents_df(spark, rows), model).collect())
    for row, expected in zip(
        scored, sort_rows(brute_force(rows, order, id_bits)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=1e-9)
    with pytest.raises(FileExistsError):
        train_language_model(docs, model_dir)


def test_empty_input(spark, tmp_path):
    model = train_language_model(
        make_documents_df(spark, []), str(tmp_path), id_bits=10
    )
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    assert score_texts(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_plan_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_root
):
    dataset_dir = str(data_root / "sf0.1")
    scores = store(plans.language_model_scores(spark, dataset_dir))
    assert_matches_sql(
        scores.drop("score"), plans.LANGUAGE_MODEL_SCORES_SQL, dataset_dir
    )
    score, base_score = (
        scores.filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert base_score < score < 0


@settings(deadline=None)
@given(
    st.integers(0, 62).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=300)
    )
)
def test_elias_fano_access_and_successor(numbers):
    values = np.sort(np.array(numbers, np.int64))
    encoded = EliasFano.of(values)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    queries = np.concatenate([values, values + 1, values // 2, [0, 2**62]]).astype(
        np.int64
    )
    positions, is_exact = encoded.successor(queries)
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_exact.tolist() == np.isin(queries, values).tolist()


def test_level_is_compact_and_searchable_when_memory_mapped(tmp_path):
    keys = np.unique(np.random.default_rng(0).integers(0, 1_000_000, 100_000))
    path = tmp_path / "level"
    write_arrays(str(path), Level.of(*np.divmod(keys, 1000), 1000).arrays())
    assert 8 * path.stat().st_size < 8 * len(keys)
    level = Level.from_arrays(mmap_arrays(str(path)))
    assert not level.labels.low.flags.writeable
    expected = np.full(1_000_000, -1)
    expected[keys] = np.arange(len(keys))
    assert (level.find(*np.divmod(np.arange(1_000_000), 1000)) == expected).all()


@pytest.mark.parametrize("greatest", [1, 5, 2**62])
def test_merging_packed_tallies_sums_counts(monkeypatch, greatest):
    monkeypatch.setattr(tallies, "_MERGE_ROWS", 10)
    parts = [
        np.random.default_rng(n).integers(0, greatest, (3, n)) for n in (0, 1, 90, 200)
    ]
    partial_tallies = [Tally.of(list(part)) for part in parts + parts]
    merged = Tally.merge(
        (tally.deal(tally.columns[2] % 3)["payload"] for tally in partial_tallies), 3
    )
    expected = Counter(zip(*np.hstack(parts + parts)))
    assert list(zip(zip(*merged.columns), merged.counts)) == sorted(expected.items())
