"""Distributed training and scoring for a sharded n-gram language model.

Texts are tokenized into ASCII-lowercased words followed by an end token. The model has two parts:

* The vocabulary counts tokens by hash and provides the add-one smoothed base probability.
* The tries give the factor by which a history scales a token's probability. They represent tokens
  as hashed ids, ranked by frequency. Tokens with the same id share that factor, so probabilities
  still sum to one, and the number of successors per history is bounded by the number of ids.

The full model is never loaded on one machine. Each task builds one shard and writes it to shared
storage. For scoring, each pack of texts sends its distinct n-grams to tasks that memory-map the
relevant shards and return one value per n-gram. Only the fixed-size id table is read everywhere.
To limit skew, counts are pre-aggregated in each task before any shuffle, n-grams are
hash-partitioned for the final aggregation, and Spark splits a hot shard's lookups across tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from roomtide.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_offsets,
    slices_by_size,
    expand_ranges,
    stable_argsort,
    segment_sums,
)
from roomtide.llm.documents import disable_broadcast, text_bytes, total_bytes
from roomtide.llm.elias_fano import EliasFano
from roomtide.llm.files import mmap_arrays, write_arrays
from roomtide.llm.ngram_trie import STEPS_PER_DECADE, NgramTrie, quantise
from roomtide.llm.packs import PackStore
from roomtide.llm.tallies import (
    Tally,
    pack_rows_by_shard,
    distinct_rows,
    encode_varints,
    decode_varints,
    unpack_rows,
)
from roomtide.llm.texts import Texts, text_chunks, text_slices
from roomtide.sources.scratch import create_scratch_folder
from roomtide.sources.storage import Location

_HASH_BITS = 62
_END_TOKEN = 0
# Bytes of text whose n-gram counts a task pre-aggregates before the shuffle.
_BLOCK_BYTES = 12 << 20
_UNPACK_BYTES = 1 << 18

# A message holds n-grams of one `length` for one shard. Unigrams are stored as token hashes.
_MESSAGE_SCHEMA = "shard int, payload array<binary>, length long"


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a model in ``folder``, trained on ``tokens`` tokens (``distinct`` unique)."""

    folder: str
    order: int
    id_bits: int
    shards: int
    tokens: int = 0
    distinct: int = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(
            **Location(spark, folder).read_json("model.json") | {"folder": folder}
        )

    def slot_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id table slot for each token hash."""
        return hashes >> (_HASH_BITS - self.id_bits)

    def vocabulary_shard(self, hashes: np.ndarray) -> np.ndarray:
        return self.slot_of(hashes) % self.shards


@dataclass(frozen=True)
class _Ids:
    """Lookup tables from slot to id, and from id to its cost, first shard and shard count."""

    by_slot: np.ndarray
    costs: np.ndarray
    homes: np.ndarray
    lanes: np.ndarray

    @classmethod
    def of(cls, model: LanguageModel) -> "_Ids":
        return cls(*mmap_arrays(f"{model.folder}/ids"))

    def trie_shard(self, history: list[np.ndarray], num_shards: int) -> np.ndarray:
        """Shard histories by most recent word, salting frequent words with the preceding one."""
        salt = history[1] % self.lanes[history[0]] if len(history) > 1 else 0
        return (self.homes[history[0]] + salt) % num_shards


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 2,
    discounts: tuple[float, ...] = (0.9, 1.3, 1.5),
    id_bits: int = 22,
    shard_bytes: int = 24 << 20,
) -> LanguageModel:
    """Train a model on all n-grams in ``docs`` and write it to a new or empty ``folder``.

    Duplicate rows are counted each time. With empty input, every token has probability one.

    Args:
        order: Maximum n-gram length. Must be at least 2.
        discounts: Discounts for n-grams seen once, twice and so on, reserving mass for unseen ones.
        id_bits: Token id width. The tries distinguish ``2 ** id_bits`` ids.
        shard_bytes: Bytes of text per shard. Controls task memory and does not affect scores.
    """
    spark = docs.sparkSession
    if order < 2 or not all(
        0 < discount <= count for count, discount in enumerate(discounts, 1)
    ):
        raise ValueError(
            "order must be at least 2, and each discount in (0, its count]"
        )
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    num_bytes = total_bytes(docs)
    parallelism = min(spark.sparkContext.defaultParallelism, num_bytes >> 20)
    model = LanguageModel(
        folder, order, id_bits, max(1, parallelism, math.ceil(num_bytes / shard_bytes))
    )
    texts = docs.select(text_bytes())
    model = _write_vocabulary(texts, model)
    _write_tries(texts, model, discounts)
    Location(spark, folder).create_json("model.json", asdict(model))
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each text. A text without words has only the end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (vocabulary only) and ``score`` (full model) for each row. Null text is treated as empty. Rows
    with null or duplicate ids are scored independently, and other columns are ignored.
    """
    packs = PackStore(create_scratch_folder(docs.sparkSession))
    responses = (
        packs.visit(
            packs.fill(docs),
            partial(_build_lookup_requests, model),
            f"{_MESSAGE_SCHEMA}, pack long",
        )
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "length")
        .mapInArrow(
            partial(_serve_lookup_requests, model),
            "shard int, length long, pack long, answers binary",
        )
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return disable_broadcast(
        packs.visit(responses, partial(_score_pack, model), schema)
    )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text within it."""
    hashes, lengths = [], []
    for rows in text_slices(column):
        words = Texts.of(column[rows]).lower().words()
        word_hashes = (words.hashes() >> (64 - _HASH_BITS)).view(np.int64)
        hashes.append(np.insert(word_hashes, words.offsets[1:], _END_TOKEN))
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _build_ngrams(
    token_ids: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the history columns (most recent first, padded with end tokens), then the tokens."""
    columns = [token_ids]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets[:-1]] = token_ids[-1]
    return [*columns[1:], token_ids]


def _with_labels(messages: pa.RecordBatch, **labels: int) -> pa.RecordBatch:
    for name, value in labels.items():
        messages = messages.append_column(name, np.full(len(messages), value))
    return messages


def _iter_message_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted messages by shard and n-gram length into batches small enough to unpack."""
    for batch in batches:
        part_sizes = pc.binary_length(batch["payload"].values).to_numpy()
        payload_sizes = segment_sums(part_sizes, batch["payload"].offsets.to_numpy())
        group_offsets = run_offsets(
            batch["shard"].to_numpy(), batch["length"].to_numpy()
        )
        for start, end in pairwise(group_offsets):
            for rows in slices_by_size(payload_sizes[start:end], _UNPACK_BYTES):
                yield batch[start:end][rows]


def _group_batches_by(column: str, batches: Iterator[pa.RecordBatch]) -> groupby:
    return groupby(batches, lambda batch: batch[column][0].as_py())


def _map_shards(
    messages: DataFrame,
    num_shards: int,
    lengths: range,
    func: Callable[[int, Iterator[Tally]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per shard with that shard's merged counts for each n-gram length."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in _group_batches_by(
            "shard", _iter_message_batches(batches)
        ):
            tallies = (
                Tally.merge((batch["payload"] for batch in length_batches), length)
                for length, length_batches in _group_batches_by("length", shard_batches)
            )
            yield from func(shard, tallies)

    placeholders = messages.sparkSession.range(num_shards, numPartitions=1).select(
        col("id").cast("int"), lit(None), explode(lit(list(lengths)))
    )
    partitioned = messages.union(placeholders).repartitionById(num_shards, "shard")
    return partitioned.sortWithinPartitions("shard", "length").mapInArrow(
        process_partition, schema
    )


def _write_vocabulary(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_chunks(batches, _BLOCK_BYTES):
            tally = Tally.of([_hash_tokens(block["text"])[0]])
            yield _with_labels(
                tally.deal(model.vocabulary_shard(*tally.columns)), length=1
            )

    def write_shard(shard: int, tallies: Iterator[Tally]) -> Iterator[pa.RecordBatch]:
        (tally,) = tallies
        hashes = EliasFano.of(*tally.columns)
        cum_counts = EliasFano.of(lengths_to_offsets(tally.counts))
        write_arrays(
            f"{model.folder}/vocabulary-{shard}", hashes.arrays() + cum_counts.arrays()
        )
        slots = Tally.of([model.slot_of(*tally.columns)], tally.counts + 1)
        yield _with_labels(slots.deal(np.full(len(slots), shard)), distinct=len(tally))

    # Each slot belongs to one shard, so the driver collects at most 2 ** id_bits counts.
    partial_counts = texts.mapInArrow(count_tokens, _MESSAGE_SCHEMA)
    schema = "shard int, payload array<binary>, distinct long"
    shard_stats = _map_shards(
        partial_counts, model.shards, range(1, 2), write_shard, schema
    ).toArrow()
    used_slots = Tally.merge(shard_stats["payload"].chunks, 1)
    slot_counts = np.zeros(1 << model.id_bits, np.int64)
    vocab_size = sum(shard_stats["distinct"].to_pylist())
    slot_counts[used_slots.columns[0]] = used_slots.counts

    smoothed_total = int(slot_counts.sum())
    slots = np.argsort(-slot_counts, kind="stable").astype(np.int32)
    probs = np.maximum(slot_counts[slots], 1) / (smoothed_total + 1)
    slot_to_id = np.empty_like(slots)
    slot_to_id[slots] = np.arange(len(slots))
    num_salts = np.ceil(2 * probs * model.shards).clip(
        max=model.shards if model.order > 2 else 1
    )
    id_table = [
        slot_to_id,
        quantise(probs),
        slots % model.shards,
        num_salts.astype(np.int32),
    ]
    write_arrays(f"{model.folder}/ids", id_table)
    return replace(model, tokens=smoothed_total - vocab_size, distinct=vocab_size)


def _write_tries(
    texts: DataFrame, model: LanguageModel, discounts: tuple[float, ...]
) -> None:
    num_shards = model.shards
    lengths = range(2, model.order + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _Ids.of(model)
        for block in text_chunks(batches, _BLOCK_BYTES):
            hashes, offsets = _hash_tokens(block["text"])
            tally = Tally.of(
                _build_ngrams(ids.by_slot[model.slot_of(hashes)], offsets, model.order)
            )
            bigram_keys = (tally.columns[0] << model.id_bits | tally.columns[-1]).view(
                np.uint64
            )
            yield _with_labels(
                tally.deal(mix64(bigram_keys) % num_shards), length=model.order
            )

    def roll_up_counts(_: int, tallies: Iterator[Tally]) -> Iterator[pa.RecordBatch]:
        ids, (tally,) = _Ids.of(model), tallies
        for length in reversed(lengths[1:]):
            *history, token_ids = tally.columns
            yield _with_labels(
                tally.deal(ids.trie_shard(history, num_shards)), length=length
            )
            tally = Tally.of([*history[:-1], token_ids], tally.counts)
        # Replicate a salted word's bigrams to all of its shards, as each needs them for backoff.
        num_salts = ids.lanes[tally.columns[0]]
        rows = [
            np.repeat(column, num_salts) for column in (*tally.columns, tally.counts)
        ]
        yield _with_labels(
            pack_rows_by_shard(
                rows, (ids.homes[rows[0]] + expand_ranges(0, num_salts)) % num_shards
            ),
            length=2,
        )

    def write_shard(shard: int, tallies: Iterator[Tally]) -> Iterator[pa.RecordBatch]:
        ids, trie = _Ids.of(model), NgramTrie()
        for tally in tallies:
            *history, token_ids = tally.columns
            trie = trie.deepen(history, token_ids, tally.counts, ids.costs, discounts)
        write_arrays(f"{model.folder}/trie-{shard}", trie.arrays())
        yield pa.record_batch({"shard": [shard]})

    ngram_counts = _map_shards(
        texts.mapInArrow(count_ngrams, _MESSAGE_SCHEMA),
        num_shards,
        lengths[-1:],
        roll_up_counts,
        _MESSAGE_SCHEMA,
    )
    _map_shards(ngram_counts, num_shards, lengths, write_shard, "shard long").count()


def _build_lookup_requests(
    model: LanguageModel, pack: pa.RecordBatch, rows: pa.Table
) -> pa.Table:
    """Build per-shard lookup requests for the pack's distinct tokens and n-grams."""
    ids, (hashes, offsets) = _Ids.of(model), _hash_tokens(pack["text"])
    tokens = Tally.of([hashes]).columns
    ngrams = Tally.of(
        _build_ngrams(ids.by_slot[model.slot_of(hashes)], offsets, model.order)
    ).columns
    requests = {
        1: pack_rows_by_shard(tokens, model.vocabulary_shard(*tokens)),
        model.order: pack_rows_by_shard(
            ngrams, ids.trie_shard(ngrams[:-1], model.shards)
        ),
    }
    pack_id = rows["pack"][0].as_py()
    return pa.Table.from_batches(
        _with_labels(messages, length=length, pack=pack_id)
        for length, messages in requests.items()
    )


def _serve_lookup_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up the token counts or n-gram costs for each request."""
    ids = _Ids.of(model)
    for shard, shard_batches in _group_batches_by(
        "shard", _iter_message_batches(batches)
    ):
        vocabulary = mmap_arrays(f"{model.folder}/vocabulary-{shard}")
        hashes = EliasFano.from_arrays(vocabulary)
        cum_counts = EliasFano.from_arrays(vocabulary)
        trie = NgramTrie.from_arrays(
            mmap_arrays(f"{model.folder}/trie-{shard}"), model.order
        )
        for batch in shard_batches:
            (*history, tokens), offsets = unpack_rows(
                batch["payload"], batch["length"][0].as_py()
            )
            if history:
                results = trie.costs(history, tokens, ids.costs)
            else:
                indices, found = hashes.successor(tokens)
                results = np.zeros(len(tokens), np.int64)
                results[found] = (
                    cum_counts[indices[found] + 1] - cum_counts[indices[found]]
                )
            request_keys = batch.drop_columns(["payload"])
            yield request_keys.append_column(
                "answers", encode_varints(results, offsets)
            )


def _score_pack(
    model: LanguageModel, pack: pa.RecordBatch, messages: pa.Table
) -> pa.Table:
    """Score a pack's texts, recomputing its lookup keys to align them with the responses."""

    def decode_responses(length: int, shard_ids: np.ndarray) -> np.ndarray:
        responses = messages.filter(pc.equal(messages["length"], length)).sort_by(
            "shard"
        )
        results = np.empty(len(shard_ids), np.int64)
        results[stable_argsort(shard_ids)] = decode_varints(
            responses["answers"].combine_chunks()
        )[0]
        return results

    ids, (hashes, offsets) = _Ids.of(model), _hash_tokens(pack["text"])
    tokens, token_indices = distinct_rows([hashes])
    counts = decode_responses(1, model.vocabulary_shard(*tokens))
    log_probs = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
    token_ids = ids.by_slot[model.slot_of(*tokens)][token_indices]
    (*history, target_ids), ngram_indices = distinct_rows(
        _build_ngrams(token_ids, offsets, model.order)
    )
    gains = ids.costs[target_ids] - decode_responses(
        model.order, ids.trie_shard(history, model.shards)
    )
    base_scores = segment_sums(log_probs[token_indices], offsets)
    scores = (
        base_scores + segment_sums(gains[ngram_indices], offsets) / STEPS_PER_DECADE
    )
    return pa.table(
        {
            "doc_id": pack["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums((counts > 0)[token_indices], offsets),
            "base_score": base_scores,
            "score": np.minimum(scores, 0),
        }
    )
