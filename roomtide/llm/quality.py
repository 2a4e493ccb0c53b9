"""Text quality classifier based on learned subword embeddings.

Each text is represented by the mean embedding of its hashed words, bigrams and character n-grams,
which a softmax layer maps to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification"). Tasks run stochastic gradient descent (SGD) on disjoint shards of a bounded
sample, from the same initial weights, and their models are averaged (Zinkevich et al.,
"Parallelized Stochastic Gradient Descent"). Scoring is a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from roomtide.llm.arrays import mix64, lengths_to_offsets, segment_sums
from roomtide.llm.documents import doc_id, map_texts, text_bytes
from roomtide.llm.texts import Texts, text_chunks
from roomtide.sources.scratch import store

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_END_OF_TEXT = 1

# Per-task models are averaged in parts on the executors, so the driver collects only one model.
_MODEL_PARTS = 32
_MODEL_PART_SCHEMA = "part long, weights array<float>"

# A text's distinct feature buckets and their relative frequencies.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        shard_examples: Approximate number of training examples per task.
        bucket_bits: The model has ``2 ** bucket_bits`` embeddings, regardless of corpus size.
        longest_gram: Maximum character n-gram length, including word boundaries. The minimum is 3.
        vector_rate: Initial embedding learning rate. It is large because each embedding
            contributes only a small part of the mean.
        output_rate: Initial softmax layer learning rate. Both rates decay linearly to zero.
    """

    max_examples: int = 20_000
    shard_examples: int = 4_000
    bucket_bits: int = 18
    dimensions: int = 8
    longest_gram: int = 4
    epochs: int = 4
    vector_rate: float = 100.0
    output_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket and one row of output weights per class, with the bias last."""

    training: TrainingConfig
    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, config: TrainingConfig) -> "QualityModel":
        vectors = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
        weights = np.random.default_rng(config.seed).normal(size=(2, config.dimensions))
        weights /= np.linalg.norm(weights[1] - weights[0])
        return cls(
            config, vectors, np.pad(weights, [(0, 0), (0, 1)]).astype(np.float32)
        )

    def descend(self, bags: list[FeatureBag], labels: list[int]) -> None:
        """Update the model in place with per-example SGD on the cross-entropy loss."""
        config = self.training
        weights = self.output[:, :-1]
        bias = self.output[:, -1]
        rng = np.random.default_rng(config.seed)
        example_order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(config.epochs)]
        )
        for step, example_idx in enumerate(example_order):
            buckets, frequencies = bags[example_idx]
            vectors = self.vectors.take(buckets, axis=0)
            mean_vector = frequencies @ vectors
            error = -_softmax(weights @ mean_vector + bias)
            error[labels[example_idx]] += 1
            error *= 1 - step / len(example_order)
            self.vectors[buckets] = vectors + np.outer(
                frequencies, config.vector_rate * error @ weights
            )
            weights += np.outer(config.output_rate * error, mean_vector)
            bias += config.output_rate * error


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels and null ids are ignored. Examples are deduplicated by id, keeping the lowest label
    and the first text in byte order. With no examples, the model scores every text 0.5.
    """
    sampled_labels = store(
        labels.filter(col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_examples)
    )
    initial_model = QualityModel.untrained(config)
    num_shards = math.ceil(sampled_labels.count() / config.shard_examples)
    if not num_shards:
        return initial_model

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, shard_labels = [], []
        for chunk in text_chunks(batches):
            bags += _iter_feature_bags(Texts.of(chunk["text"]), config)
            shard_labels += chunk["label"].to_pylist()
        if bags:
            model = QualityModel.untrained(config)
            model.descend(bags, shard_labels)
            parts = np.array_split(np.append(model.vectors, model.output), _MODEL_PARTS)
            yield pa.record_batch({"part": range(len(parts)), "weights": parts})

    def average_weights(shard_parts: pa.Table) -> pa.Table:
        weights = shard_parts["weights"].combine_chunks().flatten().to_numpy()
        mean = (
            weights.reshape(len(shard_parts), -1)
            .mean(axis=0, dtype=float)
            .astype(np.float32)
        )
        return pa.table({"part": shard_parts["part"][:1], "weights": [mean]})

    averaged_parts = (
        docs.select(doc_id(), text_bytes())
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "doc_id", "label")
        .agg(F.min("text").alias("text"))
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(train_shard, _MODEL_PART_SCHEMA)
        .groupBy("part")
        .applyInArrow(average_weights, _MODEL_PART_SCHEMA)
        .toArrow()
    )
    weights = (
        averaged_parts.sort_by("part")["weights"].combine_chunks().flatten().to_numpy()
    )
    vectors, output = np.split(weights, [initial_model.vectors.size])
    return QualityModel(
        config, vectors.reshape(initial_model.vectors.shape), output.reshape(2, -1)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the text.

    Null and empty texts are scored on the end-of-text feature, which every text has. Ids are not
    used, so null and duplicate ids pass through. Any existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    # Averaging and the output layer are both linear, so each embedding is projected only once.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.output[:, :-1] @ model.vectors.T
    )
    config = model.training
    bias = model.output[:, -1:]

    def score_batch(texts: Texts) -> pa.Array:
        logits = np.zeros((2, len(texts)))
        feature_counts = np.zeros(len(texts))
        for buckets, offsets in _hash_features(texts, config):
            logits += [
                segment_sums(row.take(buckets), offsets) for row in bucket_logits.value
            ]
            feature_counts += np.diff(offsets)
        return pa.array(_softmax(logits / feature_counts + bias)[1])

    return map_texts(score_batch, "double")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _hash_features(
    texts: Texts, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened bucket indices and per-text offsets for each feature type."""
    bucket_bits = config.bucket_bits
    words = texts.words()
    yield np.full(len(texts), _END_OF_TEXT), np.arange(len(texts) + 1)

    hashes = words.hashes()
    yield (hashes >> (64 - bucket_bits)).astype(np.intp), words.offsets

    # Hash bigrams by the difference of their word hashes, so all doubled words share one embedding.
    prev_hashes = np.insert(hashes, 0, 0)
    prev_hashes[words.offsets] = 0
    yield (mix64(hashes - prev_hashes[:-1]) >> (64 - bucket_bits)).astype(
        np.intp
    ), words.offsets

    padded_text = " " + words.spaced().data.decode(errors="replace")
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    word_lengths = np.diff(np.flatnonzero(~in_word)) - 1
    ngram_hashes = (code_points[:-1] * _GOLDEN_RATIO ^ code_points[1:]) * _GOLDEN_RATIO
    is_valid = np.ones(len(ngram_hashes), bool)
    for length in range(3, config.longest_gram + 1):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[length - 1 :]) * _GOLDEN_RATIO
        is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        offsets = lengths_to_offsets(np.maximum(word_lengths + 3 - length, 0))[
            words.offsets
        ]
        yield (ngram_hashes[is_valid] >> (32 - bucket_bits)).astype(np.intp), offsets


def _iter_feature_bags(texts: Texts, config: TrainingConfig) -> Iterator[FeatureBag]:
    features_by_type = list(_hash_features(texts, config))
    for i in range(len(texts)):
        features = np.concatenate(
            [
                buckets[offsets[i] : offsets[i + 1]]
                for buckets, offsets in features_by_type
            ]
        )
        buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
        yield buckets, (counts / len(features)).astype(np.float32)
