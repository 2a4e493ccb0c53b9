"""Entry points that run the LLM operators on a data directory, with equivalent SQL where available.

The directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality)
and ``benchmark`` (item_id, text). Large outputs are returned as digests so runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from roomtide.llm import bpe
from roomtide.llm.decontamination import find_contamination
from roomtide.llm.exact_dedup import find_exact_duplicates
from roomtide.llm.language_model import score_texts, train_language_model
from roomtide.llm.line_dedup import drop_lines, find_duplicate_lines, split_text_lines
from roomtide.llm.quality import QualityModel, score_quality, train_quality_model
from roomtide.llm.simhash import find_near_duplicates
from roomtide.llm.substring_dedup import remove_duplicate_substrings
from roomtide.llm.training_order import write_training_shards
from roomtide.sources.catalog import table_path
from roomtide.sources.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out one third of the ids."""
    labels = load(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    labels = labels.select("doc_id", col("quality").alias("label"))
    return train_quality_model(load(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = score_quality(load(spark, data_dir), fit_quality_model(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(3, 1).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one seventh of them from training."""
    docs = load(spark, data_dir)
    held_out = _in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out), create_scratch_folder(spark))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


# Omits `score`, which requires the trained model.
LANGUAGE_MODEL_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents),
tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_duplicate_substrings(load(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences and read them back as digests."""
    shards = write_training_shards(
        load(spark, data_dir), load_tokenizer(), create_scratch_folder(spark)
    )
    return shards.scan(spark).withColumn("ids_sha256", sha2("ids", 256)).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded bytes."""
    return bpe.encode_decode(docs, load_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning token counts and digests."""
    return encode_and_decode(load(spark, data_dir)).drop("token_ids")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur in a document with a smaller id and summarize the result."""
    docs = load(spark, data_dir).withColumn(
        "n_lines", size(split_text_lines()).cast("long")
    )
    deduped = drop_lines(
        docs, find_duplicate_lines(docs, min_length=10), count_as="n_dropped"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(load(spark, data_dir), create_scratch_folder(spark))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    components = find_near_duplicates(
        load(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matching items and positions."""
    contamination = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size("overlaps").cast("long").alias("n_overlaps"),
        array_distinct("overlaps.item_id").alias("item_ids"),
        "overlaps",
    )
