"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables.
All stages except the last preserve the input columns. Null text is treated as empty and null IDs
pass through. Duplicate rows are treated identically until the SimHash stage deduplicates them.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roomtide.llm import plans
from roomtide.llm.decontamination import drop_contaminated
from roomtide.llm.line_dedup import drop_lines, find_duplicate_lines
from roomtide.llm.quality import filter_by_quality
from roomtide.llm.simhash import drop_near_duplicates
from roomtide.session import build_session
from roomtide.sources.scratch import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return filter_by_quality(docs, plans.fit_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in a lower-ID document and recompute ``n_chars``. Keeps all rows."""
    deduplicated = drop_lines(docs, find_duplicate_lines(docs, min_length=10))
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Duplicate rows share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, plans.load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded bytes."""
    return plans.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's result is written as Parquet to ``output/<stage name>``, or to scratch storage if
    ``output`` is not set.
    """
    docs = plans.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), output and f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="gets one Parquet table per stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output)
