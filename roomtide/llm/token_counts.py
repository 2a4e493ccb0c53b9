"""Per-document token counts for flat token files without an index.

These files contain only fixed-width token ids, with a separator after each document. Tasks scan
file blocks for separators in parallel. Only the first document ending in a block can have started
in an earlier one, and a prefix scan over one summary row per block finds its start. The scan has
two levels, within and across ranges of blocks, so even a single file is processed in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    ceil,
    col,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
)

from roomtide.llm.files import open_file
from roomtide.llm.texts import to_list_array
from roomtide.operators.sliced import aggregate_preceding, sum_preceding
from roomtide.sources.scratch import store

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_STRETCH = 4096
_BLOCK = "path string, size long, first long, found long, last long, ends array<long>"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and byte ``length`` of the files in ``folder`` without reading them."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select("path", "length")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path``, ``length``).

    Token ids are read as the NumPy ``dtype``. Returns ``path``, the document's zero-based
    ``ordinal`` in that file, its ``start`` token offset, ``n_tokens`` excluding the separator, and
    whether it is ``terminated`` by one.

    Consecutive separators produce an empty document, and tokens after the last separator produce
    an unterminated one. Trailing bytes that do not form a whole id are ignored. Duplicate paths
    are read once and null paths are skipped. Empty files have no documents, and other columns of
    ``files`` are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            block_start = block["first"]
            file_tokens = block["size"]
            count = min(block_tokens, file_tokens - block_start)
            with open_file(block["path"]) as file:
                file.seek(block_start * token_bytes)
                tokens = np.frombuffer(
                    file.read_buffer(count * token_bytes), dtype, count
                )
            ends = block_start + np.flatnonzero(tokens == separator)
            if block_start + count == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            if len(ends):
                summary = block | {"found": len(ends), "last": ends[-1]}
                columns = {name: [value] for name, value in summary.items()}
                yield pa.record_batch(
                    columns | {"ends": to_list_array([0, len(ends)], ends)}
                )

    sizes = files.groupBy("path").agg(
        floor(F.max("length") / token_bytes).alias("size")
    )
    sizes = store(sizes.filter(col("path").isNotNull() & (col("size") > 0)))
    n_blocks = sizes.select(F.sum(ceil(col("size") / block_tokens))).first()[0] or 0
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks = store(
        sizes.withColumn("first", explode(block_starts))
        .repartition(n_tasks, "path", "first")
        .mapInArrow(find_document_ends, _BLOCK)
    )

    previous_ends = F.slice(array_prepend("ends", col("last_before")), 1, size("ends"))
    bounds = arrays_zip(previous_ends.alias("before"), col("ends").alias("end"))
    return (
        blocks.join(_compute_block_carry(blocks, block_tokens), ["path", "first"])
        .select(
            "path", "size", "found_before", posexplode(bounds).alias("number", "bounds")
        )
        .select(
            "path",
            (col("found_before") + col("number")).alias("ordinal"),
            (col("bounds.before") + 1).alias("start"),
            (col("bounds.end") - col("bounds.before") - 1).alias("n_tokens"),
            (col("bounds.end") < col("size")).alias("terminated"),
        )
    )


def _compute_block_carry(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Return, per block, the count and last end offset of documents ending earlier in its file."""
    per_file = (
        ["path"],
        ["first"],
        floor(col("first") / (block_tokens * _BLOCKS_PER_STRETCH)),
    )
    summaries = blocks.select("path", "first", "found", "last")
    with_counts = sum_preceding(summaries, *per_file, {"found_before": col("found")})
    with_carry = aggregate_preceding(
        with_counts, *per_file, F.max, {"last_before": col("last")}
    )
    return with_carry.fillna({"last_before": -1}).drop("found", "last")
