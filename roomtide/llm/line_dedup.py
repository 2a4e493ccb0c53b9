"""Incremental cross-document line deduplication using only the DataFrame API.

The index consists of runs of line hashes, each a table bucketed and sorted by hash. A batch's
distinct hashes are anti-joined against the runs with bucketed sort-merge joins, so no run is
shuffled, and the remaining hashes form a new run. A full level is compacted into one run of the
next level, so the run count and the write amplification are logarithmic in the number of batches.

To avoid skew from common lines, each task pre-aggregates to one row per hash before the shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from roomtide.llm.documents import (
    join_on_row_key,
    doc_id,
    row_key,
    text,
    unique_column_name,
)
from roomtide.llm.texts import WHITE_SPACE
from roomtide.operators.columns import with_column_once
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.storage import Location

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_DIGITS = 32
_PUBLISHED_FIELDS = ("buckets", "fan_in", "min_length", "levels")


@dataclass(frozen=True)
class LineIndex:
    """A snapshot of the index in ``folder``, mapping each key's hash to its ``owner`` document.

    A line's key is the line trimmed of whitespace and ASCII-lowercased. Keys shorter than
    ``min_length`` code points are not indexed. Concurrent writers are not supported.

    Attributes:
        buckets: Number of files per run, and therefore of tasks per join or merge.
        fan_in: Number of runs in a level that are compacted into one run of the next.
        levels: The names of the runs in each level.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fan_in: int = 3
    min_length: int = 10
    levels: tuple[tuple[str, ...], ...] = ((),)
    version: int = -1

    @classmethod
    def open(cls, spark: SparkSession, folder: str, **settings: int) -> "LineIndex":
        """Load the latest version, or return an empty index with ``settings`` if none exists."""
        versions = Location(spark, folder) / "versions"
        if (version := versions.last_number()) >= 0:
            return cls(
                spark, folder, version=version, **versions.read_json(f"{version}.json")
            )
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(spark, folder, **{"buckets": num_buckets} | settings)

    def add(self, batch: DataFrame) -> tuple["LineIndex", DataFrame]:
        """Index ``batch`` and return the newly committed version and the batch's duplicate lines.

        Each new key is owned by the smallest document id in the batch that contains it. Replaying
        a batch, e.g. after a crash, returns the same duplicates. Pass them to `drop_lines`.
        """
        lines = store(self._hashed_lines(batch))
        candidates = lines.groupBy("hash").agg(F.min("row.doc_id").alias("owner"))
        # The second aggregation prevents Spark from pushing the joins below the repartition.
        bucketed = candidates.repartition(self.buckets, "hash").groupBy("hash")
        candidates = bucketed.agg(F.min("owner").alias("owner")).alias("claim")
        for run_name in (name for level in self.levels for name in level):
            same_key = col("claim.hash") == col("run.hash")
            same_owner = col("claim.owner").eqNullSafe(col("run.owner"))
            run = self._read(run_name).hint("merge").alias("run")
            candidates = candidates.join(run, same_key & ~same_owner, "left_anti")
        new_run = self._write(candidates)

        owners = self._read(new_run).toDF("owned", "owner")
        is_owner = (col("hash") == col("owned")) & col("row.doc_id").eqNullSafe(
            col("owner")
        )
        duplicates = lines.join(owners, is_owner, "left_anti").select("row", "line_no")
        updated_index = replace(
            self, levels=((*self.levels[0], new_run), *self.levels[1:])
        )
        return updated_index._compacted()._published(), duplicates

    def _hashed_lines(self, batch: DataFrame) -> DataFrame:
        lines = batch.select(row_key(), text()).select(
            "row", posexplode(split_text_lines())
        )
        keys = with_column_once(lines, "key", btrim("col", lit(WHITE_SPACE)))
        keys = with_column_once(keys, "length", length("key"))
        # lower() is much faster than translate(), but would also change non-ASCII letters.
        lowercase_key = when(
            col("length") == octet_length("key"), lower("key")
        ).otherwise(translate("key", _UPPER, _UPPER.lower()))
        key_hash = unhex(substring(sha2(lowercase_key, 256), 1, _HASH_DIGITS))
        long_keys = keys.filter(col("length") >= self.min_length)
        return long_keys.select(
            "row", col("pos").alias("line_no"), key_hash.alias("hash")
        )

    def _compacted(self) -> "LineIndex":
        levels, promoted = [], ()
        for level in (*self.levels, ()):
            level, promoted = (*level, *promoted), ()
            if len(level) >= self.fan_in:
                level, promoted = (), (
                    self._write(reduce(_merge_runs, map(self._read, level))),
                )
            levels.append(level)
        return replace(self, levels=tuple(levels if levels[-1] else levels[:-1]))

    def _published(self) -> "LineIndex":
        manifest = {name: getattr(self, name) for name in _PUBLISHED_FIELDS}
        versions = Location(self.spark, self.folder) / "versions"
        versions.create_json(f"{self.version + 1}.json", manifest)
        return replace(self, version=self.version + 1)

    def _write(self, entries: DataFrame) -> str:
        """Write ``entries``, already partitioned by bucket, as a new run and return its name."""
        run_name = f"run-{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "hash")
        with self._catalog_entry() as table:
            writer.sortBy("hash").saveAsTable(
                table, "parquet", path=f"{self.folder}/{run_name}"
            )
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        location = f"{self.folder}/{run_name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (hash BINARY, owner BIGINT) USING parquet"
                f" CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external one keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def split_text_lines() -> Column:
    """Split ``text`` on ``\\n``. Null or empty text produces a single empty line."""
    return split(text(), "\n")


def drop_lines(
    docs: DataFrame, duplicates: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove the ``duplicates`` from ``text``, optionally adding their count as ``count_as``.

    All rows and other columns are preserved. Text that is null or loses every line becomes empty.
    """
    duplicates_col = unique_column_name(docs, "repeats")
    lines_col = unique_column_name(docs, "lines")
    duplicates_by_row = duplicates.groupBy("row").agg(
        collect_set("line_no").alias("line_nos")
    )
    drop_indices = coalesce(col(duplicates_col)["line_nos"], array().cast("array<int>"))
    keep_indices = array_except(sequence(lit(0), size(lines_col) - 1), drop_indices)
    output_cols = {
        "text": array_join(transform(keep_indices, lambda i: col(lines_col)[i]), "\n")
    }
    if count_as:
        output_cols[count_as] = size(drop_indices).cast("long")
    with_lines = with_column_once(
        join_on_row_key(docs, duplicates_by_row, duplicates_col),
        lines_col,
        split_text_lines(),
    )
    return with_lines.withColumns(output_cols).drop(duplicates_col, lines_col)


def find_duplicate_lines(
    docs: DataFrame, num_batches: int = 4, min_length: int = 10
) -> DataFrame:
    """Find lines whose key also occurs in a document with a smaller id, for `drop_lines`.

    Documents are added to a new index in ``num_batches`` ascending id ranges; the number of batches
    does not affect the result. Rows with the same id are treated as one document. Rows with a null
    id also form one document, which sorts last.
    """
    spark = docs.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        quantiles and docs.select(percentile_approx(doc_id(), quantiles)).first()[0]
    )
    index = LineIndex.open(spark, create_scratch_folder(spark), min_length=min_length)
    remaining, duplicate_dfs = docs, []
    for bound in sorted(set(bounds or [])):
        index, duplicates = index.add(remaining.filter(col("doc_id") <= bound))
        remaining = docs.filter((col("doc_id") > bound) | col("doc_id").isNull())
        duplicate_dfs.append(duplicates)
    return reduce(DataFrame.union, duplicate_dfs, index.add(remaining)[1])


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two runs with a bucketed sort-merge join."""
    joined = one.hint("merge").join(other.toDF("hash", "other"), "hash", "full")
    return joined.select("hash", coalesce("owner", "other").alias("owner"))
