"""Exact deduplication with an extendible hash index on shared storage.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing". The directory has one slot
per ``depth``-bit prefix of the text hash, and each slot points to a bucket file. Each partition
covers a range of slots. Its task chains texts with the same hash, compares their bytes, and splits
overflowing buckets on the next bit. The directory doubles whenever a bucket's local depth exceeds
the global depth.

Files are immutable and the directory is an ordinary table, so a failed task or job leaves the index
unchanged. Duplicates are pre-aggregated before the shuffle, so a partition receives a frequent text
once per input batch, regardless of how many rows contain it.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from roomtide.llm.documents import doc_id, disable_broadcast, text_bytes, total_bytes
from roomtide.llm.files import creating, open_file
from roomtide.llm.texts import text_chunks
from roomtide.sources.scratch import store
from roomtide.sources.storage import Location

_KEY_BITS = 62
# Memory overhead per entry, excluding its text.
_ENTRY_BYTES = 256
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "sha256": pa.binary(),
    }
)
_BUCKET_SCHEMA = "first long, depth int, file string"


@dataclass
class _Entry:
    text: bytes
    keep_id: int | None
    group_size: int


@dataclass
class _Bucket:
    """Entries whose keys share a ``depth``-bit prefix with ``first``, chained by key."""

    first: int
    depth: int
    chains: dict[int, list[_Entry]] = field(default_factory=dict)
    size: int = 0

    @property
    def end(self) -> int:
        return self.first + (1 << (_KEY_BITS - self.depth))

    def insert(self, key: int, new_entry: _Entry) -> None:
        chain = self.chains.setdefault(key, [])
        for entry in chain:
            if entry.text == new_entry.text:
                ids = [
                    id_ for id_ in (entry.keep_id, new_entry.keep_id) if id_ is not None
                ]
                entry.keep_id = max(ids, default=None)
                entry.group_size += new_entry.group_size
                return
        chain.append(new_entry)
        self.size += len(new_entry.text) + _ENTRY_BYTES

    def split(self) -> list["_Bucket"]:
        lower = _Bucket(self.first, self.depth + 1)
        halves = [lower, _Bucket(lower.end, self.depth + 1)]
        for key, chain in self.chains.items():
            for entry in chain:
                halves[key >= lower.end].insert(key, entry)
        return halves

    def load(self, path: str) -> None:
        """Load the entries of a bucket file that fall within this bucket's key range."""
        with open_file(path) as file:
            rows = pq.ParquetFile(file).read(use_threads=False).to_pylist()
        for row in rows:
            if self.first <= row["key"] < self.end:
                self.insert(
                    row["key"], _Entry(row["text"], row["keep_id"], row["group_size"])
                )

    def save(self, folder: str) -> tuple[int, int, str | None]:
        """Write the bucket to a new file unless it is empty; return ``(first, depth, file)``."""
        if not self.chains:
            return self.first, self.depth, None
        rows = [
            {"key": key, **vars(entry), "sha256": hashlib.sha256(entry.text).digest()}
            for key, chain in self.chains.items()
            for entry in chain
        ]
        name = f"buckets/{uuid.uuid4().hex}.parquet"
        with creating(f"{folder}/{name}") as stream:
            options = {
                "compression": "zstd",
                "use_dictionary": False,
                "write_statistics": False,
            }
            pq.write_table(pa.Table.from_pylist(rows, _ENTRY_SCHEMA), stream, **options)
        return self.first, self.depth, name


@dataclass(frozen=True)
class HashIndex:
    """A versioned snapshot of the index in ``folder``. Concurrent writers are not supported.

    Attributes:
        bucket_bytes: The size above which a bucket is split, unless all its texts share a hash.
        hash_bits: The number of hash bits used. Fewer bits mean longer chains but the same results.
        depth: The global depth. The directory has ``2 ** depth`` slots.
        directory: The name of the directory table, or None while the index is empty.
        last_batch: The highest committed batch number, or -1 if there is none.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 16 << 20
    hash_bits: int = _KEY_BITS
    depth: int = 0
    directory: str | None = None
    last_batch: int = -1
    version: int = -1

    @classmethod
    def open(cls, spark: SparkSession, folder: str, **settings: int) -> "HashIndex":
        """Open the latest version, or return an empty index with ``settings`` if none exists."""
        versions_dir = Location(spark, folder) / "versions"
        if (version := versions_dir.last_number()) >= 0:
            settings = versions_dir.read_json(f"{version}.json")
        return cls(spark, folder, version=version, **settings)

    def slots(self) -> DataFrame:
        """Return each ``slot`` with its bucket's ``first`` key, local ``depth`` and ``file``."""
        if self.directory:
            return self.spark.read.parquet(f"{self.folder}/{self.directory}")
        return self.spark.range(1, numPartitions=1).selectExpr(
            "id AS slot", "id AS first", "0 AS depth", "CAST(NULL AS string) AS file"
        )

    def insert(self, docs: DataFrame, batch_no: int | None = None) -> "HashIndex":
        """Upsert every row of ``docs`` and commit a new version, reusing unmodified bucket files.

        For idempotent restarts, pass increasing batch numbers from 0, as ``foreachBatch`` does.
        Replaying the last batch is a no-op, and an earlier batch number raises ``ValueError``.
        """
        if batch_no is not None and batch_no < max(self.last_batch, 0):
            raise ValueError(f"batch {batch_no} cannot follow batch {self.last_batch}")
        if batch_no == self.last_batch:
            return self
        size = total_bytes(docs) + _ENTRY_BYTES * docs.count()
        # Each partition gets about two buckets' worth of new text and at most four existing slots.
        partition_bits = max(
            math.ceil(math.log2(size / self.bucket_bytes + 1)) - 1, self.depth - 2, 0
        )
        partition_bits = min(partition_bits, self.hash_bits)
        folder = self.folder
        capacity = self.bucket_bytes
        span = 1 << (_KEY_BITS - partition_bits)

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for chunk in text_chunks(batches) for row in chunk.to_pylist())
            for first_key, depth, file in _upsert_key_range(
                rows, partition_bits, capacity, folder
            ):
                columns = [first_key], np.int32([depth]), pa.array([file], pa.string())
                yield pa.record_batch(list(columns), names=["first", "depth", "file"])

        # A bucket that spans several partitions' key ranges is split across those partitions.
        last_key = col("first") + _bucket_width(col("depth")) - 1
        start_keys = explode(sequence("first", last_key, lit(span))).alias("key")
        existing_df = self._buckets().select(start_keys, "depth", "file")
        incoming_df = (
            docs.select(text_bytes(), doc_id())
            .mapInArrow(_count_duplicates, "text binary, keep_id long, group_size long")
            .withColumn("key", self._key())
        )
        partition_id = shiftright("key", _KEY_BITS - partition_bits).cast("int")
        buckets = store(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .repartitionById(1 << partition_bits, partition_id)
            .sortWithinPartitions("key", col("depth").asc_nulls_last())
            .mapInArrow(upsert_partition, _BUCKET_SCHEMA)
        )
        return self._publish(buckets, self.last_batch if batch_no is None else batch_no)

    def groups_of(self, docs: DataFrame) -> DataFrame:
        """Look up the duplicate group of each row of ``docs``, which must already be inserted.

        Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size`` (its row count),
        ``kept`` (whether the two ids are equal) and ``text_sha256``. Null and empty texts form one
        group, and null ids sort lowest. Identical rows each count towards ``group_size`` and get
        the same ``kept`` value. Other columns are ignored.
        """
        folder = self.folder

        def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                with open_file(f"{folder}/{name}") as file:
                    columns = ["key", "keep_id", "group_size", "sha256"]
                    yield from pq.ParquetFile(file).iter_batches(
                        columns=columns, use_threads=False
                    )

        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, (1 << self.depth) // 256
        )
        files_df = (
            self._buckets().select("file").dropna().repartition(num_partitions, "file")
        )
        entries_df = files_df.mapInArrow(
            read_entries, "key long, keep_id long, group_size long, sha256 binary"
        )
        # Join on the digest to resolve key collisions without shuffling the text again.
        digest = unhex(sha2("text", 256)).alias("sha256")
        keyed_df = docs.select(doc_id(), text_bytes())
        keyed_df = keyed_df.select("doc_id", self._key().alias("key"), digest)
        return keyed_df.join(disable_broadcast(entries_df), ["key", "sha256"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )

    def _key(self) -> Column:
        hash_prefix = shiftrightunsigned(xxhash64("text"), 64 - self.hash_bits)
        return shiftleft(hash_prefix, _KEY_BITS - self.hash_bits)

    def _buckets(self) -> DataFrame:
        """Return the first directory slot of each bucket."""
        return self.slots().filter(
            col("slot") == shiftright("first", _KEY_BITS - self.depth)
        )

    def _publish(self, buckets: DataFrame, last_batch: int) -> "HashIndex":
        """Write a directory at the maximum depth of ``buckets`` and commit it as a new version."""
        depth = buckets.select(F.max("depth")).first()[0]
        name = f"directory-{uuid.uuid4().hex}"
        key_bounds = col("first"), col("first") + _bucket_width(col("depth")) - 1
        slots = sequence(*(shiftright(key, _KEY_BITS - depth) for key in key_bounds))
        buckets.select(explode(slots).alias("slot"), "*").write.parquet(
            f"{self.folder}/{name}"
        )
        metadata = {"depth": depth, "directory": name, "last_batch": last_batch}
        settings = {"bucket_bytes": self.bucket_bytes, "hash_bits": self.hash_bits}
        versions_dir = Location(self.spark, self.folder) / "versions"
        versions_dir.create_json(f"{self.version + 1}.json", metadata | settings)
        return replace(self, version=self.version + 1, **metadata)


def find_exact_duplicates(
    docs: DataFrame, folder: str, batch_no: int | None = None, **settings: int
) -> DataFrame:
    """Insert ``docs`` into the index in ``folder`` and return their duplicate groups.

    See `HashIndex.insert` for batch semantics and `HashIndex.groups_of` for the output columns.
    """
    index = HashIndex.open(docs.sparkSession, folder, **settings)
    return index.insert(docs, batch_no).groups_of(docs)


def _bucket_width(depth: Column) -> Column:
    """Return the size of the key range covered by a bucket of the given depth."""
    return call_function("shiftleft", lit(1).cast("long"), _KEY_BITS - depth)


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dict_array = batch["text"].dictionary_encode()
        table = pa.table({"kind": dict_array.indices, "id": batch["doc_id"]})
        by_text = table.group_by("kind", use_threads=False)
        groups = by_text.aggregate([("id", "max"), ([], "count_all")]).sort_by("kind")
        columns = {"keep_id": groups["id_max"], "group_size": groups["count_all"]}
        yield from text_chunks(
            pa.table({"text": dict_array.dictionary} | columns).to_batches()
        )


def _upsert_key_range(
    rows: Iterable[dict], partition_bits: int, capacity: int, folder: str
) -> Iterator[tuple[int, int, str | None]]:
    """Upsert one partition's new texts and yield the metadata of all its buckets.

    ``rows`` must be sorted by key, with each existing bucket before the texts in its range. A
    bucket can then be flushed as soon as a key passes its range, so only the splits of one existing
    bucket are in memory at a time.
    """
    unmodified, pending = None, []
    for row in rows:
        while pending and pending[0].end <= row["key"]:
            yield unmodified or pending[0].save(folder)
            del pending[0]
        if row["depth"] is not None:
            unmodified = row["key"], row["depth"], row["file"]
            pending = [_Bucket(row["key"], max(row["depth"], partition_bits))]
            if row["depth"] >= partition_bits:
                continue
        if unmodified and unmodified[2]:
            pending[0].load(f"{folder}/{unmodified[2]}")
        unmodified = None
        if row["depth"] is None:
            pending[0].insert(
                row["key"], _Entry(row["text"], row["keep_id"], row["group_size"])
            )
            pending[:1] = _split_to_fit(pending[0], capacity)
    yield from (unmodified or bucket.save(folder) for bucket in pending)


def _split_to_fit(bucket: _Bucket, capacity: int) -> list[_Bucket]:
    if bucket.size <= capacity or len(bucket.chains) == 1:
        return [bucket]
    return [
        sub_bucket
        for half in bucket.split()
        for sub_bucket in _split_to_fit(half, capacity)
    ]
