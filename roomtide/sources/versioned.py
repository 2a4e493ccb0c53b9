"""Versioned Parquet tables with atomic partition replacement.

New partitions are written to a new folder. A small numbered manifest then maps each partition to
its folder, and readers use the latest manifest. Nothing is overwritten or deleted, so an
interrupted job leaves the table unchanged. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roomtide.sources.scratch import cached
from roomtide.sources.storage import Location

_VERSIONS_DIR = "_versions"
_WRITE_DIR_PREFIX = "write="


@dataclass(frozen=True)
class VersionedTable:
    """An immutable snapshot of a table. Use `open` to get the current version.

    Attributes:
        folders: Maps each partition value, as a string, to its subfolder.
        notes: Metadata committed with the data, such as the job's last batch ID.
    """

    spark: SparkSession
    path: str
    number: int
    schema: StructType
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (Location(spark, path) / _VERSIONS_DIR).last_number() >= 0

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> "VersionedTable":
        """Open the latest published version. If ``schema`` is given, a new table opens empty."""
        versions_dir = Location(spark, path) / _VERSIONS_DIR
        table = cls(spark, path, versions_dir.last_number(), schema)
        if table.number >= 0:
            return table.restore(versions_dir.read_json(f"{table.number}.json"))
        if schema is None:
            raise FileNotFoundError(f"nothing has been published at {path}")
        return table

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read this version, optionally restricted to the given partitions."""
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & partitions
        )
        if not selected:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder_of, sorted(selected))).select(
            *self.schema.names
        )

    def folder_of(self, partition: str) -> str:
        return f"{self.path}/{self.folders[partition]}"

    def draft(
        self, df: DataFrame, partition_by: str, replacing: Iterable[str] = ()
    ) -> "VersionedTable":
        """Write ``df`` and return a draft version that can be validated before `publish`.

        The new rows replace every partition that appears in ``df`` or is listed in ``replacing``.
        ``partition_by`` must be a date or integer column without nulls.
        """
        retained_folders = {
            name: self.folders[name] for name in self.folders.keys() - replacing
        }
        return replace(self, folders=retained_folders | self.write(df, partition_by))

    def write(self, df: DataFrame, partition_by: str) -> dict[str, str]:
        """Write ``df`` to new subfolders and return a mapping of partition value to subfolder."""
        write_dir = f"{_WRITE_DIR_PREFIX}w{uuid.uuid4().hex}"
        df.write.partitionBy(partition_by).parquet(f"{self.path}/{write_dir}")
        prefix = f"{partition_by}="
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}"
            for name in (Location(self.spark, self.path) / write_dir).names()
            if name.startswith(prefix)
        }

    def publish(self, **notes: Any) -> "VersionedTable":
        """Commit this version as the current one, merging ``notes`` into the existing metadata."""
        published = replace(self, number=self.number + 1, notes={**self.notes, **notes})
        versions_dir = Location(self.spark, self.path) / _VERSIONS_DIR
        versions_dir.create_json(f"{published.number}.json", published.describe())
        return published

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List partition folders referenced only by versions before the last ``keep_versions``.

        Drafts are never included, so these folders are safe to delete even while a job is writing.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        versions_dir = Location(self.spark, self.path) / _VERSIONS_DIR
        oldest_retained = self.number + 1 - keep_versions
        replaced, in_use = set(), set()
        for version in range(oldest_retained + 1):
            replaced |= in_use
            in_use = set(versions_dir.read_json(f"{version}.json")["folders"].values())
        paths = (f"{self.path}/{folder}" for folder in sorted(replaced - in_use))
        return [path for path in paths if Location(self.spark, path).exists()]

    def unused_folders(self) -> list[str]:
        """List all data folders not referenced by this version, including abandoned drafts.

        They are safe to delete only while no job is writing to the table.
        """
        root = Location(self.spark, self.path)
        in_use = set(self.folders.values())
        write_dirs = (
            name for name in root.names() if name.startswith(_WRITE_DIR_PREFIX)
        )
        entries = (
            f"{folder}/{name}"
            for folder in write_dirs
            for name in (root / folder).names()
        )
        unused = (root / entry for entry in entries if entry not in in_use)
        return sorted(entry.path for entry in unused if not entry.is_file())

    def describe(self) -> dict[str, Any]:
        """Serialize this version to a manifest dict that `restore` can load."""
        return {
            "number": self.number,
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "notes": self.notes,
        }

    def restore(self, manifest: Mapping[str, Any]) -> "VersionedTable":
        """Rebuild a version of this table from ``manifest``."""
        schema = StructType.fromJson(manifest["schema"])
        return replace(self, **{**manifest, "schema": schema})


def collect_partitions(df: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition values of ``df``, one short string per folder."""
    values_df = df.select(col(partition_by).cast("string")).distinct()
    return {value for (value,) in values_df.collect()}


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Coalesce small partitions and split large ones for a partitioned write, if AQE is enabled."""
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", partition_by) if aqe_enabled else df


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    partition_by: str,
) -> VersionedTable:
    """Merge ``updates_df`` into a draft of ``table``, rewriting only the affected partitions.

    ``updates_df`` must have one row per key, and the key must determine the partition. The
    aggregates in ``agg_exprs`` merge each existing row with its update.
    """
    if not table.folders:
        return table.draft(rebalance_for_write(updates_df, partition_by), partition_by)
    with cached(updates_df):
        affected_partitions = collect_partitions(updates_df, partition_by)
        if not affected_partitions:
            return table
        existing_df = table.read(affected_partitions)
        group_keys = dict.fromkeys([*keys, partition_by])
        merged_df = (
            updates_df.unionByName(existing_df).groupBy(*group_keys).agg(*agg_exprs)
        )
        return table.draft(rebalance_for_write(merged_df, partition_by), partition_by)
