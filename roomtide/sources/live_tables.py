"""Incrementally maintained tables whose update cost scales with batch size, not table size.

Each batch appends its pre-aggregated rows as a new segment, and segments are merged on read. When
a partition has `FAN_IN` segments in one tier, they are compacted into one segment in the next. A
row is therefore rewritten once per eightfold growth of its partition, and readers scan few
segments. Segments are folders of a `VersionedTable`, so one version can update several live tables
atomically.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from roomtide.sources.versioned import VersionedTable, rebalance_for_write

FAN_IN = 8

# Key in `VersionedTable.notes` for the live table definitions. The main table is listed first.
LIVE_TABLES = "live_tables"

_PART = "part"


@dataclass(frozen=True)
class LiveTable:
    """A live table definition, expressed in SQL so that it can be stored with the data.

    Attributes:
        columns: The segment schema as a DDL string.
        partition: An integer partition expression. Merging rows must not change its value.
        combine: A query that merges any ``{rows}`` and can be reapplied to its own output.
        view: A query that transforms the merged ``{rows}`` into the result returned to readers.
    """

    name: str
    columns: str
    partition: str = "0"
    combine: str | None = None
    view: str | None = None

    @classmethod
    def named(cls, version: VersionedTable, name: str | None = None) -> "LiveTable":
        """Look up a live table in ``version`` by name, defaulting to the main table."""
        for definition in version.notes[LIVE_TABLES]:
            if name in (None, definition["name"]):
                return cls(**definition)
        raise FileNotFoundError(f"{version.path} has no table {name}")

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, version: VersionedTable) -> DataFrame:
        return _apply_sql(self.view, self.combined(self.pieces(version)))

    def combined(self, df: DataFrame) -> DataFrame:
        return _apply_sql(self.combine, df)

    def pieces(
        self,
        version: VersionedTable,
        predicate: Callable[[int], bool] = lambda partition: True,
    ) -> DataFrame:
        """Read the unmerged segments of the partitions that match ``predicate``."""
        tiers = self._tiers(version)
        return self._load(
            version, (name for k in tiers if predicate(k[0]) for name in tiers[k])
        )

    def add(self, version: VersionedTable, df: DataFrame) -> VersionedTable:
        """Append ``df``, compact any full tiers, and return the resulting draft of ``version``."""
        tier, to_compact = 0, []
        while tier == 0 or to_compact:
            partitioned_df = df.withColumn(_PART, expr(self.partition))
            written = version.write(rebalance_for_write(partitioned_df, _PART), _PART)
            folders = {
                name: version.folders[name]
                for name in version.folders.keys() - to_compact
            }
            folders |= {
                f"{self.name} {part} {tier} {path}": path
                for part, path in written.items()
            }
            version = replace(version, folders=folders)
            tiers = self._tiers(version)
            full_tiers = (
                tiers[k] for k in tiers if k[1] == tier and len(tiers[k]) >= FAN_IN
            )
            if to_compact := [name for names in full_tiers for name in names]:
                df = self.combined(self._load(version, to_compact))
            tier += 1
        return version

    def _tiers(self, version: VersionedTable) -> dict[tuple[int, int], list[str]]:
        """Group this table's segment names by partition and tier."""
        tiers = defaultdict(list)
        for name in version.folders:
            table, partition, tier, _ = name.split()
            if table == self.name:
                tiers[int(partition), int(tier)].append(name)
        return tiers

    def _load(self, version: VersionedTable, segment_names: Iterable[str]) -> DataFrame:
        if folders := sorted(map(version.folder_of, segment_names)):
            return version.spark.read.schema(self.schema).parquet(*folders)
        return version.spark.createDataFrame([], self.schema).limit(0)


def partition_by_period(time_col: str, seconds: int) -> str:
    """Build a `LiveTable.partition` expression that buckets ``time_col`` into fixed periods."""
    return f"floor(unix_seconds({time_col}) / {seconds})"


def aggregate_by_keys(keys: Sequence[str], **aggregates: str) -> str:
    """Build a `LiveTable.combine` query that aggregates to one row per key."""
    agg_exprs = (f"{aggregate} AS `{name}`" for name, aggregate in aggregates.items())
    return f"SELECT {', '.join([*keys, *agg_exprs])} FROM {{rows}} GROUP BY {', '.join(keys)}"


def _apply_sql(query: str | None, df: DataFrame) -> DataFrame:
    # Spark drops the temporary view afterwards. The no-op filter keeps that from uncaching `df`.
    return df.sparkSession.sql(query, rows=df.filter(lit(True))) if query else df
