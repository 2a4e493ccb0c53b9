"""Delete all records for a set of devices from date-partitioned tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roomtide.sources.scratch import store
from roomtide.sources.versioned import VersionedTable, rebalance_for_write

# Columns that may contain a device ID.
_IDENTIFIER_COLUMNS = ("device_id", "kafka_key")


class ErasureResult(NamedTuple):
    """The state of one table after an erasure.

    Attributes:
        erased_rows: Cumulative number of rows deleted by all erasures. Also stored in the table
            metadata.
        stale_folders: Folders that the current table version no longer references. Deleted rows
            remain in those files until the table's owner removes them.
    """

    table: VersionedTable
    erased_rows: int
    stale_folders: list[str]


def erase(devices: DataFrame, table_paths: Sequence[str]) -> list[ErasureResult]:
    """Delete rows whose device ID or Kafka key is in ``devices`` and publish each table.

    Only partitions with matching rows are rewritten. Each table is updated atomically, and an
    interrupted run can be completed by rerunning it. Concurrent writers are not supported.
    """
    device_ids = store(devices.select("device_id").distinct())
    tables = (VersionedTable.open(devices.sparkSession, path) for path in table_paths)
    return [_erase_from_table(table, device_ids) for table in tables]


def _erase_from_table(table: VersionedTable, device_ids: DataFrame) -> ErasureResult:
    def flag_for_erasure(df: DataFrame) -> DataFrame:
        should_erase = lit(False)
        for name in (
            name for name in _IDENTIFIER_COLUMNS if name in table.schema.names
        ):
            df = df.join(
                device_ids.toDF(f"_{name}"), col(name) == col(f"_{name}"), "left"
            )
            should_erase |= col(f"_{name}").isNotNull()
        return df.select(*table.schema.names, should_erase.alias("erased"))

    matches_by_date = (
        flag_for_erasure(table.read())
        .filter("erased")
        .groupBy(col("event_date").cast("string"))
    )
    counts_by_date = dict(matches_by_date.count().collect())
    total_erased = table.notes.get("erased_rows", 0) + sum(counts_by_date.values())
    if counts_by_date:
        retained = (
            flag_for_erasure(table.read(counts_by_date))
            .filter(~col("erased"))
            .drop("erased")
        )
        table = table.draft(
            rebalance_for_write(retained, "event_date"),
            "event_date",
            replacing=counts_by_date,
        )
    if total_erased != table.notes.get("erased_rows"):
        table = table.publish(erased_rows=total_erased)
    return ErasureResult(table, total_erased, table.unused_folders())
