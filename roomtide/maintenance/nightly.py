"""Nightly maintenance and reading count reconciliation for the bronze table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from roomtide.functions.rules import DEFAULT_RULES, Rules
from roomtide.functions.summaries import weighted_mean
from roomtide.maintenance.backfill import merge_archive, open_quarantine_table
from roomtide.maintenance.compaction import (
    TARGET_FILE_BYTES,
    checksum,
    compact_in_place,
)
from roomtide.maintenance.retention import expire_readings, open_summary
from roomtide.operators.validation import is_finite
from roomtide.schemas import SERIES_KEYS, WIRE
from roomtide.sources.versioned import VersionedTable


def run_nightly_maintenance(
    archive: DataFrame,
    table_path: str,
    summary_path: str,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Merge ``archive`` into the table, roll up readings older than ``cutoff``, and compact.

    An interrupted run can be completed by rerunning it. The table metadata records the merged
    archive and its cutoff, so a rerun skips the merge instead of quarantining readings that the
    same run has already expired.
    """
    spark = archive.sparkSession
    archive_fingerprint = archive.select(
        count("*"), checksum(WIRE.names).cast("string")
    ).first()
    idempotency_key = [cutoff.timestamp(), *archive_fingerprint]
    if VersionedTable.open(spark, table_path).notes.get("night") != idempotency_key:
        merge_archive(archive, table_path, rules)
        VersionedTable.open(spark, table_path).publish(night=idempotency_key)
    expire_readings(spark, table_path, summary_path, cutoff)
    compact_in_place(spark, table_path, target_file_bytes)


def reconcile_reading_counts(
    spark: SparkSession, table_path: str, summary_path: str
) -> DataFrame:
    """Count retained, summarised and quarantined (``set_aside``) readings per series and date.

    ``mean_value`` is the mean of the finite retained and summarised values.
    """
    table = VersionedTable.open(spark, table_path)
    keys = [*SERIES_KEYS, "event_date"]
    retained = table.read().select(
        *keys,
        lit(1).alias("retained"),
        is_finite().cast("long").alias("finite_readings"),
        when(is_finite(), col("value")).alias("mean_value"),
    )
    summary = open_summary(table, summary_path)
    summarised = summary.read().withColumnRenamed("readings", "summarised")
    quarantined = open_quarantine_table(table).read().withColumn("set_aside", lit(1))
    count_columns = ("retained", "summarised", "set_aside")
    return (
        retained.unionByName(summarised, allowMissingColumns=True)
        .unionByName(quarantined, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            weighted_mean("mean_value", "finite_readings").alias("mean_value"),
        )
    )
