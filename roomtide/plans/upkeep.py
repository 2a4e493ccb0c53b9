"""Bronze and Silver table maintenance. Plans work on copies and never modify the data directory."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roomtide.maintenance.backfill import merge_archive
from roomtide.maintenance.compaction import copy_by_date
from roomtide.maintenance.consolidation import (
    add_payload_fields,
    deduplicate_messages,
    unify_layers,
)
from roomtide.maintenance.erasure import erase
from roomtide.maintenance.nightly import (
    reconcile_reading_counts,
    run_nightly_maintenance,
)
from roomtide.maintenance.retention import expire_readings
from roomtide.plans.inputs import (
    ARCHIVE_SQL,
    LAYERS_SQL,
    READING_SQL,
    VALID_SQL,
    read_archived_records,
    json_field_sql,
    json_int_sql,
    json_object_sql,
    read_stored_layers,
)
from roomtide.schemas import POSITION, SILVER
from roomtide.sources.catalog import load
from roomtide.sources.scratch import create_scratch_folder, store
from roomtide.sources.storage import Location

RETAIN_FROM = datetime(2025, 3, 12, tzinfo=timezone.utc)
NIGHTLY_CUT_OFFS = tuple(datetime(2025, 3, day, tzinfo=timezone.utc) for day in (8, 9))


def dedupe_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver without the duplicates caused by producer retries."""
    return store(deduplicate_messages(load(spark, data_dir, "silver_stored")), output)


DEDUPE_SILVER_SQL = f"""
WITH {LAYERS_SQL}
SELECT *, count(*) OVER same AS copies FROM silver
WINDOW same AS (PARTITION BY {READING_SQL})
QUALIFY row_number() OVER (same ORDER BY kafka_timestamp, topic, "partition", "offset") = 1"""


def unify_bronze_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated union of the Bronze and Silver readings."""
    return store(unify_layers(*read_stored_layers(spark, data_dir)), output)


UNIFY_BRONZE_SILVER_SQL = f"""
WITH {LAYERS_SQL}
SELECT {READING_SQL}, count(*) FILTER (source = 'bronze') AS bronze_rows,
       count(*) FILTER (source = 'silver') AS silver_rows, min(ingest_time) AS first_ingest_time,
       first(source ORDER BY ingest_time, source = 'bronze') AS first_source
FROM (SELECT *, 'bronze' AS source FROM bronze
      UNION ALL BY NAME SELECT *, 'silver' AS source FROM silver)
GROUP BY ALL"""


def silver_add_payload_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Silver with the extra payload fields from newer firmware and return those fields."""
    enriched_df = store(
        add_payload_fields(load(spark, data_dir, "silver_stored")), output
    )
    added_columns = ("battery", "firmware", "diag_code")
    return enriched_df.select(
        *POSITION.names, "device_id", "event_time", *added_columns
    )


SILVER_ADD_PAYLOAD_FIELDS_SQL = f"""
WITH {LAYERS_SQL},
parsed AS (SELECT *, {json_object_sql("raw_json")} AS doc FROM silver),
nested AS (SELECT *, {json_object_sql(json_field_sql("diag"))} AS diag FROM parsed)
SELECT topic, "partition", "offset", device_id, event_time,
       {json_int_sql(json_field_sql("battery"))} AS battery,
       {json_field_sql("firmware")} ->> '$' AS firmware,
       {json_int_sql(json_field_sql("code", "diag"))} AS diag_code
FROM nested"""


def merge_backfill_into_bronze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archive into a copy of Bronze: insert missing readings, update changed values."""
    path = output or create_scratch_folder(spark)
    copy_by_date(load(spark, data_dir, "bronze_stored"), path)
    return merge_archive(read_archived_records(spark, data_dir), path)


# Excludes `ingest_time`, which is the processing time for inserted rows.
MERGE_BACKFILL_INTO_BRONZE_SQL = f"""
WITH {ARCHIVE_SQL}, {LAYERS_SQL},
source AS (
    SELECT DISTINCT ON (device_id, type, event_time) {READING_SQL} FROM records WHERE {VALID_SQL}
    ORDER BY value DESC, building DESC, floor DESC NULLS LAST, unit DESC NULLS LAST)
SELECT device_id, b.building, b.floor, type, coalesce(s.value, b.value) AS value, b.unit,
       event_time, CASE WHEN s.value <> b.value THEN 'updated' ELSE 'kept' END AS action
FROM bronze b LEFT JOIN source s USING (device_id, type, event_time)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN bronze USING (device_id, type, event_time)"""


def expire_bronze_to_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: datetime = RETAIN_FROM,
) -> DataFrame:
    """Replace expired readings in a copy of Bronze with hourly rollups and return the rollups."""
    output_dir = output or create_scratch_folder(spark)
    bronze_copy = copy_by_date(
        load(spark, data_dir, "bronze_stored"), f"{output_dir}/bronze"
    )
    return (
        expire_readings(spark, bronze_copy.path, f"{output_dir}/hourly", before)
        .read()
        .drop("event_date")
    )


EXPIRE_BRONZE_TO_HOURLY_SQL = f"""
WITH {LAYERS_SQL}
SELECT device_id, type, unit, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       count(finite) AS finite_readings, min(finite) AS min_value, avg(finite) AS mean_value,
       max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM bronze)
WHERE event_time < TIMESTAMP '2025-03-12' GROUP BY ALL"""


def bronze_nightly_upkeep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[datetime] = NIGHTLY_CUT_OFFS,
) -> DataFrame:
    """Merge, expire and compact a copy of Bronze for each cutoff, then reconcile reading counts."""
    output_dir = output or create_scratch_folder(spark)
    bronze_copy = copy_by_date(
        load(spark, data_dir, "bronze_stored"), f"{output_dir}/bronze"
    )
    for cutoff in cut_offs:
        run_nightly_maintenance(
            read_archived_records(spark, data_dir),
            bronze_copy.path,
            f"{output_dir}/hourly",
            cutoff,
        )
    return reconcile_reading_counts(spark, bronze_copy.path, f"{output_dir}/hourly")


BRONZE_NIGHTLY_UPKEEP_SQL = f"""
WITH {ARCHIVE_SQL}, {LAYERS_SQL},
source AS (
    SELECT device_id, type, event_time, max(value) AS value FROM records WHERE {VALID_SQL}
    GROUP BY ALL),
placed AS (
    SELECT device_id, type, event_time, coalesce(s.value, b.value) AS value,
           if(event_time < TIMESTAMP '2025-03-09', 'summary', 'table') AS place
    FROM bronze b FULL JOIN source s USING (device_id, type, event_time)
    UNION ALL
    SELECT device_id, type, event_time, NULL, 'aside' FROM source
    WHERE event_time < TIMESTAMP '2025-03-08')
SELECT device_id, type, event_time::DATE AS event_date,
       count(*) FILTER (place = 'table') AS retained,
       count(*) FILTER (place = 'summary') AS summarised,
       count(*) FILTER (place = 'aside') AS set_aside,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM placed GROUP BY ALL"""


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retired devices from scratch copies of Bronze and Silver and purge stale files."""
    scratch_dir = create_scratch_folder(spark)
    layers = zip(("bronze", "silver"), read_stored_layers(spark, data_dir), strict=True)
    paths = {
        name: copy_by_date(df, f"{scratch_dir}/{name}").path for name, df in layers
    }
    retired_df = load(spark, data_dir, "device_registry").filter(
        col("retired_at").isNotNull()
    )
    retained_dfs = []
    for name, erasure in zip(
        paths, erase(retired_df, list(paths.values())), strict=True
    ):
        # Safe to delete: this call wrote these folders in a scratch directory that it created.
        for folder in erasure.stale_folders:
            Location(spark, folder).remove()
        retained_dfs.append(erasure.table.read().withColumn("source", lit(name)))
    bronze_df, silver_df = retained_dfs
    return bronze_df.unionByName(silver_df, allowMissingColumns=True).select(
        "source", *SILVER.names
    )


ERASE_DEVICES_SQL = f"""
WITH {LAYERS_SQL},
retired AS (SELECT device_id FROM device_registry WHERE retired_at IS NOT NULL)
SELECT 'bronze' AS source, * FROM bronze ANTI JOIN retired USING (device_id)
UNION ALL BY NAME
SELECT 'silver' AS source, * FROM silver ANTI JOIN retired USING (device_id)
WHERE NOT EXISTS (FROM retired WHERE retired.device_id = kafka_key)"""
