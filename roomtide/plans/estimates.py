"""Low-cost approximate aggregations and sampling over the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from roomtide.analytics import estimates
from roomtide.operators.validation import finite_readings
from roomtide.plans.inputs import read_archived_readings, read_archived_records
from roomtide.sources.catalog import load
from roomtide.sources.scratch import store


def approx_active_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a device sketch per building and day, and estimate all totals from the sketches."""
    sketches_df = store(
        estimates.build_device_sketches(read_archived_readings(spark, data_dir)), output
    )
    return estimates.estimate_active_devices(sketches_df)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each type's value quantiles, per building and overall, for tuning valid ranges."""
    return estimates.estimate_value_quantiles(read_archived_readings(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter devices by record count."""
    return estimates.find_heavy_hitter_devices(load(spark, data_dir, "sensor_readings"))


APPROX_CHATTY_DEVICES_SQL = """
SELECT device_id, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM sensor_readings WHERE device_id IS NOT NULL
GROUP BY device_id QUALIFY records * 500 >= total_records"""


def sample_per_building_type(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of 100 readings per building and type, with sampling weights."""
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    records_df = read_archived_records(spark, data_dir, row_hash.alias("origin"))
    return estimates.stratified_sample(finite_readings(records_df), "origin", seed=seed)
