"""Catalog of tables in a data folder. Each is a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roomtide import schemas

TABLES = {
    "sensor_readings": schemas.WIRE,
    "sensor_lines": schemas.LINE,
    "sensor_messages": schemas.ENVELOPE,
    "device_samples": schemas.SAMPLE,
    "bronze_stored": schemas.BRONZE,
    "silver_stored": schemas.SILVER,
    "device_registry": schemas.REGISTRY,
    "calibrations": schemas.CALIBRATION,
    "fault_labels": schemas.FAULT_LABEL,
    "range_rules": schemas.RANGE_RULE,
    "consumer_commits": schemas.COMMIT,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
