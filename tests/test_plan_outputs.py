"""Tests for the output tables that plans write in addition to their returned results."""

from pyspark.sql.functions import col, lit

from roomtide.plans import ingestion, quality, upkeep
from roomtide.schemas import SILVER
from roomtide.sources.catalog import load
from roomtide.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows


def test_rule_validation_writes_accepted_readings(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "accepted")
    report_df = quality.validate_by_rule_table(spark, awkward_dir, output_path).filter(
        "accepted > 0"
    )
    stored_counts_df = read_table(spark, output_path).groupBy("type").count()
    assert collect_sorted_rows(stored_counts_df) == collect_sorted_rows(
        report_df, "type", "accepted"
    )


def test_silver_schema_evolution_preserves_existing_columns(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "widened")
    upkeep.silver_add_payload_fields(spark, awkward_dir, output_path)
    evolved_df = read_table(spark, output_path)
    assert evolved_df.columns == [*SILVER.names, "battery", "firmware", "diag_code"]
    original_df = load(spark, awkward_dir, "silver_stored")
    assert_same_rows(
        collect_sorted_rows(evolved_df, *SILVER.names), collect_sorted_rows(original_df)
    )


def test_retention_keeps_exactly_the_unexpired_rows(spark, awkward_dir, tmp_path):
    upkeep.expire_bronze_to_hourly(spark, awkward_dir, str(tmp_path))
    bronze_df = load(spark, awkward_dir, "bronze_stored")
    recent_df = bronze_df.filter(col("event_time") >= lit(upkeep.RETAIN_FROM))
    retained_df = read_table(spark, str(tmp_path / "bronze"))
    assert_same_rows(
        collect_sorted_rows(retained_df, *bronze_df.columns),
        collect_sorted_rows(recent_df),
    )


def test_quarantine_reprocessing_is_idempotent(spark, data_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        ingestion.readmit_quarantined(spark, data_dir, str(tmp_path))
    )
    assert first_run_rows
    assert_same_rows(
        collect_sorted_rows(
            ingestion.readmit_quarantined(spark, data_dir, str(tmp_path))
        ),
        first_run_rows,
    )
