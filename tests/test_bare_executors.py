"""Test that NumPy routines are serialized with their tasks, so executors don't need the package."""

from roomtide.plans import models, series
from tests.elsewhere import count_rows_in_subprocess

PLANS_WITH_PYTHON_TASKS = (
    series.trailing_hour_stats,
    series.compress_series,
    models.clipped_baselines,
    models.correlated_sensor_groups,
    models.series_change_points,
)


def test_plans_run_on_executors_without_package_installed(data_root, tmp_path):
    row_counts = count_rows_in_subprocess(
        PLANS_WITH_PYTHON_TASKS, data_root / "sf0.01", tmp_path
    )
    assert len(row_counts) == len(PLANS_WITH_PYTHON_TASKS) and all(row_counts.values())
