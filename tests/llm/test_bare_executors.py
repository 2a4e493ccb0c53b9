"""Test that operators ship their own code, so executors do not need the package installed."""

from roomtide.llm import plans
from tests.elsewhere import count_rows_in_subprocess

PLANS_WITH_PYTHON_TASKS = (
    plans.repeated_passages,
    plans.language_model_scores,
    plans.training_sequences,
    plans.quality_scores,
    plans.bpe_round_trip,
    plans.exact_copies,
    plans.near_copies,
    plans.benchmark_overlaps,
)


def test_plans_run_without_package_on_executors(data_root, tmp_path):
    row_counts = count_rows_in_subprocess(
        PLANS_WITH_PYTHON_TASKS, data_root / "sf0.001", tmp_path
    )
    assert len(row_counts) == len(PLANS_WITH_PYTHON_TASKS) and all(row_counts.values())
