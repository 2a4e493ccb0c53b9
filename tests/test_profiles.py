"""Tests for fitting each sensor's daily baseline profile."""

import numpy as np
import pytest

from roomtide.streaming.anomalies import fit_profiles
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_sorted_rows,
    work_done,
)

SAMPLE_SIZES = {"too few": 9, "even": 10, "odd": 11, "busy": 3000}


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(0)
    return {device: rng.normal(20, 5, size) for device, size in SAMPLE_SIZES.items()}


@pytest.fixture
def readings(spark, values):
    return make_df(
        spark,
        (
            make_reading(at(), v, device_id=device)
            for device in values
            for v in values[device]
        ),
    )


@pytest.mark.parametrize("max_listed", [0, 100, 10_000])
def test_profiles_are_exact_regardless_of_max_listed(
    readings, values, tmp_path, max_listed
):
    profiles_df = fit_profiles(
        readings, str(tmp_path / "profiles"), max_listed=max_listed
    )
    expected = [
        (
            device,
            len(samples),
            np.median(samples),
            np.median(abs(samples - np.median(samples))),
        )
        for device, samples in values.items()
        if device != "too few"
    ]
    assert_same_rows(
        collect_sorted_rows(profiles_df, "device_id", "readings", "expected", "mad"),
        expected,
    )


def test_values_are_aggregated_before_shuffle(spark, readings, tmp_path):
    with work_done(spark) as shuffle_metrics:
        fit_profiles(readings, str(tmp_path / "profiles"))
    assert shuffle_metrics["rows"] < sum(SAMPLE_SIZES.values()) / 10
