"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from roomtide.session import build_session, local_settings
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the time zone: use a half-hour offset with a DST change in the sample week.
    timezone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
    session = build_session("roomtide-tests", local_settings(cores=8) | timezone_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.build_edge_case_data_dir(tmp_path_factory.mktemp("awkward"))
