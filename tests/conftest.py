"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample archives."""

from __future__ import annotations

import contextlib
import os
import time
from pathlib import Path

import pytest

from shopsignal.session import build_session
from shopsignal.sources.warehouse import Warehouse
from tests.landing_files import write_landing
from tests.odd_archive import write_empty_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests create and collect naive datetimes, which PySpark interprets in the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Start outside the repository so that, as on a cluster, Spark's Python workers can't import the package.
    with contextlib.chdir(temp_dir):
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path) -> Path:
    return write_landing(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "tables")
