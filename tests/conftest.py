"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import re
from contextlib import contextmanager

import pytest

from genoloom import storage
from genoloom.runtime import build_session
from genoloom.sources.parts import COMMIT_MARKER
from tests.made_up import SyntheticStudy, write_tables
from tests.naive import NaiveReference

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{SYNTHETIC},sf0.001",
        help="comma-separated folders of TEST_DATA_DIR on which to compare whole results",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "tables", f"{SYNTHETIC},sf0.001"
        ).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("genoloom tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("made-up"), **SyntheticStudy().tables())


@pytest.fixture(scope="session")
def larger_dir():
    """Return a dataset directory with enough variants and samples to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def smallest_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def largest_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def naive(data_dir):
    return NaiveReference.of(data_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that crashes a job after it writes rows but before it commits."""

    @contextmanager
    def crash_before_commit(table=""):
        original_write_bytes = storage.write_bytes

        def fail_on_commit_marker(path, content):
            if re.search(f"{table}/part=[^/]*/{COMMIT_MARKER}$", path):
                raise SimulatedCrash("stopped on purpose")
            original_write_bytes(path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(storage, "write_bytes", fail_on_commit_marker)
            yield

    return crash_before_commit
