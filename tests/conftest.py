"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cartlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", spark__sql__shuffle__partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("cartlens.output.dir", None):
        session.conf.set("cartlens.output.dir", tempfile.mkdtemp(prefix="cartlens-test-output-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")
