"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    s = build_session("local[*]", "tidemark-tests", {"spark.sql.shuffle.partitions": "8"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return str(data_root() / "odd")
