from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from rosterline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", spark_sql_shuffle_partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rosterline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = data_root / "odd"
    if not path.exists():
        path = data_root.parent / "odd"
    if not path.exists():
        pytest.skip("no odd-row tables beside the scale folders")
    return str(path)
