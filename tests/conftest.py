"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from stored_tables import data_root
from tablecraft.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="tablecraft-tests",
                      warehouse_dir=tempfile.mkdtemp(prefix="tablecraft-warehouse-"))
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="tablecraft-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tablecraft-test-")
