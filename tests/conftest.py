"""Shared fixtures: one local Spark session, the sample tables, a built star."""

from __future__ import annotations

import os

import pytest

from salesmart.session import WAREHOUSE_CONF, local_session
from tests.compare import duckdb_over


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = local_session(
        app_name="salesmart-tests",
        cores=4,
        shuffle_partitions=8,
        checkpoint_dir=str(scratch / "checkpoints"),
        extra_conf={WAREHOUSE_CONF: str(scratch / "warehouse")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Folder holding the sample sizes sf0.001, sf0.01, sf0.1 and the odd tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def duck(small_dir):
    return duckdb_over(small_dir)
