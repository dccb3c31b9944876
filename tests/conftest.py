from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from revmill.session import session_settings
from tests.support import FORCE_SPLIT_CONFIG, start_test_session, write_lake


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_test_session()


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session configured to split even small groups as if they were oversized."""
    with session_settings(spark, FORCE_SPLIT_CONFIG):
        yield spark


@pytest.fixture
def lake(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new data lake and returns its path."""
    lake_ids = count()
    return lambda **tables: write_lake(tmp_path / f"lake{next(lake_ids)}", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
