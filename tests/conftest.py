from __future__ import annotations

import pytest

from tests.support import get_data_folder, connect_duckdb, start_test_session


@pytest.fixture(scope="session")
def spark():
    session = start_test_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset large enough to check estimates and models against their error bounds."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def db(data_dir):
    return connect_duckdb(data_dir)
