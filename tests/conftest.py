"""Fixtures shared by all tests."""

import pytest

from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def root(tmp_path):
    """Return a per-test output directory path."""
    return str(tmp_path / "out")
