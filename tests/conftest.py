"""Shared fixtures: a local Spark session, the table folders and DuckDB views."""

from __future__ import annotations

import tempfile

import pytest

from boxframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="boxframe-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxframe-tests-"))
    yield session
    session.stop()
