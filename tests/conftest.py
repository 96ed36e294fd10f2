"""Shared pytest fixtures."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from tests.support import CLUSTER_PLANNER_CONF, create_local_session
from tillroll import filesystem
from tillroll.session import session_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def as_on_a_cluster(spark):
    with session_options(spark, CLUSTER_PLANNER_CONF):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects a failure and asserts that the job raises it.

    The failure occurs after a version's rows are written, but before its commit marker is created.
    """
    original_touch = filesystem.touch

    @contextmanager
    def inject_commit_failure(path_substring: str):
        def failing_touch(spark, path):
            if path_substring in path:
                raise RuntimeError("stopped on purpose")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(filesystem, "touch", failing_touch)
            yield

    return inject_commit_failure
