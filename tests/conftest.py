"""Fixtures shared by all tests."""

from contextlib import contextmanager

import pytest

from tests import processes
from tests.support import create_spark_session
from tidemark import Warehouse
from tidemark.files import Folder


def pytest_configure(config):
    config.pluginmanager.register(processes)


@pytest.fixture(scope="session")
def spark():
    return create_spark_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture(scope="session")
def stopping_at_path():
    """Yield a context manager that injects and expects a failure just before a table's commit.

    The job's data files have already been written at that point.
    """
    failing_paths = set()
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path in failing_paths:
            raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    @contextmanager
    def inject_commit_failure(path):
        failing_paths.add(path)
        try:
            with pytest.raises(Exception, match="stopped by the test"):
                yield
        finally:
            failing_paths.remove(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield inject_commit_failure


@pytest.fixture
def stopping_at(stopping_at_path, warehouse):
    return lambda table_name: stopping_at_path(warehouse.path(table_name))
