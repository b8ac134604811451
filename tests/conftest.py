from contextlib import contextmanager
from unittest import mock

import pytest

from repocensus import storage
from repocensus.session import build_session
from tests import awkward_data
from tests.helpers import sample_folder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward",
        help="what to compare every job on: folders of TEST_DATA_DIR, 'awkward' or 'empty', separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_set",
            metafunc.config.getoption("--data-sets").split(","),
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_data.tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def data_dir(data_set, awkward_dir, tmp_path_factory):
    if data_set == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return awkward_dir if data_set == "awkward" else sample_folder(data_set)


@pytest.fixture
def stop_before_commit():
    """Return a context manager that makes a job fail after writing its data but before committing.

    The failure is injected just before creating the commit marker whose path contains ``name``.
    """
    original_touch = storage.touch

    @contextmanager
    def inject_failure(name=""):
        def failing_touch(spark, path):
            if name in path:
                raise RuntimeError("stopped by the test")
            original_touch(spark, path)

        with mock.patch.object(storage, "touch", failing_touch), pytest.raises(
            Exception, match="stopped by the test"
        ):
            yield

    return inject_failure
