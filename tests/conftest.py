import os
from pathlib import Path

import pytest

from ovenbook.session import session_builder
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import LARGE_TABLE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("ovenbook tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def realistic_dir(data_root):
    """Return the path to a dataset large enough for a model to outperform its baseline."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=["realistic_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")
