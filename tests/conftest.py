import os
from pathlib import Path

import pytest

from sqlinlay.session import build_session
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables
from tests.brute_force.results import ExpectedResults
from tests.made_up import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="use this folder of TEST_DATA_DIR, not the awkward tables"
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """Return the ``--tables`` directory if set, else the smallest sample plus edge-case rows."""
    if dataset_name := request.config.getoption("--tables", None):
        return str(samples / dataset_name)
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(
        samples / "sf0.001", output_dir, request.config.getoption("--seed", 1)
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def expected(data_dir):
    return ExpectedResults(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
