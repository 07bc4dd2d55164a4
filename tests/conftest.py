"""Shared fixtures: the SparkSession and the data directories used to test the built-in queries."""

import os
from pathlib import Path

import pytest

from flowtally.session import build_session
from flowtally.sources.collection import from_collection
from tests.awkward import write_edge_case_tables


def get_data_dir(name):
    """Return the path of a dataset under `TEST_DATA_DIR`, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="folders of TEST_DATA_DIR to run the queries on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    spark_conf = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
    }
    # Use four cores and allow two attempts per task.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def data_dir(request, awkward_dir):
    if request.param == "awkward":
        return awkward_dir
    return get_data_dir(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: from_collection(spark, rows, schema)


@pytest.fixture
def lines(table):
    """Return a factory that builds a `line_text` DataFrame from strings."""
    return lambda *texts: table("line_text STRING", [(text,) for text in texts])


@pytest.fixture
def points(table):
    """Return a factory that builds a points DataFrame from `(x, y)` pairs, with 1-based IDs."""

    def make_points(*positions):
        rows = [
            (point_id, *position)
            for point_id, position in enumerate(positions, start=1)
        ]
        return table("point_id BIGINT, x DOUBLE, y DOUBLE", rows)

    return make_points


@pytest.fixture
def centres(table):
    """Return a factory that builds a centroids DataFrame from `(id, x, y)` tuples."""
    return lambda *rows: table("id INT, x DOUBLE, y DOUBLE", rows)
