"""Shared fixtures: a local SparkSession and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import awkward_tables
from tests.support import settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="folder under TEST_DATA_DIR on which the queries are compared with their SQL",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples and a DDL schema, using Arrow to avoid Python workers."""

    def create_df(rows, schema):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto broadcast joins, so small inputs shuffle like large ones."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def small_and_large(request, monkeypatch):
    """Run a test both with and without the large-input optimizations."""
    if request.param == "large":
        monkeypatch.setattr("broadsheet.sources.tables.LARGE_INPUT_BYTES", 0)


@pytest.fixture
def large_training_sets(monkeypatch):
    """Force model fitting to use the code path for large training sets."""
    monkeypatch.setattr("broadsheet.operators.models.LARGE_TRAINING_CELLS", 0)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def supplied_tables(data_root, request):
    return f"{data_root}/{request.config.getoption('--tables')}"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture(scope="session")
def learnable_tables(data_root):
    """Supplied tables large enough to measure held-out accuracy reliably."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def learnable_wide_tables(data_root):
    """Supplied tables large enough that even the full-width ones have a 500-row holdout set."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def running_queries(spark, request):
    """Run the ``query`` of each selected test in the module on its ``tables`` in a thread pool.

    Queries on small tables mostly wait for planning and scheduling, so they parallelize well.
    """
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the test's ``query`` result as an Arrow table; ``tables`` names a directory fixture."""
    return running_queries[query, tables].result()
