"""Fixtures for the shared Spark session, sample tables and hand-built edge-case tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from barflow.operators.cutting import LONG_SERIES_ROWS, TASK_ROWS
from barflow.session import CHECKPOINT_DIR_KEY, build_session
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        # The test data spans a DST transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="class")
def start_all(request):
    """Yield a callable that submits a function to a thread pool for each ``name`` the class tests.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    items = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(6)
    yield lambda function: {name: pool.submit(function, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lose_executors(spark):
    """Return a callable that simulates losing all executors' shuffle outputs and cached blocks."""

    def simulate_executor_loss():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def cut_above(spark):
    """Yield a per-test setter for the row count above which a series is split into chunks."""
    yield lambda n_rows: spark.conf.set(LONG_SERIES_ROWS, str(n_rows))
    spark.conf.unset(LONG_SERIES_ROWS)


@pytest.fixture
def rows_per_task(spark):
    """Yield a per-test setter for the target number of rows per task."""
    yield lambda n_rows: spark.conf.set(TASK_ROWS, str(n_rows))
    spark.conf.unset(TASK_ROWS)


@pytest.fixture(params=["whole", "in pieces"])
def both_layouts(request, cut_above):
    """Run a test twice: with unsplit series, and with series over 20 rows split into chunks."""
    if request.param == "in pieces":
        cut_above(20)
