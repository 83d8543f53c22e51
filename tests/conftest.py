"""Shared fixtures for the Spark session and input table directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sluice.session import build_session
from tests import awkward_tables
from tests.helpers import assert_scalable_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of realistic sample tables with a few tens of thousands of rows."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small, hand-written edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, sample_dir) -> str:
    """Directory of sample tables with the edge cases added, so a single job run covers both."""
    output_dir = tmp_path_factory.mktemp("mixed")
    return write_tables(output_dir, base=sample_dir, **awkward_tables.build())


@pytest.fixture(scope="module")
def results(request, spark, input_dir):
    """Run the module's selected jobs concurrently on ``input_dir`` and yield futures by job."""

    def run_job(job):
        result_df = job(spark, input_dir)
        assert_scalable_plan(result_df)
        return result_df.toArrow()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    jobs = [
        test.callspec.params["job"] for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)
