"""Shared fixtures for the Spark session, input tables and end-to-end job runs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platepick.jobs import discover_jobs
from platepick.session import create_session
from tests.support import JobRun, get_sample_data_path, write_tables
from tests.town import generate_town_tables

MAX_CONCURRENT_JOBS = 4


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="town,sf0.01",
        help="run the jobs on these: town, or folders within TEST_DATA_DIR",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "job(name): the job whose outcome the `run` fixture holds"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="module",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Cluster nodes often lack a UTF-8 locale, so check that text is not corrupted without one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.shuffle.partitions": "8",
        # Some tests lose shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "200",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("platepick tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), **generate_town_tables())


@pytest.fixture(scope="module")
def tables(request, town) -> str:
    return town if request.param == "town" else get_sample_data_path(request.param)


def _get_job_name(item) -> str | None:
    marker = item.get_closest_marker("job")
    return marker and marker.args[0]


@pytest.fixture(scope="module")
def started_jobs(request, spark, tables, tmp_path_factory):
    """Run the jobs for a module's selected tests concurrently, since jobs on small tables leave most cores idle."""
    jobs = discover_jobs()
    job_names = dict.fromkeys(
        _get_job_name(item)
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        name: pool.submit(
            JobRun.of, jobs[name], spark, tables, str(tmp_path_factory.mktemp(name))
        )
        for name in filter(None, job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs) -> JobRun:
    return started_jobs[_get_job_name(request.node)].result()
