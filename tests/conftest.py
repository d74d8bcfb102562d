"""Shared pytest fixtures: the Spark session and the test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ripplekit.operators.lineage import scratch_space
from ripplekit.session import build_session, sql_settings
from ripplekit.sources.schemas import SCHEMAS
from tests import odd_rows
from tests.support import LARGE_SCALE_SETTINGS, Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC, with DST, to expose time-zone-dependent results.

    Spark starts in an empty directory so that its Python workers cannot import the package from the checkout.
    """
    spark_conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": 4,
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _scratch():
    with scratch_space():
        yield


@pytest.fixture
def as_if_large(spark):
    with sql_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dir():
    """Return the root directory of the sample tables at all scale factors. Skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the sample tables. TEST_TABLES selects a subdirectory of TEST_DATA_DIR (default: the smallest)."""
    return Tables(data_dir / os.environ.get("TEST_TABLES", "sf0.001"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("odd"), **odd_rows.make_all_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def _finished_cases(request, spark, odd, empty):
    """Run the job cases of all selected tests concurrently, since query planning dominates on small tables."""
    datasets = {"odd": odd, "empty": empty}
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = request.getfixturevalue("sample")

    def run_case(case):
        case.tables = datasets[case.data]
        session = spark.newSession()
        with sql_settings(
            session, LARGE_SCALE_SETTINGS if case.data == "odd" else {}
        ), scratch_space():
            result_df = case.job(session, case.tables.path, **case.options)
            case.columns, case.rows = result_df.columns, result_df.collect()
        return case

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "case" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(run_case, case) for case in cases if case.data in datasets
        }


@pytest.fixture
def case(request, _finished_cases):
    request.getfixturevalue(request.param.data)
    return _finished_cases[request.param].result()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
