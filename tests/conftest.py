import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_market
from tests.helpers import STRESS_CONF, spark_conf
from wattsite import session_builder

ODD_ROWS = "odd-rows"
STRAINED_ROWS = "odd-rows-strained"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check every report on this folder under TEST_DATA_DIR, such as sf0.01",
    )
    parser.addoption(
        "--strained",
        action="store_true",
        help="run the reports as if the tables were huge",
    )


def pytest_generate_tests(metafunc):
    if "result" in metafunc.fixturenames:
        selected_dataset = metafunc.config.getoption("--tables")
        metafunc.parametrize(
            "dataset",
            (
                [selected_dataset]
                if selected_dataset
                else [ODD_ROWS, STRAINED_ROWS, "sf0.001"]
            ),
        )


def _get_report_params(item):
    params = item.callspec.params if "result" in item.fixturenames else {}
    return params.get("report"), params.get("dataset")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("wattsite-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    with spark_conf(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["relaxed", "strained"])
def either_path(request):
    if request.param == "strained":
        request.getfixturevalue("strained")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of small input tables containing edge-case rows."""
    return odd_market.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def locate(odd_tables, tmp_path_factory):
    generated_dirs = {
        ODD_ROWS: odd_tables,
        STRAINED_ROWS: odd_market.write_tables(tmp_path_factory.mktemp("strained")),
    }
    return lambda dataset: generated_dirs.get(dataset) or os.path.join(
        os.environ["TEST_DATA_DIR"], dataset
    )


@pytest.fixture(scope="session", autouse=True)
def running_reports(request, spark, locate):
    """Compute the reports under test in a background thread pool, using separate Spark sessions."""
    default_session = spark.newSession()
    stress_session = spark.newSession()

    def compute_report(report, dataset):
        session = (
            stress_session
            if dataset == STRAINED_ROWS or request.config.getoption("--strained")
            else default_session
        )
        return report(session, locate(dataset)).toArrow()

    report_tests = [
        item for item in request.session.items if "result" in item.fixturenames
    ]
    enabled_tests = [
        item for item in report_tests if not item.get_closest_marker("skip")
    ]
    with spark_conf(stress_session, STRESS_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            key: pool.submit(compute_report, *key)
            for key in dict.fromkeys(map(_get_report_params, enabled_tests))
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(locate, dataset):
    """Return the directory containing the dataset's input tables."""
    return locate(dataset)


@pytest.fixture
def result(running_reports, report, dataset):
    """Return the output of the report under test as an Arrow table."""
    return running_reports[report, dataset].result()
