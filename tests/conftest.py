import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spotwatt.session import build_session
from spotwatt.settings import BROADCAST_CELLS, TASK_ROWS
from tests.support import settings_of

_LAYOUTS = {
    "whole-zones": {},
    "segments": {TASK_ROWS: 4},
    "segments-without-broadcast": {TASK_ROWS: 4, BROADCAST_CELLS: 0},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny stages, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour offset zone that is neither UTC nor market time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["whole-zones", "segments"])
def layout(request, spark):
    """Run the test with unsplit zones, then with a per-task row limit that splits all but the smallest zones."""
    with settings_of(spark, _LAYOUTS[request.param]):
        yield


@pytest.fixture(scope="module")
def start_queries(request, spark):
    """Yield a function that submits the `query` parameters of the module's selected tests to a thread pool.

    Small inputs leave most cores idle, so this is several times faster than running each query inside its test.
    """
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    queries = dict.fromkeys(
        spec.params["query"] for spec in callspecs if spec and "query" in spec.params
    )
    pool = ThreadPoolExecutor(5)

    def submit_queries(data_dir):
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }

    yield submit_queries
    pool.shutdown(cancel_futures=True)
