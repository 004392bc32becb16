import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.inputs import Inputs
from tests.messy import generate_messy_inputs
from tidemart.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # The status tracker must retain the jobs of several concurrent queries.
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "10000",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tidemart-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_dir, tmp_path_factory):
    """Map each dataset name to its input directory."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "messy": generate_messy_inputs(tmp_path_factory.mktemp("messy")).deliver(),
        "empty": Inputs(tmp_path_factory.mktemp("empty")).deliver(),
    }


@pytest.fixture
def inputs(tmp_path):
    return Inputs(tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def side_by_side():
    """Run `check` concurrently for all selected cases of a parametrized test, and return the current case's result.

    Jobs on tiny inputs mostly wait for planning and file commits, so several can share one session.
    """
    futures = {}

    def run(request, check):
        if request.node.nodeid not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case.nodeid] = pool.submit(check, **case.callspec.params)
        return futures[request.node.nodeid].result()

    pool = ThreadPoolExecutor(max_workers=5)
    yield run
    pool.shutdown(cancel_futures=True)
