import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cubemill.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    return (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("workspace")))
        .config("spark.default.parallelism", "3")
        .config("spark.sql.debug.maxToStringFields", "100")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables, large enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with ties, duplicates, boundary values and malformed lines."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Precompute results for all selected cases of a parametrized test in a thread pool.

    Tiny Spark jobs mostly wait, so running them concurrently speeds up the suite considerably.
    Yields a function that takes a test and a per-case callable and returns futures keyed by test id.
    """
    pool = ThreadPoolExecutor(5)

    def submit_cases(test_func, run_case):
        cases = (item for item in request.session.items if item.function is test_func)
        return {
            case.nodeid: pool.submit(run_case, **case.callspec.params) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
