import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so the tests run in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01"
    )
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a factory that writes a data directory from row lists keyed by table name. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def awkward_dir(data_folder):
    return data_folder(**generate_edge_case_tables())


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``run_case(case)`` for the module's selected cases and returns futures by case.

    Four cases run concurrently because small queries are dominated by query planning, which is single-threaded.
    """
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        item.callspec.params["case"] for item in items if "case" in item.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    yield lambda run_case: {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
