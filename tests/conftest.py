"""Shared fixtures for the local Spark session and test data lakes."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.corner_shop import SAMPLE_SHOP_TABLES
from tests.made_up_shop import generate_synthetic_tables
from tests.support import (
    LARGE_DATA_CONF,
    new_session_with_conf,
    with_failure_injection,
    write_lake,
)
from tillhouse.plans.refresh import refresh_layers
from tillhouse.session import build_session
from tillhouse.sources.warehouse import StoredTable

_BACKGROUND_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a daylight saving time zone, to catch results that depend on the time zone.

    Failed tasks are retried once to mimic a cluster.
    """
    session = build_session(
        "local[8,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_tables() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        for method in (StoredTable.stage, StoredTable.commit, StoredTable.expose):
            patch.setattr(StoredTable, method.__name__, with_failure_injection(method))
        yield


@pytest.fixture(scope="session")
def threads(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(max_workers=8)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, threads: ThreadPoolExecutor
) -> Callable:
    """A decorator that runs a parametrized test's body concurrently for all selected cases.

    A job on tables this small uses only one core. Each case still reports its own outcome.
    """

    def run_concurrently(test_body: Callable) -> None:
        for item in request.session.items:
            if (
                item.function is request.function
                and _BACKGROUND_FUTURE_KEY not in item.stash
            ):
                item.stash[_BACKGROUND_FUTURE_KEY] = threads.submit(
                    test_body, **item.callspec.params
                )
        request.node.stash[_BACKGROUND_FUTURE_KEY].result()

    return run_concurrently


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """A session configured to treat every table as large."""
    return new_session_with_conf(spark, LARGE_DATA_CONF)


@pytest.fixture(scope="session", params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue("spark" if request.param == "small" else "large")


@pytest.fixture(scope="session")
def small_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Synthetic tables with many nulls, duplicates, ties and hot keys, in three files each."""
    return write_lake(
        tmp_path_factory.mktemp("odd"), generate_synthetic_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def corner_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("corner"), SAMPLE_SHOP_TABLES)


@pytest.fixture(scope="session")
def lakes(
    small_lake: str, odd_lake: str, corner_lake: str, empty_lake: str
) -> dict[str, str]:
    return {
        "small": small_lake,
        "odd": odd_lake,
        "corner": corner_lake,
        "empty": empty_lake,
    }


@pytest.fixture(scope="session")
def corner_warehouse(
    spark: SparkSession, corner_lake: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The sample shop's published layers, for read-only tests."""
    warehouse_path = str(tmp_path_factory.mktemp("published"))
    refresh_layers(spark, corner_lake, warehouse_path)
    return warehouse_path


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
