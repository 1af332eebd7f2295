"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from furlong.session import get_session
from furlong.sources.store import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_ahead(request: pytest.FixtureRequest, _started: dict, name: str) -> Callable:
    """Provide a function that returns ``job(name)`` for a test parametrised by ``name``.

    The first case precomputes the results of all selected cases in a thread pool. Query planning
    dominates on small tables, so this is several times faster than running the jobs sequentially.
    """

    def get_result(job: Callable[[str], object]) -> object:
        if request.function not in _started:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                _started[request.function] = {
                    case_name: pool.submit(job, case_name) for case_name in names
                }
        return _started[request.function][name].result()

    return get_result


@pytest.fixture(scope="session")
def _started() -> dict:
    return {}


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for the duration of one test."""
    previous = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
