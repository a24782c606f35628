import os
from pathlib import Path

import pytest

from tallyhouse.operators.industries import standard_scheme
from tallyhouse.session import create_session_builder
from tests.messy import build_messy_warehouse


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small inputs span many tasks, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_warehouse(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_warehouse(tmp_path_factory) -> str:
    return build_messy_warehouse(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def scheme(spark):
    return standard_scheme(spark)
