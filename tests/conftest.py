import os
from pathlib import Path

import pytest

from plylake.layout import BUCKET
from plylake.runtime import build_session
from plylake.sources.lake import Lake
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / BUCKET))


@pytest.fixture
def settings(spark):
    """Yield a setter for per-test Spark config. Keys are unset on teardown, not restored."""
    keys = []

    def set_conf(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in keys:
        spark.conf.unset(key)
