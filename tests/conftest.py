"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import pytest
from data_paths import data_root

from marquee.session import build_session

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        app_name="marquee-tests",
        shuffle_partitions=8,
        conf={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
