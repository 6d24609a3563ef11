import os
from functools import partial
from pathlib import Path

import pytest

from starmill.operators import skew
from starmill.session import build_session
from tests import awkward
from tests.support import write_tables

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry so tests can inject task failures.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # Rendering each plan for listeners takes longer than running it on inputs this small.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxPlanStringLength": "1000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # DST skips midnight here on some dates in the data, exposing any time zone dependency.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("starmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_from(monkeypatch):
    """Disable the hot key share threshold and return a setter for the row count threshold."""
    monkeypatch.setattr(skew, "HOT_SHARE", 0)
    return partial(monkeypatch.setattr, skew, "MAX_WHOLE_GROUP")


def data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
