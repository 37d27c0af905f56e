"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from coursemart import TableStore, get_session
from tests.support import EXPORTS, derive_exports

# Disable the C2 JIT compiler: it competes for CPU and does not speed up thousands of tiny jobs.
SHORT_RUN_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a daylight saving time zone, to expose any dependence on the session time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """Exports with about 3,000 attempts."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    """Exports with about 30,000 attempts."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def damaged(small, tmp_path_factory) -> str:
    """The small exports with orphaned rows, oversized text, extreme ids and other edge cases."""
    script = (Path(__file__).parent / "damage.sql").read_text("utf-8")
    return derive_exports(small, tmp_path_factory.mktemp("damaged"), script)


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    """Exports without any rows."""
    script = "".join(f"DELETE FROM {table};" for table in EXPORTS)
    return derive_exports(small, tmp_path_factory.mktemp("empty"), script)


@pytest.fixture
def target(tmp_path) -> str:
    """A job output path that deliberately contains a space."""
    return str(tmp_path / "job output")


@pytest.fixture
def store(spark, target) -> TableStore:
    return TableStore(spark, target)
