from __future__ import annotations

import os
import pickle
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from rillway.operators import ordered
from rillway.session import build_session, session_settings
from tests.odd_recording import write_edge_case_recording


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # PySpark converts timestamps to Python datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "rillway tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset and DST in January expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the recordings sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_recording(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_recording(tmp_path_factory.mktemp("odd_recording"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force small inputs through the large-data code paths by disabling broadcast joins and shrinking chunks."""
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def fetched_bytes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the pickled size of each row the test fetches from the executors with ``toLocalIterator``."""
    sizes = []

    def track_row_sizes(fetch):
        def wrapper(*args, **kwargs):
            for row in fetch(*args, **kwargs):
                sizes.append(len(pickle.dumps(tuple(row))))
                yield row

        return wrapper

    for cls in RDD, type(spark.range(0)):
        monkeypatch.setattr(
            cls, "toLocalIterator", track_row_sizes(cls.toLocalIterator)
        )
    return sizes


class TempPaths:
    """Resolves any attribute name to a path in the test's temporary directory."""

    def __init__(self, folder: Path):
        self._folder = folder

    def __getattr__(self, name: str) -> str:
        return str(self._folder / name)


@pytest.fixture
def places(tmp_path: Path) -> TempPaths:
    return TempPaths(tmp_path)
