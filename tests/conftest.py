import os
from pathlib import Path

import pytest

from lanemart.operators.geography import build_postal_lookup
from lanemart.session import build_session
from lanemart.sources.source import Source
from lanemart.sources.warehouse import Warehouse
from tests.support.odd_feeds import generate_edge_case_tables
from tests.support.rows import POSTAL_ROWS, sheet, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Tuned for many short jobs on tiny inputs.
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            # Without its native library, Hadoop spawns a process for each file it writes.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample feeds at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small feeds in which nearly every value is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty feeds and postal sheets."""
    return write_tables(tmp_path_factory.mktemp("empty"), postal_codes=[])


@pytest.fixture(scope="session")
def data_dirs(samples, odd_dir, empty_dir) -> list[str]:
    """Input directories that every query is tested against."""
    return [str(samples / "sf0.01"), odd_dir, empty_dir]


@pytest.fixture(scope="session")
def postal(spark):
    return build_postal_lookup(sheet(spark, POSTAL_ROWS))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Factory that builds a ``Source`` from rows keyed by table name."""
    return lambda **tables: Source(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )
