"""Shared fixtures: a local Spark session, test snapshots and a scratch lake."""

import os
from pathlib import Path

import pytest

from shelflife.functions.clock import RUN_TIME_ENV_VAR
from shelflife.session import build_session, create_local_df
from shelflife.sinks.scratch import ScratchLake
from tests.lakes import LISTED_AT, EdgeCaseLake, make_iso_calendar
from tests.scale import as_if_huge

# Tests run many small query plans once each, so JVM startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session", autouse=True)
def run_time_of_the_snapshots():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_TIME_ENV_VAR, LISTED_AT.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session with two attempts per task and a time zone far from UTC, to catch results that depend on it."""
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample snapshots",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory) -> str:
    return EdgeCaseLake(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def calendar(spark) -> str:
    """Create a date dimension table in the catalog and return its name."""
    lake = ScratchLake(spark)
    date_rows = [
        (day["date_short_name"], str(day["fis_week_id"])) for day in make_iso_calendar()
    ]
    dates_df = create_local_df(
        spark, date_rows, "date_short_name string, fis_week_id string"
    )
    return lake.add_table(f"{lake.add_database(spark)}.dates", dates_df)


@pytest.fixture
def lake(spark) -> ScratchLake:
    return ScratchLake(spark)


@pytest.fixture
def no_broadcasts(spark):
    with as_if_huge(spark):
        yield
