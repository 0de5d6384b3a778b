"""Tests for each CLI command against a scratch lake."""

import pyarrow.parquet as pq
import pytest

from shelflife import cli
from shelflife.queries import QUERIES
from shelflife.session import create_local_df
from tests.lakes import days_ago
from tests.stores import write_config


@pytest.fixture
def shelflife(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that uses a fixed run time and an optional store, and returns the exit code."""

    def run_cli(*args: str, store=None) -> int:
        options = [
            "--run-time",
            "2026-03-18T09:30",
            "--state-dir",
            str(tmp_path / "state"),
        ]
        if store:
            monkeypatch.setattr("tests.stores.chosen", lambda: store, raising=False)
            options += ["--store", "tests.stores:chosen"]
        return cli.main([*args, *options])

    return run_cli


def test_dry_run_prints_and_writes_status_of_every_entry(shelflife, tmp_path, capsys):
    config_path = write_config(
        tmp_path,
        *[("/data/x", "month", 1, "")] * 44,
        ("no_such_database.t*", "day", 1, ""),
    )
    assert (
        shelflife("run", config_path, "--output", str(tmp_path / "out"))
        == cli.EXIT_NEEDS_ATTENTION
    )
    assert "SCHEMA_NOT_FOUND" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "out" / "entries").num_rows == 45


def test_archives_weekly_partitions_from_directory_and_restores_to_table(
    shelflife, spark, lake, calendar, capsys
):
    df = create_local_df(
        spark, [(1, week) for week in (202552, 202601, 202602)], "n int, w int"
    )
    source_dir = lake.add_folder("live", df, ["w"])
    table = lake.add_table(
        f"{lake.add_database(spark)}.live", df.filter("w = 202602"), ["w"]
    )
    common_args = [lake.uri("archive"), "--column", "w", "--calendar", calendar]
    assert (
        shelflife("archive", source_dir, *common_args, "--weeks", "1", store=lake) == 0
    )
    assert shelflife("restore", table, *common_args, "--weeks", "2") == 0
    assert capsys.readouterr().out.splitlines() == [
        "2 ARCHIVED, 2 DELETED",
        "1 RESTORED",
    ]
    assert sorted(row.w for row in spark.table(table).collect()) == [202601, 202602]


def test_removes_expired_rows_from_table(shelflife, spark, lake):
    df = create_local_df(
        spark,
        [("old", days_ago(31)), ("new", days_ago(30))],
        "note string, at timestamp",
    )
    table = lake.add_table(f"{lake.add_database(spark)}.notes", df)
    with pytest.raises(SystemExit):
        shelflife("expire-rows", table, "--column", "at", "--days", "0", store=lake)
    assert (
        shelflife("expire-rows", table, "--column", "at", "--days", "30", store=lake)
        == 0
    )
    assert [row.note for row in spark.table(table).collect()] == ["new"]


@pytest.mark.usefixtures("spark")
def test_query_uses_given_run_time(awkward_snapshot, tmp_path):
    options = ["--run-time", "2026-01-01", "--output", str(tmp_path)]
    assert cli.main(["query", "calendar_latest", awkward_snapshot, *options]) == 0
    weeks = {
        row["date_table"]: row["current_week"]
        for row in pq.read_table(tmp_path / "calendar_latest").to_pylist()
    }
    assert weeks["cal"] == 202601 and weeks["short"] is None


def test_lists_and_describes_queries(capsys):
    cli.main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    cli.main(["list", "retention_plan"])
    assert "This is the dry run" in capsys.readouterr().out


def test_stamp_prints_utc_date(capsys):
    cli.main(["stamp", "--run-time", "2026-03-18T23:30-05:00"])
    assert capsys.readouterr().out == "260319\n"
