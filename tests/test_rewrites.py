"""Tests for jobs that rewrite data: archive, restore, and row-level retention on unpartitioned tables."""

from collections import Counter
from pkgutil import resolve_name

import pytest

from shelflife.jobs.archive import (
    archive_expired_weeks,
    copy_weeks,
    restore_retained_weeks,
)
from shelflife.jobs.live import PolicyEntry
from shelflife.jobs.rows import expire_rows
from shelflife.session import create_local_df
from shelflife.sinks.audit import Audit
from shelflife.sinks.scratch import ScratchLake
from shelflife.sources.catalog import describe_table
from shelflife.sources.snapshot import SCHEMAS
from tests.lakes import LISTED_AT, days_ago, make_iso_calendar
from tests.stores import create_files, list_files

SCHEMA = "note string, w int"
ROWS = [
    (note, week)
    for week in (None, -1, 202551, 202552, 202601, 202602)
    for note in ("twice", "twice", "", None)
]


@pytest.fixture
def dates(spark):
    return create_local_df(
        spark,
        [tuple(day.values()) for day in make_iso_calendar()],
        SCHEMAS["fiscal_dates"],
    )


@pytest.fixture
def audit(spark, tmp_path) -> Audit:
    return Audit(spark, str(tmp_path), LISTED_AT, "test")


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def rows_for_weeks(*weeks) -> list[tuple]:
    return [row for row in ROWS if row[1] in weeks]


def test_archive_skips_malformed_week_and_preserves_zero_padded_partition_values(
    spark, lake, dates, audit
):
    schema = "note string, w string, store string"
    weeks = ("202551", "0202552", "202552.1", "202602")
    rows = [
        ("a", week, store) for week in weeks for store in ("007", "7", "é [*]", None)
    ]
    live = lake.add_folder("live", create_local_df(spark, rows, schema), ["w", "store"])
    archive = lake.uri("archive")
    archive_expired_weeks(
        PolicyEntry(live, "week", "2", "w", "cal"),
        archive,
        LISTED_AT,
        lake,
        audit,
        dates,
    )
    assert collect_multiset(spark.read.schema(schema).parquet(archive)) == Counter(
        rows[:8]
    )
    assert collect_multiset(spark.read.schema(schema).parquet(live)) == Counter(
        rows[8:]
    )
    assert not list_files(lake, "live/w=202551") and not list_files(
        lake, "live/w=0202552"
    )


@pytest.mark.parametrize(
    "step",
    ["_expired_files", "copy_weeks"],
    ids=["after the listing", "after the check"],
)
def test_late_arriving_file_is_archived_exactly_once_on_next_run(
    spark, lake, dates, audit, monkeypatch, step
):
    live = lake.add_folder("live", create_local_df(spark, ROWS, SCHEMA), ["w"])
    archive = lake.uri("archive")
    entry = PolicyEntry(live, "week", "2", "w", "cal")
    late_rows = [("twice", 202551)]
    original_step = resolve_name(f"shelflife.jobs.archive:{step}")

    def run_step_and_append_late_rows(*args):
        result = original_step(*args)
        create_local_df(spark, late_rows, SCHEMA).write.mode("append").partitionBy(
            "w"
        ).parquet(live)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(f"shelflife.jobs.archive.{step}", run_step_and_append_late_rows)
        archive_expired_weeks(entry, archive, LISTED_AT, lake, audit, dates)
    assert collect_multiset(
        spark.read.schema(SCHEMA).parquet(live).filter("w = 202551")
    ) == Counter(late_rows)
    archive_expired_weeks(entry, archive, LISTED_AT, lake, audit, dates)
    assert collect_multiset(spark.read.schema(SCHEMA).parquet(archive)) == Counter(
        rows_for_weeks(202551, 202552) + late_rows
    )


def test_no_week_is_deleted_without_a_verified_copy(
    spark, lake, dates, audit, monkeypatch
):
    live = lake.add_folder("live", create_local_df(spark, ROWS, SCHEMA), ["w"])
    create_files(lake, "live/w=202552/_temporary/part")
    monkeypatch.setattr(
        "shelflife.jobs.archive.copy_weeks",
        lambda source_df, *args: copy_weeks(source_df.filter("w != '202551'"), *args),
    )
    files_before = list_files(lake, "live/w=202551")
    archive_expired_weeks(
        PolicyEntry(live, "week", "2", "w", "cal"),
        lake.uri("archive"),
        LISTED_AT,
        lake,
        audit,
        dates,
    )
    assert list_files(lake, "live/w=202551") == files_before and list_files(
        lake, "live/w=202552"
    ) == {"_temporary/part"}
    assert Counter(row.outcome for row in audit.records().collect()) == {
        "ARCHIVED": 1,
        "FAILED": 2,
    }


@pytest.mark.parametrize(
    "archive", ["data/live", "data/live/", "data/live/archive", "data"]
)
def test_rejects_archive_path_overlapping_source(lake, dates, audit, archive):
    entry = PolicyEntry(lake.uri("data/live"), "week", "2", "w", "cal")
    with pytest.raises(ValueError, match="apart"):
        archive_expired_weeks(entry, lake.uri(archive), LISTED_AT, lake, audit, dates)


def test_copy_verification_fails_on_missing_or_altered_rows(spark, lake):
    target_path = lake.add_folder("copy", create_local_df(spark, [], SCHEMA), ["w"])

    def append_corrupted_rows(df) -> None:
        corrupted_df = df.selectExpr(
            "if(w = 202551, upper(note), note) AS note", "w"
        ).filter("w != 202552 OR note = ''")
        corrupted_df.write.mode("append").partitionBy("w").parquet(target_path)

    source_df = create_local_df(spark, rows_for_weeks(202551, 202552, 202601), SCHEMA)
    copies = copy_weeks(
        source_df,
        lambda: spark.read.schema(SCHEMA).parquet(target_path),
        append_corrupted_rows,
        "w",
    )
    assert {week: copy.verified for week, copy in copies.items()} == {
        202551: False,
        202552: False,
        202601: True,
    }


def test_restores_only_weeks_within_current_retention_window(spark, lake, dates, audit):
    archive = lake.add_folder(
        "archive", create_local_df(spark, rows_for_weeks(202551, 202552), SCHEMA), ["w"]
    )
    live_df = create_local_df(spark, rows_for_weeks(None, -1, 202601, 202602), SCHEMA)
    table = lake.add_table(f"{lake.add_database(spark)}.live", live_df, ["w"])
    archived_files = list_files(lake, "archive")
    for _ in range(2):
        restore_retained_weeks(
            PolicyEntry(table, "week", "3", "w", "cal"),
            archive,
            LISTED_AT,
            audit,
            dates,
        )
    assert collect_multiset(spark.table(table)) == Counter(
        rows_for_weeks(None, -1, 202552, 202601, 202602)
    )
    assert list_files(lake, "archive") == archived_files
    assert [(row.outcome, row.n_rows) for row in audit.records().collect()] == [
        ("RESTORED", 4)
    ]


def test_expire_rows_rejects_table_outside_store(spark, lake, audit):
    df = create_local_df(spark, [("old", days_ago(99))], "note string, at timestamp")
    table = lake.add_table(f"{lake.add_database(spark)}.notes", df)
    with pytest.raises(PermissionError):
        expire_rows(table, "at", days_ago(90), ScratchLake(spark), audit)
    assert spark.table(table).count() == 1


def test_expire_rows_cleans_up_staged_files_when_validation_fails(
    spark, lake, audit, monkeypatch
):
    df = create_local_df(
        spark,
        [("old", days_ago(99)), ("new", days_ago(1))],
        "note string, at timestamp",
    )
    table = lake.add_table(f"{lake.add_database(spark)}.notes", df)
    files_before = list_files(lake, "")
    monkeypatch.setattr("shelflife.jobs.rows._counts", lambda *_: (3, 1))
    with pytest.raises(RuntimeError, match="left as it is"):
        expire_rows(table, "at", days_ago(90), lake, audit)
    assert list_files(lake, "") == files_before


def test_expire_rows_rejects_partitioned_table(spark, lake, audit):
    table = lake.add_table(
        f"{lake.add_database(spark)}.weekly",
        create_local_df(spark, ROWS, SCHEMA),
        ["w"],
    )
    with pytest.raises(ValueError, match="unpartitioned"):
        expire_rows(table, "note", LISTED_AT, lake, audit)
