"""End-to-end retention job tests, from config to audit log, with real deletes in a scratch lake."""

from collections import Counter

import pytest
from shelflife.jobs.retention import run_retention
from shelflife.session import create_local_df
from shelflife.sinks.scratch import ScratchLake
from shelflife.sources.catalog import (
    CREATED_AT_PROPERTY,
    describe_table,
    partition_locations,
    list_partition_specs,
)
from tests.lakes import LISTED_AT
from tests.stores import local_path, create_files, list_files, write_config

WEEKS = [202550, 202551, 202552, 202601, 202602]


@pytest.fixture
def apply(spark, lake, tmp_path, calendar):
    def run_job(*entries, store=lake, date_table=calendar, **options):
        config = write_config(tmp_path, *entries, date_table=date_table)
        return run_retention(
            spark,
            config,
            LISTED_AT,
            store=store,
            state_dir=str(tmp_path / "state"),
            **options,
        )

    return run_job


def count_outcomes(run) -> Counter:
    return Counter(
        row.outcome
        for row in run.audit.records().filter("unit_kind != 'POLICY'").collect()
    )


def collect_partition_specs(spark, table: str) -> set[str]:
    return {spec for (spec,) in list_partition_specs(spark, table).collect()}


def create_weekly_table(spark, lake, external: bool = True) -> str:
    df = create_local_df(spark, [(1, week) for week in WEEKS], "n int, w int")
    return lake.add_table(f"{lake.add_database(spark)}.weekly", df, ["w"], external)


def test_folder_routes_delete_only_expired_data(lake, apply):
    expired_files = [
        "weeks/w=202552/store=17/part",
        "weeks/w=202552/_SUCCESS",
        "days/d=20260315/part",
        "days/region=é %41/d=2026-03-15/part",
        "scores_1/category_scores/scores_202601/a/part",
    ]
    retained_files = [
        *(
            f"weeks/w={week}/store=17/part"
            for week in (202601, 202602, "__HIVE_DEFAULT_PARTITION__")
        ),
        "weeks_v2/w=202550/part",
        "days/d=2026-03-16/hour=13/part",
        "days/d=202550/part",
        "scores_1/category_scores/scores_202602/part",
        "scores_1/category_scores/scores_202550",
    ]
    create_files(lake, *expired_files, *retained_files, age_days=900)
    create_files(lake, "files/on_the_cutoff", age_days=7)
    create_files(lake, "files/deep/old", "files/.hidden", age_days=7.01)
    run = apply(
        (lake.uri("weeks/"), "week", 2, "w"),
        (local_path(lake, "days"), "day", 2, "d"),
        (lake.uri("scores_1/category_scores"), "week", 1, ""),
        (lake.uri("files"), "week", 1, ""),
    )
    assert list_files(lake, "") == {*retained_files, "files/on_the_cutoff"}
    assert count_outcomes(run) == {"DELETED": 6}
    assert run.audit.records().selectExpr("sum(bytes_freed)").first()[0] == 4 * 7


def test_table_routes_drop_catalog_entries_and_delete_files(spark, lake, apply):
    db = lake.add_database(spark)
    edge_case_values = ["us", None, "a/b='c' 100% ${x} \\", "é"]
    rows = [
        (1, week, value) for week in (9, *WEEKS, None) for value in edge_case_values
    ]
    weekly_table = lake.add_table(
        f"{db}.weekly",
        create_local_df(spark, rows, "n int, w int, r string"),
        ["w", "r"],
    )
    daily_df = create_local_df(
        spark,
        [(1, day) for day in ("20260301", "2026-03-02", "2026-03-17", "soon")],
        "n int, d string",
    )
    daily_table = lake.add_table(f"{db}.daily", daily_df, ["d"], external=True)
    expired_props = f"TBLPROPERTIES ('{CREATED_AT_PROPERTY}' = '2026-01-01')"
    for name, external in {
        "tmp_managed": False,
        "tmp_external": True,
        "kept": True,
    }.items():
        spark.sql(
            f"ALTER TABLE {lake.add_table(f'{db}.{name}', daily_df, external=external)} SET {expired_props}"
        )
    lake.add_table(f"{db}.tmp_young", daily_df)
    spark.sql(f"CREATE VIEW {db}.tmp_view {expired_props} AS SELECT 1 AS n")

    run = apply(
        (weekly_table.upper(), "week", 2, "w"),
        (daily_table, "day", 7, "d"),
        (f"{db}.TMP_*", "week", 1, ""),
    )

    assert Counter(row.w for row in spark.table(weekly_table).collect()) == {
        202601: 4,
        202602: 4,
        None: 4,
    }
    assert collect_partition_specs(spark, daily_table) == {"d=2026-03-17", "d=soon"}
    assert {
        path.name for path in local_path(lake, f"external/{daily_table}").glob("d=*")
    } == collect_partition_specs(spark, daily_table)
    tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {db}").filter("NOT isTemporary").collect()
    }
    assert tables == {"weekly", "daily", "kept", "tmp_young", "tmp_view"}
    assert not [
        name
        for name in list_files(lake, "")
        if "tmp_managed" in name or "tmp_external" in name
    ]
    assert count_outcomes(run) == {"DELETED": 4 * 4 + 2 + 2}


def test_deletes_external_partition_files_at_registered_location(spark, lake, apply):
    rows = [
        (1, week, value)
        for week in WEEKS[-2:]
        for value in ("a/b='c' 100%41 ${x} \\", "é +", None)
    ]
    name = f"{lake.add_database(spark)}.weekly"
    table = lake.add_table(
        name,
        create_local_df(spark, rows, "n int, w int, r string"),
        ["w", "r"],
        external=True,
    )
    create_files(
        lake, "moved here/part", f"external/{table}/w=202550/r=x/not_the_partition"
    )
    spark.sql(
        f"ALTER TABLE {table} ADD PARTITION (w = 202550, r = 'x') LOCATION '{lake.uri('moved here')}'"
    )
    retained_files = {
        name
        for name in list_files(lake, "")
        if "w=202601" not in name and "moved" not in name
    }
    assert count_outcomes(apply((table, "week", 1, "w"))) == {"DELETED": 4}
    assert list_files(lake, "") == retained_files


def test_drops_partitions_in_batches(spark, lake, apply, monkeypatch):
    for module in ("enforcement", "drops"):
        monkeypatch.setattr(f"shelflife.jobs.{module}.CATALOG_BATCH", 2)
    managed = create_weekly_table(spark, lake, external=False)
    external = create_weekly_table(spark, lake)
    assert count_outcomes(
        apply((managed, "week", 1, "w"), (external, "week", 1, "w"))
    ) == {"DELETED": 8}
    assert (
        collect_partition_specs(spark, managed)
        == collect_partition_specs(spark, external)
        == {"w=202602"}
    )


def test_catalog_request_count_does_not_scale_with_partition_count(
    spark, lake, apply, monkeypatch
):
    managed = create_weekly_table(spark, lake, external=False)
    spark.sql(
        f"ALTER TABLE {managed} ADD {' '.join(f'PARTITION (w = {week})' for week in range(250))}"
    )
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query: statements.append(query.split()[0]) or original_sql(query),
    )
    monkeypatch.setattr(
        "shelflife.sources.catalog.partition_locations",
        lambda *_: pytest.fail("a needless lookup"),
    )
    assert count_outcomes(apply((managed, "week", 1, "w"))) == {"DELETED": 254}
    assert statements.count("ALTER") == 2 and len(statements) < 12


def test_dropping_partition_with_shared_location_preserves_retained_files(
    spark, lake, apply
):
    table = create_weekly_table(spark, lake)
    table_location = describe_table(spark, table).location
    for week, location in {
        1: table_location,
        2: f"{table_location}/w=202602",
        3: lake.uri("external"),
    }.items():
        spark.sql(
            f"ALTER TABLE {table} ADD PARTITION (w = {week}) LOCATION '{location}'"
        )
    run = apply((table, "week", 2, "w"), guarded=True)
    assert (
        count_outcomes(run) == {"DELETED": 3, "FILES_KEPT": 3}
        and run.remaining.isEmpty()
    )
    assert sorted(row.w for row in spark.table(table).collect()) == [202601, 202602]
    assert (
        run.audit.records()
        .filter(f"unit = '{table}/w=2'")
        .first()
        .error_text.endswith(f"{table}/w=202602")
    )


def test_scratch_run_refuses_to_drop_managed_partition_containing_retained_partition(
    spark, lake, apply
):
    table = create_weekly_table(spark, lake, external=False)
    spark.sql(
        f"ALTER TABLE {table} ADD PARTITION (w = 1) LOCATION '{describe_table(spark, table).location}'"
    )
    assert count_outcomes(apply((table, "week", 2, "w"))) == {"DELETED": 3, "FAILED": 1}
    assert spark.table(table).filter("w > 1").count() == 2


def test_dropping_table_preserves_files_shared_with_another_database(
    spark, lake, apply
):
    retained_table = create_weekly_table(spark, lake, external=False)
    sandbox_db = lake.add_database(spark)
    table_location = describe_table(spark, retained_table).location
    expired_props = f"TBLPROPERTIES ('{CREATED_AT_PROPERTY}' = '2020-01-01')"
    create_files(lake, "shared/part")
    for index, location in enumerate(
        [
            table_location,
            f"{table_location}/w=202601",
            lake.uri("shared"),
            lake.uri("shared"),
        ]
    ):
        spark.sql(
            f"CREATE TABLE {sandbox_db}.tmp_{index} (n int) USING parquet LOCATION '{location}' {expired_props}"
        )
    assert count_outcomes(apply((f"{sandbox_db}.*", "day", 1, ""))) == {
        "FILES_KEPT": 2,
        "DELETED": 2,
    }
    assert spark.table(retained_table).count() == len(WEEKS) and not list_files(
        lake, "shared"
    )


def test_failed_lookup_is_audited_and_retried_on_next_run(
    spark, lake, apply, monkeypatch
):
    def raise_timeout(*_):
        raise TimeoutError("the catalog did not answer")

    entry = (create_weekly_table(spark, lake), "week", 4, "w")
    with monkeypatch.context() as patch:
        patch.setattr("shelflife.sources.catalog.partition_locations", raise_timeout)
        run = apply(entry)
    assert (
        count_outcomes(run) == {"FAILED": 1}
        and run.remaining.count() == 1
        and len(collect_partition_specs(spark, entry[0])) == 5
    )
    assert (
        count_outcomes(apply(entry)) == {"FAILED": 1, "DELETED": 1}
        and len(collect_partition_specs(spark, entry[0])) == 4
    )


def test_unreadable_calendar_blocks_only_week_routes(lake, apply):
    create_files(
        lake, "weeks/w=202550/part", "weeks/w=202602/part", "files/old", age_days=30
    )
    run = apply(
        (lake.uri("weeks"), "week", 1, "w"),
        (lake.uri("files"), "day", 1, ""),
        date_table="no such table",
    )
    assert [row.status for row in run.entries.orderBy("policy_id").collect()] == [
        "OFF_CALENDAR",
        "OK",
    ]
    assert list_files(lake, "") == {"weeks/w=202550/part", "weeks/w=202602/part"}


def test_guarded_run_skips_fully_expired_and_future_week_datasets(lake, apply):
    create_files(
        lake,
        "stalled/d=20260101/part",
        "stalled/d=20260102/part",
        "stray/w=202611/part",
        "stray/w=202616/part",
    )
    create_files(lake, "healthy/w=202610/part", "healthy/w=202611/part")
    files_before = list_files(lake, "")
    weekly_entries = [(lake.uri(name), "week", 1, "w") for name in ("stray", "healthy")]
    run = apply((lake.uri("stalled"), "day", 7, "d"), *weekly_entries, guarded=True)
    assert [row.status for row in run.entries.orderBy("policy_id").collect()] == [
        "ALL_EXPIRED",
        "FUTURE_WEEK",
        "OK",
    ]
    assert run.faulty_entries.count() == 2
    assert files_before - list_files(lake, "") == {"healthy/w=202610/part"}


def test_table_recreated_after_planning_is_not_dropped(spark, lake, apply):
    table = lake.add_table(f"{lake.add_database(spark)}.tmp", spark.range(1))
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{CREATED_AT_PROPERTY}' = '2020-01-01')"
    )
    entry = (table, "day", 7, "")
    apply(entry, store=ScratchLake(spark))
    lake.drop_table(spark, table)
    lake.add_table(table, spark.range(2))
    assert count_outcomes(apply(entry)) == {"FAILED": 1, "REWRITTEN": 1}
    assert spark.table(table).count() == 2


def test_rejects_deletes_outside_scratch_lake(spark, lake, apply):
    other_lake = ScratchLake(spark)
    create_files(other_lake, "files/old", age_days=30)
    table = other_lake.add_table(
        f"{other_lake.add_database(spark)}.tmp", spark.range(1)
    )
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{CREATED_AT_PROPERTY}' = '2020-01-01')"
    )
    local_path(lake, "link").symlink_to(local_path(other_lake, "files"))
    run = apply(
        (other_lake.uri("files"), "day", 1, ""),
        (lake.uri("link"), "day", 1, ""),
        (table, "day", 1, ""),
    )
    assert count_outcomes(run) == {"FAILED": 3}
    assert (
        list_files(other_lake, "files") == {"old"}
        and describe_table(spark, table).table_type == "MANAGED"
    )
