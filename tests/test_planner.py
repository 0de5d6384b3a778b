"""Tests for each retention rule on small handwritten datasets, and for invariants that hold for any lake."""

import json
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from shelflife.plans import dry_run, manifest, revisions
from shelflife.plans.planner import Planner
from shelflife.reports import durations
from tests.lakes import (
    days_ago,
    make_iso_calendar,
    make_object,
    make_policy,
    write_snapshot,
)

WEEKS = [202550, 202551, 202552, 202601, 202602]
POLICIES = [
    make_policy(1, "gs://b/weeks", "week", 3, "w"),
    make_policy(2, "gs://b/days", "day", 2, "d"),
    make_policy(3, "gs://b/scores_1/category_scores", "week", 1),
    make_policy(4, "gs://b/files", "week", 1),
    make_policy(5, "DB.Orders", "week", 2, "w"),
    make_policy(6, "db.tmp_*", "week", 1),
    make_policy(7, "gs://b/weeks", "week", 0, "w"),
    make_policy(8, "gs://b/weeks", "week", 1, None),
    make_policy(9, "gs://b/weeks", "week", 99, "w"),
    make_policy(10, "gs://b/stray", "week", 1, "w"),
    make_policy(11, "gs://b/nothing", "week", 1, "w"),
    make_policy(12, "gs://b/weeks", "month", 1, "w"),
    make_policy(13, "gs://b/", "day", 1),
]
OBJECTS = [
    *(
        make_object(f"gs://b/weeks/w={week}/store=17/part", age_days=500)
        for week in WEEKS
    ),
    make_object("gs://b/weeks/w=__HIVE_DEFAULT_PARTITION__/part"),
    make_object("gs://b/weeks_v2/w=202501/part"),
    *(
        make_object(f"gs://b/days/d={day}/hour=13/part")
        for day in ("20260315", "2026-03-15", "2026-03-16", "202540")
    ),
    *(
        make_object(f"gs://b/scores_1/category_scores/scores_{week}/part")
        for week in WEEKS[-2:]
    ),
    make_object("gs://b/files/on_the_cutoff", age_days=7),
    make_object("gs://b/files/deep/older", age_days=7.001),
    make_object("gs://b/files/timeless", age_days=None),
    *(make_object(f"gs://b/stray/w={week}/part") for week in (202601, 209901)),
]
OLD_CREATED_TIME = "Mon Jan 05 14:03:09 UTC 2026"
TABLES = [
    {"table_name": "orders", "table_type": "MANAGED", "created_time": OLD_CREATED_TIME},
    {
        "table_name": "tmp_old",
        "table_type": "EXTERNAL",
        "created_time": OLD_CREATED_TIME,
        "location": "gs://b/",
    },
    {
        "table_name": "tmp_new",
        "table_type": "MANAGED",
        "created_time": "Wed Mar 11 00:00:00 UTC 2026",
    },
    {"table_name": "tmp_view", "table_type": "VIEW", "created_time": OLD_CREATED_TIME},
    {
        "table_name": "tmpxold",
        "table_type": "MANAGED",
        "created_time": OLD_CREATED_TIME,
    },
]
SPECS = [
    "w=9/r=us",
    "r=eu/w=202552",
    "w=202601/r=us",
    "w=202602/r=us",
    "w=__HIVE_DEFAULT_PARTITION__/r=us",
]


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("rules"),
        retention_policies=POLICIES,
        fiscal_dates=make_iso_calendar(),
        lake_objects=OBJECTS,
        catalog_tables=[
            {"table_id": n, "db_name": "db", "is_temporary": False} | row
            for n, row in enumerate(TABLES)
        ],
        catalog_partitions=[{"table_id": 0, "partition_spec": spec} for spec in SPECS],
    )


@pytest.fixture(scope="module")
def plan(spark, snapshot) -> list:
    return dry_run.retention_plan(spark, snapshot).collect()


@pytest.mark.parametrize(
    ("policy_id", "units"),
    [
        pytest.param(
            1,
            {"gs://b/weeks/w=202550", "gs://b/weeks/w=202551"},
            id="weeks count across the year end",
        ),
        pytest.param(
            2,
            {"gs://b/days/d=20260315", "gs://b/days/d=2026-03-15"},
            id="dates in both spellings",
        ),
        pytest.param(
            3,
            {"gs://b/scores_1/category_scores/scores_202601"},
            id="one week keeps only the latest",
        ),
        pytest.param(
            4, {"gs://b/files/deep/older"}, id="files strictly before the cutoff"
        ),
        pytest.param(
            5,
            {"db.orders/w=9/r=us", "db.orders/r=eu/w=202552"},
            id="partitions compare as numbers",
        ),
        pytest.param(6, {"db.tmp_old"}, id="old tables but no views"),
    ],
)
def test_each_route_expires_expected_units(plan, policy_id, units):
    assert {row.unit for row in plan if row.policy_id == policy_id} == units


def test_policy_without_cutoff_reports_reason_and_expires_nothing(
    spark, snapshot, plan
):
    statuses = {
        row.policy_id: row.status
        for row in dry_run.policy_cutoffs(spark, snapshot).collect()
    }
    assert {
        policy_id: status for policy_id, status in statuses.items() if status != "OK"
    } == {
        7: "INVALID_DURATION",
        8: "BAD_POLICY",
        9: "SHORT_HISTORY",
        10: "OFF_CALENDAR",
        11: "NO_DATA",
        12: "UNKNOWN_CADENCE",
        13: "BAD_PATH",
    }
    assert all(statuses[row.policy_id] == "OK" for row in plan)


def test_bucket_root_is_never_a_delete_location(plan):
    assert [row.location for row in plan if row.unit == "db.tmp_old"] == [None]


def test_only_wall_clock_routes_expire_more_over_time(spark, snapshot, plan):
    future_counts = Counter(
        row.route
        for row in dry_run.retention_plan(spark, snapshot, days_ago(-400)).collect()
    )
    newly_expired = future_counts - Counter(row.route for row in plan)
    assert set(newly_expired) == {"PATH_DAY", "AGED_FILES", "AGED_TABLES"}


def test_longer_retention_never_deletes_more_objects(spark, awkward_snapshot):
    rows = (
        durations.duration_sweep(spark, awkward_snapshot)
        .orderBy("policy_id", "trial_duration")
        .collect()
    )
    assert all(
        a.n_objects >= b.n_objects
        for a, b in zip(rows, rows[1:])
        if a.policy_id == b.policy_id
    )


def test_policies_sharing_a_folder_are_counted_without_join_fanout(spark, tmp_path):
    policies = [make_policy(i, "gs://b/files", "day", 1 + i % 3) for i in range(30_000)]
    objects = [
        make_object(f"gs://b/files/{i}", age_days=0.5 + i % 4) for i in range(40_000)
    ]
    snapshot = write_snapshot(
        tmp_path, retention_policies=policies, lake_objects=objects
    )
    manifest_df = manifest.delete_manifest(spark, snapshot)
    counts = manifest_df.groupBy("policy_id", "n_policies").count().collect()
    assert sorted(map(tuple, counts)) == [
        (0, 10_000, 10_000),
        (0, 20_000, 10_000),
        (0, 30_000, 10_000),
    ]


def test_tables_sharing_a_location_produce_one_joined_row_per_object(spark, tmp_path):
    defaults = {
        "db_name": "db",
        "table_type": "EXTERNAL",
        "is_temporary": False,
        "created_time": OLD_CREATED_TIME,
    }
    snapshot = write_snapshot(
        tmp_path,
        retention_policies=[make_policy(i, f"db.t{i}", "day", 1) for i in range(2000)],
        catalog_tables=[
            defaults | {"table_id": i, "table_name": f"t{i}", "location": "gs://b/x"}
            for i in range(2000)
        ],
        lake_objects=[make_object(f"gs://b/x/{i}") for i in range(500)],
    )
    planner = Planner.of_snapshot(spark, snapshot)
    assert (
        planner.removals(manifest.count_policies_per_location(planner), ["uri"]).count()
        == 500
    )
    assert (
        manifest.manifest(planner).filter("policy_id = 0 AND n_policies = 2000").count()
        == 500
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("result", [Planner.plan, manifest.manifest])
def test_listing_is_scanned_only_twice_without_broadcasts(spark, snapshot, result):
    planner = Planner.of_snapshot(spark, snapshot)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    planner.lake.objects = planner.lake.objects.mapInArrow(
        count_rows, planner.lake.objects.schema
    )
    assert result(planner).collect() and rows_read.value == 2 * len(OBJECTS)


def test_policy_upsert_preserves_ids_and_is_idempotent(spark, tmp_path):
    entry = {
        "path": "db.t",
        "archival_cadence": "day",
        "duration": "5",
        "partition": "",
    }
    body = json.dumps(
        {"date_table": "cal", "archival_list": dict.fromkeys(["7", *"abcdefgh"], entry)}
    )
    config_revisions = [
        {
            "revision_id": 1,
            "config_name": "config",
            "submitted_at": days_ago(1),
            "body": body,
        }
    ]
    other_config_policy = make_policy(9, "db.v", "day", 9) | {"config_name": "x"}
    existing_policies = [
        make_policy(7, "db.t", "day", 9),
        make_policy(8, "db.u", "day", 9),
        other_config_policy,
    ]

    def run_upsert(name: str, policies: list[dict]) -> tuple[Counter, list[dict]]:
        (folder := tmp_path / name).mkdir()
        write_snapshot(
            folder, retention_policies=policies, config_revisions=config_revisions
        )
        changes = revisions.policy_upsert(
            spark, str(folder), output_dir=str(folder / "out")
        ).collect()
        merged = (
            pq.read_table(folder / "out" / "retention_policies")
            .sort_by("policy_id")
            .to_pylist()
        )
        return Counter(row.action for row in changes), merged

    actions, upserted_policies = run_upsert("first", existing_policies)
    assert actions == {"UPDATE": 1, "DELETE": 1, "KEEP": 1, "INSERT": 8}
    assert [(row["policy_id"], row["entry_key"]) for row in upserted_policies[:2]] == [
        (7, "7"),
        (9, "9"),
    ]
    assert len({row["policy_id"] for row in upserted_policies} - {7, 8, 9}) == 8
    assert run_upsert("second", upserted_policies) == ({"KEEP": 10}, upserted_policies)
