"""Check report queries against hand-computed results for a small synthetic data lake."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shelflife.queries import QUERIES
from tests.lakes import (
    days_ago,
    make_iso_calendar,
    make_object,
    make_policy,
    write_snapshot,
)

POLICIES = [
    make_policy(1, "gs://b/files", "day", 10),
    make_policy(2, "gs://b/files/legal", "day", 100),
    make_policy(3, "gs://b/days", "day", 5, "d"),
    make_policy(4, "db.orders", "week", 2, "w"),
    make_policy(5, "db.tmp_*", "day", 30),
    make_policy(6, "gs://b/wh/orders", "week", 1, "w") | {"config_name": "other"},
    make_policy(7, "gs://b/days", "day", 5, "day"),
    make_policy(8, "gs://typo/files", "day", 5),
    make_policy(9, "nodb.orders", "week", 5, "w") | {"date_table": "none"},
    make_policy(10, "db.gone", "day", 5, "d"),
    make_policy(11, "gs://b/nothing", "day", 5),
]
# Sizes are powers of two so that each sum identifies the objects it includes.
OBJECTS = [
    make_object("gs://b/files/old", 20, size=1) | {"storage_class": "NEARLINE"},
    make_object("gs://b/files/young", 4, size=2),
    make_object("gs://b/files/legal/contract", 40, size=4),
    make_object("gs://b/files/timeless", None, size=8),
    make_object("gs://b/days/d=20260301/part", 1, size=16),
    make_object("gs://b/days/d=20260317/hour=13/part", 1, size=32),
    make_object("gs://b/days/d=soon/part", 1, size=64),
    make_object("gs://b/wh/orders/w=202607/part", 200, size=128),
    make_object("gs://b/wh/orders/w=202608/part", 200, size=256),
    make_object("gs://b/wh/orders/w=202609/part", 200, size=512),
    make_object("gs://b/wh/orders/w=202610/_SUCCESS", 200, size=0),
    make_object("gs://b/wh/shared/part", 200, size=1024),
    make_object("gs://c/loose/part", 200, size=2048),
]
OLD_CREATED_TIME = "Mon Jan 05 14:03:09 UTC 2026"
TABLE_DEFAULTS = {
    "db_name": "db",
    "table_type": "EXTERNAL",
    "is_temporary": False,
    "created_time": OLD_CREATED_TIME,
}
TABLES = [
    TABLE_DEFAULTS
    | {"table_id": 1, "table_name": "orders", "location": "gs://b/wh/orders"},
    TABLE_DEFAULTS
    | {"table_id": 2, "table_name": "tmp_a", "location": "gs://b/wh/shared"},
    TABLE_DEFAULTS
    | {"table_id": 3, "table_name": "twin", "location": "gs://b/wh/shared/"},
    TABLE_DEFAULTS
    | {
        "table_id": 4,
        "table_name": "near",
        "table_type": "VIEW",
        "reads_from": ["DB.TMP_A", "db.twin"],
    },
    TABLE_DEFAULTS
    | {
        "table_id": 5,
        "table_name": "far",
        "table_type": "VIEW",
        "reads_from": ["db.near", "db.far"],
    },
]
PARTITIONS = [
    {
        "table_id": 1,
        "partition_spec": "w=202608",
        "location": "gs://b/wh/orders/w=202608",
        "num_rows": 70,
    },
    {"table_id": 1, "partition_spec": "w=202609", "location": None},
    {
        "table_id": 1,
        "partition_spec": "w=202610",
        "location": "gs://b/wh/orders/w=202610",
        "num_rows": 9,
    },
]
READS = [
    make_object(uri)
    | {
        "read_id": read_id,
        "read_at": days_ago(age),
        "http_status": status,
        "reader_id": 1,
    }
    for read_id, (uri, age, status) in enumerate(
        [
            ("gs://b/files/young", 1, 200),
            ("gs://b/files/no_longer_listed", 30, 200),
            ("gs://b/files/no_longer_listed", 2, 404),
            ("gs://b/days/d=20260301/part", 0.1, 206),
            ("gs://b/days/d=20260101/no_longer_listed", 46, 200),
        ]
    )
]
LOG = [
    dict(
        zip(
            ["run_id", "unit_kind", "unit", "outcome", "bytes_freed", "error_text"],
            record,
        )
    )
    | {"log_id": log_id, "policy_id": 1, "logged_at": days_ago(age)}
    for log_id, (age, *record) in enumerate(
        [
            (14, 1, "FILE", "gs://b/files/no_longer_listed", "FAILED", None, "timeout"),
            (13.9, 1, "FILE", "gs://b/files/no_longer_listed", "DELETED", 5, None),
            (7, 2, "FOLDER", "gs://b/files/legal", "DELETED", 4, None),
            (
                7,
                2,
                "FILE",
                "gs://b/files/old",
                "FAILED",
                None,
                "denied: gs://b/files/old\ntrace",
            ),
        ]
    )
]
EVENTS = [
    make_object(uri)
    | {"event_id": event_id, "event_type": event_type, "event_time": days_ago(-1)}
    for event_id, (uri, event_type) in enumerate(
        [
            ("gs://b/files/young", "DELETE"),
            ("gs://b/files/legal/contract", "DELETE"),
            ("gs://b/files/old", "CREATE"),
        ]
    )
]
HOLDS = [
    {"hold_id": 1, "path": "gs://b/files/legal/", "placed_at": days_ago(7)},
    {
        "hold_id": 2,
        "path": "gs://b",
        "placed_at": days_ago(20),
        "released_at": days_ago(7),
    },
    {"hold_id": 3, "path": "gs://b/days/d=2026"},
]

# Query name -> (filter condition, selected columns, expected rows).
CASES = {
    "impact_report": (
        "n_units > 0",
        "scope, config_name, policy_id, n_units, n_objects, n_bytes, n_table_rows",
        [
            ("POLICY", "config", 1, 2, 2, 1 + 4, 0),
            ("POLICY", "config", 3, 1, 1, 16, 0),
            ("POLICY", "config", 4, 1, 1, 256, 70),
            ("POLICY", "config", 5, 1, 1, 1024, 0),
            ("POLICY", "other", 6, 3, 3, 128 + 256 + 512, 0),
            ("CONFIG", "config", None, 5, 5, 1 + 4 + 16 + 256 + 1024, 70),
            ("CONFIG", "other", None, 3, 3, 128 + 256 + 512, 0),
            ("TOTAL", None, None, 8, 7, 1 + 4 + 16 + 128 + 256 + 512 + 1024, 70),
        ],
    ),
    "exclusive_impact": (
        "policy_id <= 6",
        "policy_id, n_bytes",
        [(1, 5), (2, 0), (3, 16), (4, 0), (5, 1024), (6, 640)],
    ),
    "recursive_delete_roots": (
        "true",
        "delete_name, kind",
        [
            ("files/old", "FILE"),
            ("files/legal/", "DIRECTORY"),
            ("days/d=20260301/", "DIRECTORY"),
        ]
        + [
            ("wh/shared/", "DIRECTORY"),
            *(
                (f"wh/orders/w={week}/", "DIRECTORY")
                for week in (202607, 202608, 202609)
            ),
        ],
    ),
    "collateral_data_loss": (
        "true",
        "unit, location, policy_id, n_bytes",
        [
            ("db.orders/w=202609", "gs://b/wh/orders/w=202609", 6, 512),
            ("db.twin", "gs://b/wh/shared", 5, 1024),
        ],
    ),
    "early_delete_charges": (
        "true",
        "policy_id, storage_class, billed_gib_days, free_from",
        [(1, "NEARLINE", 10 / 2**30, days_ago(-10))],
    ),
    "shortest_safe_duration": (
        "true",
        "policy_id, safe_duration, n_undated_reads, n_bytes",
        [(1, 3, 1, 2), (3, 30, 0, 0)],
    ),
    "duration_sweep": (
        "policy_id IN (1, 6) AND trial_duration IN (2, 26)",
        "policy_id, trial_duration, n_bytes",
        [(1, 2, 1 + 2 + 4), (1, 26, 4), (6, 2, 128 + 256), (6, 26, 0)],
    ),
    "expiry_schedule": (
        "policy_id = 1",
        "run_date, n_bytes, bytes_left",
        [(date(2026, 3, 18), 1 + 4, 2 + 8), (date(2026, 3, 25), 2, 8)],
    ),
    "partition_column_check": (
        "true",
        "policy_id, found_column, n_values, n_fitting",
        [(7, "d", 3, 2), (7, "hour", 1, 0)],
    ),
    "policy_conflicts": (
        "true",
        "removing_policy_id, keeping_policy_id, same_target, n_bytes",
        [(1, 2, False, 4), (3, 7, True, 16)],
    ),
    "wipeout_guard": ("true", "policy_id, reason, n_units", [(5, "ALL_EXPIRED", 1)]),
    "loose_path_rule_diff": (
        "policy_id = 3",
        "verdict, size_bytes",
        [("LOOSE_ONLY", 32)],
    ),
    "latest_partition_order_check": (
        "true",
        "policy_id, text_latest, agrees",
        [(4, "w=202610", True)],
    ),
    "week_window_health": (
        "true",
        "policy_id, cutoff_week, n_missing, weeks_behind",
        [(4, 202609, 0, 2), (6, 202610, 0, 2)],
    ),
    "unexpirable_objects": (
        "true",
        "policy_id, reason, n_bytes",
        [(1, "NO_TIME", 8), (3, "BAD_VALUE", 64), (7, "NO_PARTITION", 16 + 32 + 64)],
    ),
    "ungoverned_storage": (
        "true",
        "bucket_name, top_folder, n_bytes",
        [("c", "loose", 2048)],
    ),
    "orphan_table_folders": (
        "true",
        "table_id, folder, n_bytes",
        [(1, "gs://b/wh/orders/w=202607", 128)],
    ),
    "dangling_partitions": (
        "true",
        "partition_spec, n_markers, claimed_rows",
        [("w=202610", 1, 9)],
    ),
    "shared_location_hazards": (
        "true",
        "dropped_table_id, kept_table_id, relation",
        [(2, 3, "SAME")],
    ),
    "broken_views": (
        "true",
        "view_name, hops, n_dropped",
        [("db.near", 1, 1), ("db.far", 2, 1)],
    ),
    "expired_but_read": (
        "true",
        "policy_id, unit, n_reads",
        [(3, "gs://b/days/d=20260301", 1)],
    ),
    "stale_plan_recheck": (
        "verdict != 'PROCEED'",
        "object_name, verdict",
        [("files/old", "REWRITTEN"), ("files/legal/contract", "ALREADY_GONE")],
    ),
    "run_summary": (
        "true",
        "run_stamp, n_deleted, n_failed, bytes_freed, succeeded",
        [("260304", 1, 0, 5, True), ("260311", 1, 1, 4, False)],
    ),
    "failed_delete_retries": (
        "true",
        "unit, n_failures, last_error",
        [("gs://b/files/old", 1, "denied: gs://b/files/old")],
    ),
    "failure_causes": (
        "true",
        "cause, n_units, failing_since",
        [("denied: <uri>", 1, days_ago(7))],
    ),
    "deletion_verification": (
        "true",
        "unit, finding, n_bytes",
        [("gs://b/files/legal", "STILL_THERE", 4)],
    ),
    "reads_after_deletion": (
        "true",
        "policy_id, n_reads, last_miss",
        [(1, 1, days_ago(2))],
    ),
    "unplanned_deletes": (
        "true",
        "bucket_name, deleted_on, n_bytes",
        [("b", date(2026, 3, 19), 2)],
    ),
    "folder_age_rollup": (
        "bucket_name = 'b' AND depth = 1",
        "folder, n_objects, n_bytes",
        [
            ("files/", 4, 1 + 2 + 4 + 8),
            ("days/", 3, 16 + 32 + 64),
            ("wh/", 5, 128 + 256 + 512 + 1024),
        ],
    ),
    # Of the last 12 full weeks (zero-indexed), weeks 6, 9 and 11 added 4, 1 and 2 bytes respectively.
    "storage_growth_forecast": (
        "true",
        "observed_bytes, slope",
        [(7, (0.5 * 4 + 3.5 * 1 + 5.5 * 2) / 143)],
    ),
    "path_partition_inventory": (
        "true",
        "column_name, n_values, min_value, max_value, n_bytes",
        [
            ("d", 3, "20260301", "soon", 16 + 32 + 64),
            ("w", 4, "202607", "202610", 128 + 256 + 512),
        ],
    ),
    "partition_spec_values": (
        "part_value = '202608'",
        "level_no, column_name, as_number, as_date",
        [(1, "w", 202608, None)],
    ),
    "policy_target_check": (
        "policy_id >= 6",
        "policy_id, finding, calendar_found, is_error",
        [
            (6, "FOUND", True, False),
            (7, "FOUND", None, False),
            (8, "UNKNOWN_BUCKET", None, True),
            (9, "UNKNOWN_DATABASE", False, True),
            (10, "UNKNOWN_TABLE", None, True),
            (11, "EMPTY", None, False),
        ],
    ),
    "legal_hold_exclusions": (
        "true",
        "hold_id, in_force, n_units, n_objects, n_bytes",
        [(1, True, 1, 1, 4), (2, False, 0, 0, 0), (3, True, 0, 0, 0)],
    ),
    "legal_hold_violations": (
        "true",
        "hold_id, source, record_id",
        [(1, "LOG", 2), (1, "EVENT", 1), (2, "LOG", 1)],
    ),
    "guarded_delete_manifest": (
        "true",
        "size_bytes, verdict, policy_id",
        [
            *[
                (1, "DELETE", 1),
                (16, "DELETE", 3),
                (128, "DELETE", 6),
                (256, "DELETE", 4),
            ],
            *[
                (4, "LEGAL_HOLD", None),
                (512, "LIVE_TABLE", 6),
                (1024, "HELD_POLICY", None),
            ],
        ],
    ),
}


def write_lake(directory, holds: list[dict]) -> str:
    return write_snapshot(
        directory,
        retention_policies=POLICIES,
        fiscal_dates=make_iso_calendar(),
        lake_objects=OBJECTS * 2,
        catalog_tables=TABLES,
        catalog_partitions=PARTITIONS,
        object_reads=READS * 2,
        deletion_log=LOG * 2,
        object_events=EVENTS * 2,
        legal_holds=holds,
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict:
    """Return a future with the rows of each selected case. Queries run concurrently, as each leaves most cores idle."""
    snapshot = write_lake(tmp_path_factory.mktemp("worked"), HOLDS)

    def collect_rows(name: str) -> list[tuple]:
        condition, columns, _ = CASES[name]
        table = (
            QUERIES[name](spark, snapshot)
            .filter(condition)
            .select(*columns.split(", "))
            .toArrow()
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(collect_rows, name) for name in names}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    actual = results[name].result()
    expected = CASES[name][2]
    assert set(actual) == set(expected) and len(actual) == len(expected)


def test_table_legal_hold_blocks_drops_and_all_policies_covering_its_files(
    spark, tmp_path
):
    snapshot = write_lake(tmp_path, [{"hold_id": 1, "path": "DB.Orders"}])
    QUERIES["guarded_delete_manifest"](
        spark, snapshot, output_dir=str(tmp_path / "out")
    )

    def read_output_column(table: str, column: str) -> list:
        return sorted(
            row[column]
            for row in spark.read.parquet(str(tmp_path / "out" / table)).collect()
        )

    assert read_output_column("guarded_plan", "policy_id") == [1, 1, 3]
    assert read_output_column("guarded_manifest", "size_bytes") == [1, 4, 16]
    assert read_output_column("withheld_objects", "verdict") == [
        "HELD_POLICY",
        *["LEGAL_HOLD"] * 3,
    ]
