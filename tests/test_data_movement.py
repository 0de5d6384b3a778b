"""Tests for how many times a job shuffles or writes the listing when the other join side is too large to broadcast."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelflife.jobs.lake_run import execute_manifest, lake_retention_run
from shelflife.models.suggestions import suggest_policies
from shelflife.operators.joins import Lookup
from shelflife.plans.guard import guarded_delete_manifest
from shelflife.plans.holds import legal_hold_exclusions
from shelflife.reports.health import ungoverned_storage
from shelflife.reports.history import deletion_verification, unplanned_deletes
from shelflife.reports.usage import approx_read_age_quantiles
from shelflife.sinks.audit import Audit
from shelflife.sources.snapshot import Snapshot
from tests.lakes import days_ago, make_object, make_policy, write_snapshot

N_OBJECTS = 6000
N_FOLDERS = 200
# The synthetic object names are long and random so that they dominate the measured data volume.
NAME_BYTES = 1000
NAMES = [
    random.Random(seed).randbytes(NAME_BYTES // 2).hex() for seed in range(N_OBJECTS)
]
FOLDERS = [f"gs://b/x/day={days_ago(50 + i):%Y-%m-%d}" for i in range(N_FOLDERS)]
CURRENT_FOLDER = f"gs://b/x/day={days_ago(1):%Y-%m-%d}"
POLICIES = [make_policy(1, "gs://b/x", "day", 30, "day")]
FEW_EXPIRED = [make_object(f"{folder}/part", 40) for folder in FOLDERS]
MANY_EXPIRED = [
    make_object(f"{FOLDERS[i % N_FOLDERS]}/{name}", 40) for i, name in enumerate(NAMES)
]
MANY_CURRENT = [make_object(f"{CURRENT_FOLDER}/{name}") for name in NAMES]


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sizes(paths: Iterable[Path]) -> dict[Path, int]:
    """Return file sizes by path, skipping missing files since Spark can clean up finished shuffles at any time."""
    size_by_path = {}
    for path in paths:
        with suppress(FileNotFoundError):
            size_by_path[path] = path.stat().st_size
    return size_by_path


@pytest.fixture
def measured(spark, tmp_path, monkeypatch) -> Callable:
    """Provide a function that runs a job on a snapshot and returns its rows and write amplification.

    Write amplification is the shuffle and Parquet bytes written, divided by the total size of NAMES.
    """
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    recorded_sizes = {}
    write_parquet = DataFrameWriter.parquet

    def get_shuffle_sizes() -> dict[Path, int]:
        return sizes(
            path
            for folder in local_dirs
            for path in Path(folder).glob("*/shuffle_*.data")
        )

    def write_and_record_sizes(writer: DataFrameWriter, path: str) -> None:
        write_parquet(writer, path)
        recorded_sizes.update(
            sizes(Path(path.removeprefix("file://")).rglob("*.parquet"))
            | get_shuffle_sizes()
        )

    def run_job(job: Callable, **tables: list[dict]) -> tuple[list, float]:
        baseline = get_shuffle_sizes()
        result_df = job(
            spark, write_snapshot(tmp_path, retention_policies=POLICIES, **tables)
        )
        rows = result_df.collect()
        n_bytes = sum(
            size
            for path, size in (recorded_sizes | get_shuffle_sizes()).items()
            if path not in baseline
        )
        return rows, n_bytes / (N_OBJECTS * NAME_BYTES)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    return run_job


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(spark, how):
    left_df = spark.range(4000).selectExpr(
        "int(nullif(id % 2000, 7)) AS key", "id % 4 AS value"
    )
    right_df = spark.range(600).selectExpr(
        "nullif(id % 500 * 5, 10) AS key", "string(id) AS label"
    )
    lookup = Lookup(right_df)
    expected = Counter(left_df.join(right_df, "key", how).collect())
    assert not lookup.fits and lookup.split(left_df, ["key"])[0].count() < 820
    assert Counter(lookup.join(left_df, ["key"], how).collect()) == expected
    assert (
        Counter(lookup.join(left_df, ["key"], how, stored=True).collect()) == expected
    )


def test_guard_evaluates_planned_objects_in_one_pass(measured):
    objects = [*MANY_EXPIRED, make_object(f"{CURRENT_FOLDER}/part")]
    holds = [{"hold_id": 1, "path": FOLDERS[0]}]
    rows, amplification = measured(
        guarded_delete_manifest, lake_objects=objects, legal_holds=holds
    )
    assert Counter(row.verdict for row in rows) == {"DELETE": 5970, "LEGAL_HOLD": 30}
    assert amplification < 5


def test_legal_hold_exclusions_build_manifest_once(measured):
    holds = [{"hold_id": 1, "path": FOLDERS[0]}]
    rows, amplification = measured(
        legal_hold_exclusions, lake_objects=MANY_EXPIRED, legal_holds=holds
    )
    assert rows == [(1, True, 1, 30, 300)]
    assert amplification < 5


def test_deletion_verification_shuffles_only_leftover_objects(measured):
    log = [
        {
            "unit_kind": "FOLDER",
            "unit": unit,
            "outcome": "DELETED",
            "logged_at": days_ago(2),
        }
        for unit in FOLDERS
    ]
    rows, amplification = measured(
        deletion_verification, lake_objects=FEW_EXPIRED + MANY_CURRENT, deletion_log=log
    )
    assert sorted((row.unit, row.finding) for row in rows) == [
        (unit, "STILL_THERE") for unit in sorted(FOLDERS)
    ]
    assert amplification < 0.2


def make_reads(objects: list[dict]) -> list[dict]:
    return [
        row | {"read_id": i, "read_at": days_ago(0), "http_status": 200}
        for i, row in enumerate(objects)
    ]


def test_read_age_quantiles_do_not_shuffle_unread_objects(measured):
    objects = 2 * FEW_EXPIRED + MANY_CURRENT
    reads = 2 * make_reads(FEW_EXPIRED)
    rows, amplification = measured(
        approx_read_age_quantiles, lake_objects=objects, object_reads=reads
    )
    assert rows == [(1, N_FOLDERS, 30, 40.0, 40.0, 40.0)]
    assert amplification < 0.2


def test_execute_manifest_moves_locations_only_to_persist_delete_and_audit(
    measured, lake
):
    def execute(spark, snapshot: str):
        location_expr = f"concat('{lake.uri('')}', regexp_replace(object_name, '(.{{200}})', '$1/'), 'part') AS location"
        manifest_df = Snapshot(spark, snapshot).objects.selectExpr(
            "bucket_name",
            "left(object_name, 12) AS object_name",
            "size_bytes",
            "1L AS policy_id",
            location_expr,
        )
        return execute_manifest(
            manifest_df, lake, Audit(spark, lake.uri("state"), days_ago(0), "run")
        )

    rows, amplification = measured(
        execute, lake_objects=[make_object(f"gs://b/{name}") for name in NAMES]
    )
    assert Counter(row.outcome for row in rows) == {"MISSING": N_OBJECTS}
    assert amplification < 3.6


def test_ungoverned_storage_uses_single_aggregation(measured):
    objects = [
        *(make_object(f"{CURRENT_FOLDER}/{name}/part") for name in NAMES),
        make_object("gs://b/y/part"),
    ]
    rows, amplification = measured(ungoverned_storage, lake_objects=objects)
    assert [row[:4] for row in rows] == [("b", "y", 1, 10)]
    assert amplification < 1.5


def test_lake_run_does_not_join_retained_objects(measured):
    rows, amplification = measured(
        lake_retention_run, lake_objects=FEW_EXPIRED + MANY_CURRENT
    )
    assert [row[:4] for row in rows] == [
        ("OBJECTS", "b", N_OBJECTS + N_FOLDERS, N_OBJECTS)
    ]
    assert amplification < 3.6


def test_unplanned_deletes_shuffle_only_deleted_objects(measured):
    deleted = [make_object(f"gs://b/y/{i:040}") for i in range(N_FOLDERS)]
    delete_event = {"event_type": "DELETE", "event_time": days_ago(-1)}
    events = [
        row | delete_event | {"event_id": i}
        for i, row in enumerate(deleted + FEW_EXPIRED)
    ]
    rows, amplification = measured(
        unplanned_deletes,
        lake_objects=deleted + FEW_EXPIRED + MANY_CURRENT,
        object_events=events,
    )
    assert [row.n_objects for row in rows] == [N_FOLDERS]
    assert amplification < 0.2


def test_suggestions_shuffle_listing_once(measured):
    objects = [*FEW_EXPIRED, *MANY_CURRENT, make_object("gs://b/y/part")]
    rows, amplification = measured(
        suggest_policies, lake_objects=objects, object_reads=2 * make_reads(FEW_EXPIRED)
    )
    assert [(row.path, row.duration) for row in rows] == [("gs://b/y", 30)]
    assert amplification < 1.5
