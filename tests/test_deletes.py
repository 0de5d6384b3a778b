"""Tests for distributed listing and deletion on the executors."""

import tracemalloc
from collections import deque

import pytest

from shelflife.jobs.deletes import DeleteLimits, delete_locations
from shelflife.jobs.lake_run import execute_manifest
from shelflife.reports.stored_folder import compute_weekly_stats
from shelflife.session import create_local_df
from shelflife.sinks.audit import Audit
from shelflife.sources.listing import DirectoryEntry, _walk, children, list_objects
from tests.lakes import LISTED_AT, days_ago
from tests.stores import local_path, make_manifest, create_files, list_files

TREE = [
    f"tree/{a}/{b}/{name}"
    for a in range(4)
    for b in ("x y", "%41")
    for name in ("part", "_SUCCESS", ".é")
]


def delete(spark, lake, store, limits: DeleteLimits, **unit_kinds: str) -> dict:
    units = [(lake.uri(name), kind) for name, kind in unit_kinds.items()]
    results = delete_locations(
        create_local_df(spark, units, "location string, unit_kind string"),
        store,
        limits,
    ).collect()
    return {
        row.location.rpartition("/")[2]: (row.outcome, row.attempts) for row in results
    }


@pytest.mark.parametrize(
    "seconds", [0, 60], ids=["handed on level by level", "in one pass"]
)
def test_listing_returns_each_file_once(spark, lake, seconds):
    create_files(lake, *TREE, "tree_v2/part", age_days=3)
    roots_df = create_local_df(
        spark, [(lake.uri("tree"),), (lake.uri("missing"),)], "root string"
    )
    listed_files = (
        list_objects(roots_df, seconds)
        .filter("NOT endswith(uri, '/')")
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["uri"] for row in listed_files) == sorted(map(lake.uri, TREE))
    assert {(row["size_bytes"], row["time_created"]) for row in listed_files} == {
        (4, days_ago(3))
    }


def test_flat_directory_listing_is_streamed_and_split_across_tasks(spark, lake):
    create_files(lake, *(f"flat/{i:0100}" for i in range(10_000)))
    tracemalloc.start()
    n_listed = sum(
        1 for _ in _walk(deque([("root", lake.uri("flat/"))]), children, seconds=60)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_listed == 10_000 and peak_bytes < 10 * n_listed

    listing_df = list_objects(
        create_local_df(spark, [(lake.uri("flat"),)], "root string"),
        first_pass_seconds=0,
    )
    assert listing_df.distinct().count() == listing_df.count() == 10_000
    assert listing_df.selectExpr("input_file_name()").distinct().count() > 1


def test_listing_supports_custom_lister(spark):
    def list_paginated(folder: str):
        return (
            DirectoryEntry(f"{folder}/{i}", size_bytes=i, written_at=LISTED_AT)
            for i in range(25_000)
        )

    listing_df = list_objects(
        create_local_df(spark, [("paged://bucket/flat",)], "root string"),
        lister=list_paginated,
    )
    assert listing_df.groupBy().sum("size_bytes").first()[0] == sum(range(25_000))


def test_listing_reports_unreachable_store(spark):
    (row,) = list_objects(
        create_local_df(spark, [("nowhere://bucket/folder",)], "root string")
    ).collect()
    assert row.uri == "nowhere://bucket/folder/" and row.error_text


def test_large_folder_is_deleted_in_parallel(spark, lake):
    create_files(lake, *TREE, "tree_v2/part")
    assert delete(spark, lake, lake, DeleteLimits(large_folder=5), tree="FOLDER") == {
        "tree": ("DELETED", 1)
    }
    assert list_files(lake, "") == {"tree_v2/part"}


@pytest.mark.parametrize("large_folder", [3, 1000])
def test_delete_result_is_independent_of_large_folder_threshold(
    spark, lake, large_folder
):
    create_files(lake, *TREE)
    units_df = create_local_df(
        spark, [(lake.uri("tree"), "FOLDER")], "location string, unit_kind string"
    )
    (row,) = delete_locations(
        units_df, lake, DeleteLimits(large_folder=large_folder)
    ).collect()
    assert (row.outcome, row.bytes_freed) == ("DELETED", 96)


@pytest.mark.parametrize("name", ["", "a/", "a/../..", "a/./b", "a//b"])
def test_scratch_lake_rejects_deleting_root_or_non_canonical_paths(lake, name):
    create_files(lake, "a/b/part")
    with pytest.raises(PermissionError):
        lake.remove_folder(lake.uri(name))


def test_object_rewritten_after_manifest_creation_is_not_deleted(spark, lake, tmp_path):
    create_files(lake, "as_listed", age_days=30)
    create_files(lake, "rewritten", age_days=29.99)
    manifest_df = make_manifest(spark, lake, "as_listed", "rewritten", age_days=30)
    results = execute_manifest(
        manifest_df, lake, Audit(spark, str(tmp_path), LISTED_AT, "manifest")
    ).collect()
    assert {row.uri: row.outcome for row in results} == {
        "gs://b/as_listed": "DELETED",
        "gs://b/rewritten": "REWRITTEN",
    }
    assert list_files(lake, "") == {"rewritten"}


def test_folder_inventory_matches_stored_data(spark, lake, tmp_path):
    rows = [
        (1, days_ago(3)),
        (1, days_ago(3)),
        (1, days_ago(1)),
        (2, None),
        (None, days_ago(2)),
    ]
    folder = lake.add_folder(
        "weeks", create_local_df(spark, rows, "w int, at timestamp"), ["w"]
    )
    create_files(lake, "weeks/w=1/_marker", "weeks/w=1/.hidden")
    weekly_rows = (
        compute_weekly_stats(spark, folder, "w", "at", str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    stats = {row.pop("w"): tuple(row.values()) for row in weekly_rows}

    def get_file_stats(partition_value) -> tuple[int, int]:
        sizes = [
            path.stat().st_size
            for path in local_path(lake, f"weeks/w={partition_value}").glob("part-*")
        ]
        return len(sizes), sum(sizes)

    assert stats == {
        1: (3, days_ago(3), days_ago(1), *get_file_stats(1)),
        2: (1, None, None, *get_file_stats(2)),
        None: (
            1,
            days_ago(2),
            days_ago(2),
            *get_file_stats("__HIVE_DEFAULT_PARTITION__"),
        ),
    }
    assert spark.read.parquet(str(tmp_path / "file_inventory")).count() == sum(
        row[3] for row in stats.values()
    )
