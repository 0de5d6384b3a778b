"""Policy health checks: gaps in retention windows, partition column mismatches, and unexpirable or ungoverned data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals
from shelflife.functions.clock import resolve_run_time
from shelflife.functions.paths import strip_prefix
from shelflife.functions.values import WEEK_ID_PATTERN, as_date
from shelflife.operators.directories import (
    directories,
    get_directories_outside,
    join_objects_to_directories,
)
from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.plans.calendars import get_calendar_coverage, get_week_lists
from shelflife.plans.planner import Inventory, Planner
from shelflife.plans.policies import (
    DATASET_KEY,
    FOLDER_ROUTES,
    PARTITION_ROUTES,
    WEEK_ROUTES,
    get_datasets,
    route_in,
    validate_entries,
)
from shelflife.plans.units import get_table_units, with_folder, with_period
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot


def check_window_health(planner: Planner) -> DataFrame:
    """Compute the load lag and the weeks missing from the retention window for each policy with a week cutoff."""
    calendars = get_week_lists(planner.lake.dates)
    current_weeks = get_calendar_coverage(planner.lake.dates, planner.run_time).select(
        "date_table", "current_week"
    )
    calendar_weeks = planner.lake.dates.selectExpr("fis_week_id AS week_id").distinct()
    # Collect only calendar weeks, so the array size is bounded by the calendars regardless of the number of units.
    loaded_weeks = (
        lookup_join(planner.units, calendar_weeks, ["week_id"], "left_semi")
        .groupBy(*DATASET_KEY)
        .agg(F.expr("collect_set(week_id) AS loaded_weeks"))
    )
    retention_windows = lookup_join(
        planner.cutoffs.filter("cutoff_week IS NOT NULL"), loaded_weeks, DATASET_KEY
    )
    return (
        lookup_join(
            lookup_join(retention_windows, calendars, ["date_table"]),
            current_weeks,
            ["date_table"],
        )
        .selectExpr("*", "array_position(weeks, latest_week) AS place")
        .selectExpr(
            "*",
            "array_except(slice(weeks, int(place), duration), loaded_weeks) AS missing",
        )
        .selectExpr(
            "policy_id",
            "latest_week",
            "cutoff_week",
            "bigint(size(missing)) AS n_missing",
            "array_min(missing) AS first_missing",
            "int(place - array_position(weeks, current_week)) AS weeks_behind",
        )
    )


def find_unexpirable_objects(policies: DataFrame, objects: DataFrame) -> DataFrame:
    """Summarise, per folder policy and ``reason``, the objects it covers but cannot delete at any cutoff."""
    listed_objects = objects.selectExpr(
        "uri", "size_bytes", "time_created IS NULL AS timeless"
    )
    governed_objects = join_on_ancestor(
        listed_objects, get_datasets(policies, *FOLDER_ROUTES), "target"
    )
    reason = """CASE WHEN route = 'AGED_FILES' THEN 'NO_TIME'
                     WHEN folder IS NULL THEN 'NO_PARTITION'
                     WHEN week_id IS NULL AND part_date IS NULL THEN 'BAD_VALUE' END"""
    unexpirable_totals = (
        with_period(
            with_folder(governed_objects.filter("route != 'AGED_FILES' OR timeless"))
        )
        .selectExpr(*DATASET_KEY, "uri", "size_bytes", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
        .groupBy(*DATASET_KEY, "reason")
        .agg(*object_totals(), F.expr("min(uri) AS first_uri"))
    )
    return lookup_join(
        unexpirable_totals, policies.select(*DATASET_KEY, "policy_id"), DATASET_KEY
    ).select("policy_id", "reason", "n_objects", "n_bytes", "first_uri")


def _profile_partition_columns(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Count the distinct values per ``target`` and observed ``partition_col``, and how many parse as weeks or dates."""
    targets = policies.select("target").distinct()
    folders = join_on_ancestor(
        directories(lake.objects),
        targets.filter("contains(target, '/')"),
        "target",
        "directory",
    )
    table_names = lake.tables.selectExpr("table_id", "full_name AS target")
    tables = lookup_join(table_names, targets, ["target"], "left_semi")
    partitions = lookup_join(lake.partitions, tables, ["table_id"])
    return (
        union_by_name(
            folders.selectExpr(
                "target", f"{strip_prefix('directory', 'target')} AS levels"
            ),
            partitions.selectExpr("target", "partition_spec AS levels"),
        )
        .selectExpr("target", "explode(split(levels, '/')) AS level")
        .filter("contains(level, '=')")
        .distinct()
        .selectExpr("*", "substr(level, instr(level, '=') + 1) AS value")
        .groupBy("target", F.expr("substring_index(level, '=', 1) AS partition_col"))
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(rf"count_if(value RLIKE r'\A{WEEK_ID_PATTERN}\z') AS n_weeks"),
            F.expr(f"count({as_date('value')}) AS n_dates"),
        )
    )


def find_partition_column_mismatches(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Find policies whose data is partitioned, but not by the configured column, and list the actual columns."""
    partition_policies = policies.filter("status = 'OK' AND partition_col != ''")
    column_profiles = Lookup(_profile_partition_columns(partition_policies, lake))
    mismatched_policies = column_profiles.join(
        partition_policies, ["target", "partition_col"], "left_anti"
    )
    return column_profiles.join(
        mismatched_policies.withColumnRenamed("partition_col", "named"), ["target"]
    ).selectExpr(
        "policy_id",
        "named AS partition_col",
        "partition_col AS found_column",
        "n_values",
        "if(archival_cadence = 'week', n_weeks, n_dates) AS n_fitting",
    )


def get_governed_locations(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Return the ``location`` and minimum retention days of each folder, table and partition under a valid policy.

    Partitions stored under their table's location are redundant and are omitted.
    """
    targets = policies.groupBy("route", "target").agg(
        F.expr("min(kept_days) AS kept_days")
    )
    table_locations = lake.tables.selectExpr(
        "table_id", "full_name AS target", "location AS home"
    )
    partitioned_tables = lookup_join(
        table_locations, targets.filter(route_in(*PARTITION_ROUTES)), ["target"]
    ).drop("target", "route")
    custom_location_partitions = lookup_join(
        lake.partitions, partitioned_tables, ["table_id"]
    ).filter("startswith(location, concat(home, '/')) IS NOT TRUE")
    return union_by_name(
        targets.filter(route_in(*FOLDER_ROUTES)).selectExpr(
            "target AS location", "kept_days"
        ),
        partitioned_tables.selectExpr("home AS location", "kept_days"),
        custom_location_partitions.select("location", "kept_days"),
        get_table_units(lake.tables, targets.filter(route_in("AGED_TABLES"))).select(
            "location", "kept_days"
        ),
    )


def summarise_ungoverned_objects(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Summarise the objects outside all governed locations by bucket and top-level folder."""
    ungoverned_dirs = get_directories_outside(
        lake.objects, get_governed_locations(policies, lake), "location"
    )
    top_folder = "if(contains(object_name, '/'), substring_index(object_name, '/', 1), '') AS top_folder"
    return (
        join_objects_to_directories(
            lake.objects.selectExpr(
                "bucket_name", top_folder, "uri", "size_bytes", "time_created"
            ),
            ungoverned_dirs,
        )
        .groupBy("bucket_name", "top_folder")
        .agg(*object_totals(), F.expr("min(time_created) AS oldest_created"))
    )


def week_window_health(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report stalled loads and gaps in the retention window for data retained by fiscal week.

    Returns one row per policy with a week cutoff. ``weeks_behind`` is how far its latest week lags the run's week.
    """
    return check_window_health(
        Planner.of_snapshot(spark, data_dir, resolve_run_time(run_time), WEEK_ROUTES)
    )


def unexpirable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data that its folder policy can never delete because it lacks a usable partition value or creation time.

    Returns one row per policy and reason, with a sample URI. Reasons are ``NO_PARTITION`` (not under a directory of
    the policy's partition column), ``BAD_VALUE`` (invalid week or date) and ``NO_TIME`` (no file creation time).
    """
    lake = Snapshot(spark, data_dir)
    return find_unexpirable_objects(
        checkpointed(validate_entries(lake.entries)), lake.objects
    )


def partition_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies that never delete because their partition column is misconfigured, and list candidate columns.

    Returns one row per affected policy and ``found_column`` in its data. ``n_fitting`` is how many of the column's
    ``n_values`` distinct values match the week or date format required by the policy's cadence.
    """
    lake = Snapshot(spark, data_dir)
    return find_partition_column_mismatches(
        checkpointed(validate_entries(lake.entries)), lake
    )


def ungoverned_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure storage that no valid policy covers and that can therefore grow without bound.

    Returns one row per bucket and top-level folder. A table policy covers its table and partition locations.
    """
    lake = Snapshot(spark, data_dir)
    return summarise_ungoverned_objects(
        checkpointed(validate_entries(lake.entries)), lake
    )
