"""Dry run against a snapshot: cutoffs, per-route verdicts, and the lake-wide retention plan."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelflife.plans.planner import Planner
from shelflife.plans.policies import get_datasets
from shelflife.plans.units import (
    get_partition_units,
    get_folder_units_with_sizes,
    get_table_units,
)
from shelflife.session import checkpointed
from shelflife.sinks.tables import write_table

_WEEK_VERDICT_COLUMNS = ("week_id", "cutoff_week", "expired")
_DATE_VERDICT_COLUMNS = ("part_date", "cutoff_date", "expired")


def _get_folder_verdicts(planner: Planner, verdict_cols: tuple[str, ...]) -> DataFrame:
    folders = checkpointed(
        get_folder_units_with_sizes(
            planner.lake.objects, get_datasets(planner.policies)
        )
    )
    return planner.verdicts(folders).select(
        "policy_id", "folder", *verdict_cols, "n_objects", "n_bytes"
    )


def _get_partition_verdicts(
    planner: Planner, verdict_cols: tuple[str, ...]
) -> DataFrame:
    partition_specs = planner.lake.partitions.select("table_id", "partition_spec")
    partitions = get_partition_units(
        planner.lake.tables, partition_specs, get_datasets(planner.policies)
    )
    return planner.verdicts(partitions).select(
        "policy_id", "partition_spec", "table_id", *verdict_cols
    )


def policy_cutoffs(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the oldest week or timestamp that each policy retains, or a status explaining why it has no cutoff.

    One row per policy. Week routes have a ``latest_week`` and a ``cutoff_week``; routes based on the run time have a
    ``cutoff_time``.
    """
    cutoffs = Planner.of_snapshot(spark, data_dir, run_time).cutoffs_alone()
    return cutoffs.select(
        "policy_id", "route", "status", "latest_week", "cutoff_week", "cutoff_time"
    )


def plan_path_week_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the week directories of week-partitioned folders with their size and expiry status.

    One row per policy and directory. The cutoff is relative to the folder's latest week, not the run date.
    """
    return _get_folder_verdicts(
        Planner.of_snapshot(spark, data_dir, routes=("PATH_WEEK",)),
        _WEEK_VERDICT_COLUMNS,
    )


def plan_path_date_partitions(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the date directories of date-partitioned folders with their size and expiry status.

    One row per policy and directory. Dashes in dates are optional; directories with any other value are retained.
    """
    return _get_folder_verdicts(
        Planner.of_snapshot(spark, data_dir, run_time, ("PATH_DAY",)),
        _DATE_VERDICT_COLUMNS,
    )


def plan_score_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``scores_<week>`` directories of score folders with their size and expiry status.

    One row per policy and immediate subdirectory of its folder. The cutoff is relative to the latest of these weeks.
    """
    return _get_folder_verdicts(
        Planner.of_snapshot(spark, data_dir, routes=("SCORE_FOLDERS",)),
        _WEEK_VERDICT_COLUMNS,
    )


def plan_aged_files(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the files in unpartitioned folders that were created before their policy's cutoff.

    One row per policy and file, at any depth and including marker files. Files without a creation time are retained.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, ("AGED_FILES",))
    return planner.expired_files().select(
        "policy_id", "uri", "size_bytes", "time_created", "cutoff_time"
    )


def plan_table_week_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions of week-partitioned tables with their expiry status.

    One row per policy and partition. Weeks compare numerically; the null partition is retained and is never the latest.
    """
    return _get_partition_verdicts(
        Planner.of_snapshot(spark, data_dir, routes=("TABLE_WEEK",)),
        _WEEK_VERDICT_COLUMNS,
    )


def plan_table_date_partitions(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the partitions of date-partitioned tables with their expiry status.

    One row per policy and partition. The cutoff is relative to the run time, so a table eventually empties if loads stop.
    """
    return _get_partition_verdicts(
        Planner.of_snapshot(spark, data_dir, run_time, ("TABLE_DAY",)),
        _DATE_VERDICT_COLUMNS,
    )


def plan_aged_tables(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the tables that match a policy's name pattern and whether each was created before the cutoff.

    One row per policy and table. Views and temporary tables never match; an unparseable creation time never expires.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, ("AGED_TABLES",))
    verdicts = planner.verdicts(
        get_table_units(planner.lake.tables, get_datasets(planner.policies))
    )
    return verdicts.select(
        "policy_id", "table_id", "table_name", "created_at", "cutoff_date", "expired"
    )


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return every table, partition, directory and file that at least one policy would delete.

    This is the dry run: one row per policy and expired ``unit``, with the ``location`` of its data if that is known and
    safe to delete. The output table is named ``plan``.
    """
    return write_table(
        Planner.of_snapshot(spark, data_dir, run_time).plan(), output_dir, "plan"
    )
