"""Reports on behaviour changes when migrating from a legacy cleanup script with looser rules.

Such scripts commonly match a path as a plain string prefix, parse the week or date from the innermost directory
regardless of its name, and treat the lexicographically last partition as the latest.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.columns import project_once
from shelflife.functions.values import as_number
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_prefix
from shelflife.plans.planner import Planner
from shelflife.plans.policies import DATASET_KEY, get_datasets
from shelflife.plans.units import get_partition_units, with_folder, with_period

_INNERMOST_PARTITION_VALUE = (
    "substring_index(substring_index(substring_index(uri, '/', -2), '/', 1), '=', -1)"
)
_TEXT_LATEST_VALUE = "split_part(text_latest, '=', 2)"


def _date_as_number(date_expr: str) -> str:
    """Return SQL that converts a date to a ``yyyyMMdd`` integer."""
    return f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"


def compare_deletion_rules(planner: Planner) -> DataFrame:
    """Find objects deleted by either the loose or the strict rule but not both, per partitioned-folder policy.

    Both rules only match URIs that start with the policy's target, so one prefix join covers both. Objects for which
    both rules parse the same value are filtered out before the join to policy cutoffs.
    """
    join_keys = [*DATASET_KEY, "path"]
    paths = planner.policies.selectExpr(
        *join_keys, "split_part(target, '/', 3) AS bucket_name"
    ).distinct()
    nested_objects = planner.lake.objects.filter("contains(object_name, '/')").select(
        "bucket_name", "uri", "size_bytes"
    )
    matched_objects = join_on_prefix(
        nested_objects, "uri", paths, "target", within="bucket_name"
    )
    loose_value = as_number(
        f"replace({_INNERMOST_PARTITION_VALUE}, if(route = 'PATH_DAY', '-', ''))"
    )
    strict_value = f"coalesce(week_id, {_date_as_number('part_date')})"
    parsed_values = project_once(
        loose=f"CASE WHEN startswith(uri, path) THEN {loose_value} END",
        strict=f"CASE WHEN startswith(uri, concat(target, '/')) THEN {strict_value} END",
    )
    value_mismatches = (
        with_period(with_folder(matched_objects))
        .selectExpr(*join_keys, "uri", "size_bytes", parsed_values)
        .filter("loose IS DISTINCT FROM strict")
        .distinct()
    )
    cutoffs = planner.cutoffs_alone().selectExpr(
        *join_keys,
        "policy_id",
        f"coalesce(cutoff_week, {_date_as_number('cutoff_date')}) AS cutoff",
    )
    return (
        lookup_join(value_mismatches, cutoffs, join_keys)
        .filter("coalesce(loose < cutoff, false) != coalesce(strict < cutoff, false)")
        .selectExpr(
            "policy_id",
            "uri",
            "if(loose < cutoff, 'LOOSE_ONLY', 'STRICT_ONLY') AS verdict",
            "size_bytes",
        )
    )


def check_lexicographic_order(planner: Planner) -> DataFrame:
    """Check whether the lexicographically last partition holds the latest week, per week-partitioned table policy."""
    specs = planner.lake.partitions.select("table_id", "partition_spec")
    latest_partitions = (
        get_partition_units(planner.lake.tables, specs, get_datasets(planner.policies))
        .groupBy(*DATASET_KEY)
        .agg(
            F.expr("max(partition_spec) AS text_latest"),
            F.expr("max(week_id) AS latest_week"),
        )
        .selectExpr("*", f"{as_number(_TEXT_LATEST_VALUE)} AS text_week")
    )
    return lookup_join(
        latest_partitions,
        planner.policies.select(*DATASET_KEY, "policy_id"),
        DATASET_KEY,
    ).selectExpr(
        "policy_id",
        "text_latest",
        "text_week",
        "latest_week",
        "coalesce(text_week = latest_week, false) AS agrees",
    )


def loose_path_rule_diff(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """List the objects on which the loose (innermost directory) and strict (named partition column) rules disagree.

    Returns one row per policy and object. ``LOOSE_ONLY`` marks data that the loose rule deletes but that should be
    retained; ``STRICT_ONLY`` marks expired data that the loose rule misses.
    """
    return compare_deletion_rules(
        Planner.of_snapshot(spark, data_dir, run_time, ("PATH_WEEK", "PATH_DAY"))
    )


def latest_partition_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables where a cleanup that sorts partitions lexicographically would stall or use the wrong latest week.

    Returns one row per policy on a week-partitioned table, with the latest week by each method and whether they match.
    """
    return check_lexicographic_order(
        Planner.of_snapshot(spark, data_dir, routes=("TABLE_WEEK",))
    )
