"""Existence checks for policy targets. Without them, a misspelt target looks like one with nothing to delete."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators.directories import directories
from shelflife.operators.joins import Lookup
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.plans.planner import Inventory
from shelflife.plans.policies import (
    FOLDER_ROUTES,
    PARTITION_ROUTES,
    WEEK_ROUTES,
    route_in,
    validate_entries,
)
from shelflife.plans.units import get_table_units
from shelflife.session import checkpointed
from shelflife.sinks.tables import write_table
from shelflife.sources.snapshot import Snapshot

# Maps each fact checked for a policy to the SQL expression for its lookup key.
_FACT_KEY_EXPRS = {
    "bucket_known": "split_part(target, '/', 3)",
    "database_known": "split_part(target, '.', 1)",
    "table_known": "target",
    "calendar_known": "date_table",
    "has_data": f"concat(target, if({route_in(*PARTITION_ROUTES)}, '/', ''))",
}


def _get_target_facts(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Return every true ``(fact, name)`` pair. A table's partitions are keyed by its name plus a trailing slash."""

    def select_fact(fact_name: str, df: DataFrame, key_expr: str) -> DataFrame:
        return df.selectExpr(f"'{fact_name}' AS fact", f"{key_expr} AS name")

    def get_targets(*routes: str) -> DataFrame:
        return policies.filter(route_in(*routes)).select("target").distinct()

    listed_dirs = directories(lake.objects)
    persistent_tables = lake.tables.filter(
        "table_type IN ('MANAGED', 'EXTERNAL') AND NOT is_temporary"
    )
    partitioned_tables = persistent_tables.join(
        lake.partitions.select("table_id").distinct(), "table_id", "left_semi"
    )
    return union_by_name(
        select_fact("bucket_known", lake.objects, "bucket_name"),
        select_fact("database_known", lake.tables, "db_name"),
        select_fact("table_known", persistent_tables, "full_name"),
        select_fact("calendar_known", lake.dates, "date_table"),
        select_fact(
            "has_data",
            join_on_ancestor(
                listed_dirs, get_targets(*FOLDER_ROUTES), "target", "directory"
            ),
            "target",
        ),
        select_fact(
            "has_data",
            get_table_units(lake.tables, get_targets("AGED_TABLES")),
            "target",
        ),
        select_fact("has_data", partitioned_tables, "concat(full_name, '/')"),
    ).distinct()


def check_targets(policies: DataFrame, lake: Inventory) -> DataFrame:
    """Return each valid policy with the first ``finding`` that matches its target and whether its calendar exists."""
    valid_policies = checkpointed(
        policies.filter("status = 'OK'").select(
            "policy_id", "route", "target", "date_table"
        )
    )
    stack_args = ", ".join(
        f"'{fact}', {key_expr}" for fact, key_expr in _FACT_KEY_EXPRS.items()
    )
    lookup_keys = valid_policies.selectExpr(
        "*", f"stack({len(_FACT_KEY_EXPRS)}, {stack_args}) AS (fact, name)"
    )
    finding_expr = f"""CASE WHEN {route_in(*FOLDER_ROUTES)} AND bucket_known IS NULL THEN 'UNKNOWN_BUCKET'
                       WHEN NOT {route_in(*FOLDER_ROUTES)} AND database_known IS NULL THEN 'UNKNOWN_DATABASE'
                       WHEN {route_in(*PARTITION_ROUTES)} AND table_known IS NULL THEN 'UNKNOWN_TABLE'
                       WHEN has_data IS NULL THEN 'EMPTY' ELSE 'FOUND' END AS finding"""
    calendar_found_expr = f"CASE WHEN {route_in(*WEEK_ROUTES)} THEN calendar_known IS NOT NULL END AS calendar_found"
    return (
        Lookup(_get_target_facts(valid_policies, lake).selectExpr("*", "1 AS holds"))
        .join(lookup_keys, ["fact", "name"], "left")
        .groupBy("policy_id", "route", "target")
        .pivot("fact", list(_FACT_KEY_EXPRS))
        .max("holds")
        .selectExpr("policy_id", "route", "target", finding_expr, calendar_found_expr)
        .selectExpr(
            "*", "startswith(finding, 'UNKNOWN') OR calendar_found IS FALSE AS is_error"
        )
    )


def policy_target_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report entries whose database, table, bucket or calendar does not exist, before a run treats them as empty.

    Returns one row per valid policy. A ``finding`` of ``UNKNOWN_BUCKET``, ``UNKNOWN_DATABASE`` or ``UNKNOWN_TABLE``
    is an error, as is a missing calendar. The other findings are ``EMPTY`` and ``FOUND``. Errors are written to
    ``policies_in_error``.
    """
    lake = Snapshot(spark, data_dir)
    findings = checkpointed(check_targets(validate_entries(lake.entries), lake))
    write_table(findings.filter("is_error"), output_dir, "policies_in_error")
    return findings
