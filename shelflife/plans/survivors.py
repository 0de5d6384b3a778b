"""Catalog tables and partitions that are retained after a plan is executed."""

from pyspark.sql import DataFrame

from shelflife.functions.paths import bucket_folder
from shelflife.operators.joins import lookup_join
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import get_strictest_cutoffs
from shelflife.plans.planner import Planner

# A partition's folder. If no location is recorded, defaults to its spec under the table location (``home``).
PARTITION_FOLDER_EXPR = f"""if(stored_location IS NULL, {bucket_folder("concat(home, '/', partition_spec)")}, location)"""


def get_retained_catalog(planner: Planner) -> tuple[DataFrame, DataFrame]:
    """Return the retained tables and partitions. A partition is dropped if a policy expires it or its table.

    Each partition includes its ``unit`` and its table's location as ``home``. Both are null if the table is unknown.
    """
    expired_units = planner.with_rules(
        planner.units, get_strictest_cutoffs(planner.cutoffs)
    ).filter("dated < cutoff")
    dropped_tables = (
        expired_units.filter("unit_kind = 'TABLE'")
        .selectExpr("table_id", "true AS dropped")
        .distinct()
    )
    tables = planner.lake.tables.join(dropped_tables, "table_id", "left")
    parent_tables = tables.selectExpr(
        "table_id", "full_name", "location AS home", "dropped"
    )
    partitions = (
        lookup_join(
            planner.lake.partitions, parent_tables, ["table_id"], "left", stored=True
        )
        .filter("dropped IS NULL")
        .selectExpr(
            "* EXCEPT (full_name, dropped)",
            "concat(full_name, '/', partition_spec) AS unit",
        )
        .join(
            expired_units.filter("unit_kind = 'PARTITION'").select("table_id", "unit"),
            ["table_id", "unit"],
            "left_anti",
        )
    )
    return tables.filter("dropped IS NULL").drop("dropped"), partitions


def get_retained_locations(planner: Planner) -> DataFrame:
    """Return the ``location``, ``table_id`` and ``unit`` of every retained partition and unpartitioned table."""
    tables, partitions = get_retained_catalog(planner)
    unpartitioned = tables.join(
        planner.lake.partitions.select("table_id").distinct(), "table_id", "left_anti"
    )
    return union_by_name(
        partitions.selectExpr(
            "table_id",
            "'PARTITION' AS unit_kind",
            "unit",
            f"{PARTITION_FOLDER_EXPR} AS location",
        ),
        unpartitioned.selectExpr(
            "table_id", "'TABLE' AS unit_kind", "full_name AS unit", "location"
        ),
    ).filter("location IS NOT NULL AND unit IS NOT NULL")
