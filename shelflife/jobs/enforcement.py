"""Resumable execution of a saved retention plan."""

import logging
import math

from pyspark.sql import DataFrame

from shelflife import files
from shelflife.jobs.deletes import DeleteLimits, delete_locations
from shelflife.jobs.drops import drop_catalog_entries, delete_orphaned_files
from shelflife.operators.unions import union_by_name
from shelflife.session import new_temp_dir_uri, materialize_with_metric
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store
from shelflife.sinks.tables import written
from shelflife.sources.catalog import CATALOG_BATCH

logger = logging.getLogger(__name__)

_CATALOG_UNIT_FILTER = "unit_kind IN ('TABLE', 'PARTITION')"


def _split_into_batches(
    units: DataFrame, n_batches: int, key_expr: str
) -> list[DataFrame]:
    """Hash-partition materialized units by key in a single pass, so each batch scans only its own files."""
    if n_batches <= 1:
        return [units] * n_batches
    spark = units.sparkSession
    temp_dir = new_temp_dir_uri(units.sparkSession, "batches")
    units.selectExpr(
        "*", f"pmod(xxhash64({key_expr}), {n_batches}) AS batch"
    ).write.partitionBy("batch").parquet(temp_dir)
    partition_names = [
        name
        for name in files.list_child_names(spark, temp_dir)
        if name.startswith("batch=")
    ]
    return [
        spark.read.schema(units.schema).parquet(f"{temp_dir}/{name}")
        for name in partition_names
    ]


def _enforce_in_catalog(
    batches: list[DataFrame], store: Store, audit: Audit, limits: DeleteLimits
) -> None:
    """Drop catalog entries before deleting their files, so the catalog never points readers to deleted files."""
    orphaned_batches = []
    for batch in batches:
        dropped = drop_catalog_entries(batch, store, audit)
        audit.append(dropped.filter("location IS NULL"))
        if not (orphaned := dropped.filter("location IS NOT NULL")).isEmpty():
            orphaned_batches.append(orphaned)
    if orphaned_batches:
        audit.append(
            delete_orphaned_files(union_by_name(*orphaned_batches), store, limits)
        )


def enforce_plan(
    plan: DataFrame, store: Store, audit: Audit, limits: DeleteLimits = DeleteLimits()
) -> None:
    """Delete each unit of a saved plan that the audit log does not show as completed, and record its outcome.

    A failed unit is recorded and does not block the others. Rerunning retries failed units and any left unrecorded
    by an interruption, so each unit ends up with exactly one non-failure record. The first attempt uses the plan
    directly; later attempts compare it with the audit log once. All units of a table are in the same batch.
    """
    counts_expr = (
        f"array(count_if({_CATALOG_UNIT_FILTER}), count_if(NOT {_CATALOG_UNIT_FILTER}))"
    )
    if (pending := audit.unsettled(plan)) is plan:
        n_in_catalog, n_in_store = plan.selectExpr(counts_expr).first()[0]
    else:
        pending, (n_in_catalog, n_in_store) = materialize_with_metric(
            pending, counts_expr, written
        )
    logger.info(
        "run %s: %d units to drop from the catalog, %d to delete",
        audit.run_id,
        n_in_catalog,
        n_in_store,
    )
    table_expr = "substring_index(unit, '/', 1)"
    catalog_batches = _split_into_batches(
        pending.filter(_CATALOG_UNIT_FILTER),
        math.ceil(n_in_catalog / CATALOG_BATCH),
        table_expr,
    )
    _enforce_in_catalog(catalog_batches, store, audit, limits)
    for batch in _split_into_batches(
        pending.filter(f"NOT {_CATALOG_UNIT_FILTER}"),
        math.ceil(n_in_store / limits.batch_units),
        "unit",
    ):
        audit.append(delete_locations(batch, store, limits, n_in_store))
