"""Row-level retention for unpartitioned tables."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from shelflife.functions.clock import to_utc, timestamp_literal
from shelflife.jobs.deletes import DeleteLimits, delete_locations
from shelflife.operators.latest import latest_per_key
from shelflife.session import create_local_df
from shelflife.sinks.audit import UNIT_KEY, Audit, read_audit
from shelflife.sinks.store import Store
from shelflife.sources.catalog import (
    TableInfo,
    describe_table,
    quote_literal,
    quote_name,
)

_AUDIT_RECORD_SCHEMA = """policy_id bigint, unit_kind string, unit string, location string, outcome string, n_rows bigint,
    cutoff_time timestamp"""


def _counts(spark: SparkSession, table: str, expiry_predicate: str) -> tuple[int, int]:
    spark.catalog.refreshTable(quote_name(table))
    return tuple(
        spark.table(quote_name(table))
        .selectExpr("count(*)", f"count_if({expiry_predicate})")
        .first()
    )


def _rewrite_without_expired_rows(
    table: TableInfo,
    expiry_predicate: str,
    cutoff: datetime,
    store: Store,
    audit: Audit,
) -> int:
    """Write retained rows to a new sibling directory and point the table to it. Return the expired row count."""
    spark, name = audit.spark, table.full_name

    def append_audit_record(
        location: str, outcome: str, n_rows: int | None = None
    ) -> None:
        audit.append(
            create_local_df(
                spark,
                [(0, "ROWS", name, location, outcome, n_rows, to_utc(cutoff))],
                _AUDIT_RECORD_SCHEMA,
            )
        )

    df = spark.table(quote_name(name))
    new_location = (
        f"{table.location.rpartition('/')[0]}/{table.table_name}-{uuid.uuid4().hex}"
    )
    append_audit_record(new_location, "STAGED")
    df.filter(f"({expiry_predicate}) IS NOT TRUE").write.format(table.provider).save(
        new_location
    )
    n_retained = (
        spark.read.format(table.provider).schema(df.schema).load(new_location).count()
    )
    n_rows, n_expired = _counts(spark, name, expiry_predicate)
    if n_retained + n_expired != n_rows:
        raise RuntimeError(
            f"{name} is left as it is: {n_retained} kept and {n_expired} expired rows are not {n_rows}"
        )
    append_audit_record(table.location, "PLANNED", n_expired)
    store.relocate_table(spark, name, new_location)
    append_audit_record(new_location, "IN_USE")
    return n_expired


def _delete_orphaned_directories(
    table: str, store: Store, audit: Audit, limits: DeleteLimits
) -> None:
    """Delete old table locations and unused staging directories left by this run or an earlier interrupted one."""
    spark = audit.spark
    records = read_audit(spark, audit.state_dir).filter(
        f"unit_kind = 'ROWS' AND unit = {quote_literal(table)}"
    )
    orphaned_dirs = (
        latest_per_key(records, ["location"], ["logged_at"])
        .filter("outcome IN ('STAGED', 'PLANNED', 'FAILED')")
        .filter(f"location != {quote_literal(describe_table(spark, table).location)}")
        .select(*UNIT_KEY, "location", "n_rows", "cutoff_time")
    )
    if not orphaned_dirs.isEmpty():
        audit.append(delete_locations(orphaned_dirs, store, limits))


def expire_rows(
    table: str,
    time_column: str,
    cutoff: datetime,
    store: Store,
    audit: Audit,
    limits: DeleteLimits = DeleteLimits(),
) -> int:
    """Delete rows older than ``cutoff`` from an unpartitioned Parquet or ORC table, and return the number deleted.

    Rows with a null ``time_column`` are retained. Retained rows are written to a new directory, and the table is
    switched to it in a single catalog update only if the retained and expired counts add up to the table's row
    count. The old directory is deleted last, so the table always contains all retained rows. There must be no
    concurrent writes to the table.
    """
    spark = audit.spark
    info = describe_table(spark, table)
    if info.partitioned or (info.provider or "").lower() not in ("parquet", "orc"):
        raise ValueError(f"{table} is not an unpartitioned Parquet or ORC table")
    expiry_predicate = f"`{time_column}` < {timestamp_literal(cutoff)}"
    try:
        if spark.table(quote_name(table)).filter(expiry_predicate).isEmpty():
            return 0
        return _rewrite_without_expired_rows(
            info, expiry_predicate, cutoff, store, audit
        )
    finally:
        _delete_orphaned_directories(info.full_name, store, audit, limits)
