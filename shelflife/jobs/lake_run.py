"""Lake-wide retention: evaluate policies against snapshot listings and execute the resulting deletion manifest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.functions.clock import timestamp_literal
from shelflife.functions.paths import OBJECT_URI_SQL
from shelflife.jobs.deletes import DeleteLimits, modification_cutoff
from shelflife.jobs.enforcement import enforce_plan
from shelflife.operators.joins import Lookup
from shelflife.operators.unions import union_by_name
from shelflife.plans.manifest import manifest
from shelflife.plans.planner import Planner
from shelflife.plans.policies import get_rejected_entries
from shelflife.plans.survivors import get_retained_catalog
from shelflife.session import run_concurrently, new_temp_dir_uri
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store
from shelflife.sinks.tables import commit_once, write_once, written
from shelflife.sources.snapshot import Snapshot

_LISTINGS = ("fiscal_dates", "lake_objects", "catalog_tables", "catalog_partitions")
_CUTOFF_COLUMNS = [
    "policy_id",
    "route",
    "status",
    "latest_week",
    "cutoff_week",
    "cutoff_time",
]


def _summarize_before_after(
    listing: str,
    before: DataFrame,
    after: DataFrame,
    scope_expr: str,
    size_expr: str = "bigint(NULL)",
) -> DataFrame:
    """Count rows and bytes per scope before and after retention. Byte totals are null without ``size_expr``."""
    projection = [f"{scope_expr} AS scope", f"{size_expr} AS size"]
    combined = union_by_name(
        before.selectExpr(*projection, "0L AS survived"),
        after.selectExpr(*projection, "1L AS survived"),
    )
    return combined.groupBy(F.lit(listing).alias("listing"), "scope").agg(
        F.expr("sum(1 - survived) AS n_before"),
        F.expr("sum(survived) AS n_after"),
        F.expr("sum((1 - survived) * size) AS bytes_before"),
        F.expr("sum(survived * size) AS bytes_after"),
    )


def _apply_to_objects(lake: Snapshot, planner: Planner, run_dir: str) -> DataFrame:
    """Classify objects in one pass over the listing, then write the deletion manifest and the retained objects."""
    columns = lake.table("lake_objects").columns
    classified = written(manifest(planner, columns, how="left"))
    expired, retained = run_concurrently(
        lake.spark,
        [
            lambda: write_once(
                classified.filter("policy_id IS NOT NULL"), f"{run_dir}/manifest"
            ),
            lambda: write_once(
                classified.filter("policy_id IS NULL").select(*columns),
                f"{run_dir}/surviving_objects",
            ),
        ],
    )
    # Each distinct object is in exactly one of the two tables, so counting them avoids reshuffling the listing.
    return _summarize_before_after(
        "OBJECTS",
        union_by_name(expired, retained),
        retained,
        "bucket_name",
        "size_bytes",
    )


def _apply_to_catalog(lake: Snapshot, planner: Planner, run_dir: str) -> DataFrame:
    def write_retained(retained: DataFrame, source: DataFrame, name: str) -> DataFrame:
        output = retained.withColumn("location", F.col("stored_location")).select(
            *source.columns
        )
        return write_once(output, f"{run_dir}/{name}")

    tables = lake.table("catalog_tables")
    partitions = lake.table("catalog_partitions")
    retained_tables, retained_partitions = get_retained_catalog(planner)
    saved_tables = write_retained(retained_tables, tables, "surviving_tables")
    saved_partitions = write_retained(
        retained_partitions, partitions, "surviving_partitions"
    )
    db_lookup = Lookup(tables.select("table_id", "db_name"))
    before, after = (
        db_lookup.join(df, ["table_id"], "left", stored=True)
        for df in (partitions, saved_partitions)
    )
    return _summarize_before_after("TABLES", tables, saved_tables, "db_name").union(
        _summarize_before_after("PARTITIONS", before, after, "db_name")
    )


def _record_plan(planner: Planner, run_dir: str, audit: Audit) -> None:
    plan = write_once(planner.plan(), f"{run_dir}/plan")
    audit.append_unsettled(plan.selectExpr("*", "'PLANNED' AS outcome"))


def _get_input_signature(lake: Snapshot) -> list:
    """Return a fingerprint that changes when the policies are edited or a listing is replaced."""
    checksum = lake.entries.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first()[
        0
    ]
    return [
        checksum,
        *(
            files.version(lake.spark, f"{lake.data_dir}/{name}.parquet")
            for name in _LISTINGS
        ),
    ]


def lake_retention_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply all policies to a snapshot's listings without accessing a store, and return before and after counts.

    Rejected entries, cutoffs, the plan, the manifest and the retained objects, tables and partitions are written to
    ``output_dir/runs/<run id>``, and each planned unit is appended to the audit log. Runs are idempotent: the same
    inputs and run time give the same run ID, and a rerun writes only the missing outputs.
    """
    lake = Snapshot(spark, data_dir)
    planner = Planner.of_snapshot(spark, data_dir, run_time)
    cutoffs = planner.cutoffs.select(*_CUTOFF_COLUMNS)
    output_dir = output_dir or new_temp_dir_uri(spark, "output")
    audit = Audit.of_job(
        spark, output_dir, planner.run_time, *_get_input_signature(lake)
    )
    run_dir = f"{output_dir}/runs/{audit.run_id}"
    object_summary, catalog_summary, *_ = run_concurrently(
        spark,
        [
            lambda: _apply_to_objects(lake, planner, run_dir),
            lambda: _apply_to_catalog(lake, planner, run_dir),
            lambda: _record_plan(planner, run_dir, audit),
            lambda: commit_once(
                get_rejected_entries(lake.entries), f"{run_dir}/rejected_policies"
            ),
            lambda: commit_once(cutoffs, f"{run_dir}/cutoffs"),
        ],
    )
    return object_summary.union(catalog_summary)


def execute_manifest(
    manifest_df: DataFrame,
    store: Store,
    audit: Audit,
    limits: DeleteLimits = DeleteLimits(),
) -> DataFrame:
    """Delete a manifest's objects from a store, and return the latest recorded outcome for each.

    An object modified after its listed timestamps (or the run time, if it has none) is skipped as ``REWRITTEN``.
    An optional ``location`` column overrides the object URI as the path to delete.

    The manifest is first saved in the run's state. Calling again with the same ``audit`` resumes from the saved
    manifest and sends requests only for objects that failed or have no audit record yet.
    """
    time_exprs = [
        name if name in manifest_df.columns else "timestamp(NULL)"
        for name in ("time_created", "time_updated")
    ]
    units = manifest_df.selectExpr(
        "policy_id",
        "size_bytes",
        f"{OBJECT_URI_SQL} AS unit",
        (
            "location"
            if "location" in manifest_df.columns
            else f"{OBJECT_URI_SQL} AS location"
        ),
        modification_cutoff(
            f"coalesce(greatest({', '.join(time_exprs)}), {timestamp_literal(audit.run_time)})"
        ),
    )
    saved_units = write_once(units, f"{audit.state_dir}/manifests/{audit.run_id}")
    enforce_plan(
        saved_units.selectExpr("*", "'FILE' AS unit_kind"), store, audit, limits
    )
    return audit.last_records(
        without=("location", "log_id", "run_id", "run_stamp")
    ).selectExpr(
        "unit AS uri", "policy_id", "outcome", "attempts", "bytes_freed", "error_text"
    )
