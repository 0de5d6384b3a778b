"""Audit reports on past runs: run summaries, unresolved failures and deletion verification."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals
from shelflife.functions.clock import timestamp_literal, utc_date
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_file_or_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.plans.manifest import LISTING_COLUMNS
from shelflife.plans.planner import Inventory, Planner
from shelflife.session import checkpointed
from shelflife.sinks.tables import write_table
from shelflife.sources.notifications import OBJECT_KEY, get_latest_changes
from shelflife.sources.snapshot import Snapshot

_UNIT_KEY = ["policy_id", "unit_kind", "unit"]
_SUCCESS = "outcome IN ('DELETED', 'MISSING')"


def summarise_runs(log: DataFrame) -> DataFrame:
    """Aggregate the deletion log to one row per run. A retried unit is counted by its latest record in that run."""
    return (
        log.groupBy("run_id", *_UNIT_KEY)
        .agg(
            F.expr("min(logged_at) AS first_logged_at"),
            F.expr("max(struct(logged_at, log_id, outcome, bytes_freed)) AS final"),
        )
        .select("run_id", "policy_id", "first_logged_at", "final.*")
        .groupBy("run_id")
        .agg(
            F.expr(
                f"date_format({utc_date('min(first_logged_at)')}, 'yyMMdd') AS run_stamp"
            ),
            F.expr("min(first_logged_at) AS started_at"),
            F.expr("max(logged_at) AS ended_at"),
            F.expr("count(DISTINCT policy_id) AS n_policies"),
            F.expr("count_if(outcome = 'DELETED') AS n_deleted"),
            F.expr("count_if(outcome = 'MISSING') AS n_missing"),
            F.expr(f"count_if(NOT {_SUCCESS}) AS n_failed"),
            F.expr(
                "coalesce(sum(CASE WHEN outcome = 'DELETED' THEN bytes_freed END), 0) AS bytes_freed"
            ),
        )
        .selectExpr("*", "n_failed = 0 AS succeeded")
    )


def find_unresolved_failures(log: DataFrame) -> DataFrame:
    """Find units whose latest record is a failure and summarise the failures since their last success."""
    failures = (
        log.filter(f"NOT {_SUCCESS}")
        .selectExpr(
            *_UNIT_KEY,
            "logged_at",
            "log_id",
            r"substring_index(error_text, '\n', 1) AS error",
        )
        .distinct()
    )
    latest_successes = (
        log.filter(_SUCCESS)
        .groupBy(*_UNIT_KEY)
        .agg(F.expr("max(struct(logged_at, log_id)) AS last_success"))
    )
    return (
        lookup_join(failures, latest_successes, _UNIT_KEY, "left")
        .filter("last_success IS NULL OR struct(logged_at, log_id) > last_success")
        .groupBy(*_UNIT_KEY)
        .agg(
            F.expr("count(*) AS n_failures"),
            F.expr("min(logged_at) AS first_failed_at"),
            F.expr("max(logged_at) AS last_failed_at"),
            F.expr("max(struct(logged_at, log_id, error)).error AS last_error"),
        )
    )


def summarise_failures_by_error(unresolved_failures: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_unresolved_failures` by unit kind and last error, with URIs masked."""
    cause = F.regexp_replace("last_error", "[a-z0-9]+://[^ ]*", "<uri>").alias("cause")
    return unresolved_failures.groupBy("unit_kind", cause).agg(
        F.expr("count(*) AS n_units"),
        F.expr("count(DISTINCT policy_id) AS n_policies"),
        F.expr("sum(n_failures) AS n_failures"),
        F.expr("min(first_failed_at) AS failing_since"),
        F.expr("min(unit) AS first_unit"),
    )


def find_deleted_units_still_present(log: DataFrame, lake: Inventory) -> DataFrame:
    """Find units logged as deleted that are still in the object listing or catalog, classified by ``finding``."""
    deleted_units = (
        log.filter("outcome = 'DELETED'")
        .groupBy("unit_kind", "unit")
        .agg(F.expr("max(logged_at) AS deleted_at"))
    )
    objects = lake.objects.select("uri", "size_bytes", "time_created")
    is_rewritten = "bool_and(coalesce(time_created > deleted_at, false))"
    in_storage = (
        join_on_file_or_ancestor(
            objects,
            deleted_units.filter("unit_kind IN ('FILE', 'FOLDER')"),
            "unit",
            stored=True,
        )
        .distinct()
        .groupBy("unit_kind", "unit", "deleted_at")
        .agg(
            F.expr(f"if({is_rewritten}, 'REWRITTEN', 'STILL_THERE') AS finding"),
            *object_totals(),
        )
    )
    partitions = lookup_join(
        lake.partitions,
        lake.tables.select("table_id", "full_name"),
        ["table_id"],
        stored=True,
    )
    catalog_units = lake.tables.selectExpr(
        "'TABLE' AS unit_kind", "full_name AS unit"
    ).unionByName(
        partitions.selectExpr(
            "'PARTITION' AS unit_kind", "concat(full_name, '/', partition_spec) AS unit"
        )
    )
    in_catalog = lookup_join(
        catalog_units,
        deleted_units.filter("unit_kind IN ('TABLE', 'PARTITION')"),
        ["unit_kind", "unit"],
    )
    return union_by_name(
        in_storage, in_catalog.distinct().selectExpr("*", "'IN_CATALOG' AS finding")
    )


def find_reads_after_delete(log: DataFrame, reads: DataFrame) -> DataFrame:
    """Summarise, per policy, the reads that returned 404 for a file or folder the policy had already deleted."""
    deleted_units = (
        log.filter("outcome = 'DELETED' AND unit_kind IN ('FILE', 'FOLDER')")
        .groupBy(*_UNIT_KEY)
        .agg(F.expr("min(logged_at) AS deleted_at"))
    )
    not_found_reads = reads.filter("http_status = 404").select(
        "read_id", "uri", "reader_id", "read_at"
    )
    return (
        join_on_file_or_ancestor(not_found_reads, deleted_units, "unit")
        .filter("read_at > deleted_at")
        .groupBy("policy_id")
        .agg(
            F.expr("count(DISTINCT read_id) AS n_reads"),
            F.expr("count(DISTINCT reader_id) AS n_readers"),
            F.expr("count(DISTINCT unit) AS n_units"),
            F.expr("max(read_at) AS last_miss"),
        )
    )


def find_unplanned_deletes(planner: Planner, events: DataFrame) -> DataFrame:
    """Return listed objects that no policy expired but that were deleted after the run time, with ``changed_at``.

    Only the deleted objects are checked against the plan, rather than the full listing.
    """
    delete_events = get_latest_changes(
        events.filter(f"event_time > {timestamp_literal(planner.run_time)}")
    ).filter("deleted")
    objects = planner.lake.objects.select("uri", *LISTING_COLUMNS)
    matched_objects = lookup_join(
        objects,
        delete_events.select(*OBJECT_KEY, "changed_at"),
        OBJECT_KEY,
        stored=True,
    )
    deleted = checkpointed(
        matched_objects.filter("time_created IS NULL OR changed_at > time_created")
    )
    grouped_by_object = planner.removals(
        planner.expired_places(), deleted.columns, among=deleted, how="left"
    ).groupBy(*deleted.columns)
    return (
        grouped_by_object.agg(F.expr("count(location) AS n_places"))
        .filter("n_places = 0")
        .drop("n_places")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise past runs and flag those that ended with failures.

    Returns one row per run, with its date stamp, final counts of deleted, missing and failed units, and bytes freed.
    """
    return summarise_runs(Snapshot(spark, data_dir).table("deletion_log"))


def failed_delete_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``retry_list`` table: units that are still failing, and when they started to fail.

    Returns one row per policy and unit across all runs, with the first line of its last error.
    """
    return write_table(
        find_unresolved_failures(Snapshot(spark, data_dir).table("deletion_log")),
        output_dir,
        "retry_list",
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the retry list by error to help distinguish transient failures from missing permissions or object holds.

    Returns one row per unit kind and ``cause``, with unit and policy counts, the first failure time and a sample unit.
    """
    return summarise_failures_by_error(
        find_unresolved_failures(Snapshot(spark, data_dir).table("deletion_log"))
    )


def deletion_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify logged deletes by listing the units that still exist or were rewritten.

    Returns one row per unit. Files and folders are ``REWRITTEN`` if all their objects are newer than the delete, and
    ``STILL_THERE`` otherwise; tables and partitions are ``IN_CATALOG``.
    """
    lake = Snapshot(spark, data_dir)
    return find_deleted_units_still_present(lake.table("deletion_log"), lake)


def reads_after_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policies that deleted data which was later requested, a sign that the retention is too short.

    Returns one row per policy, with counts of 404 responses, distinct readers and deleted units requested.
    """
    lake = Snapshot(spark, data_dir)
    return find_reads_after_delete(lake.table("deletion_log"), lake.reads)


def unplanned_deletes(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report deletes made outside the plan, for example by a forgotten cleanup script or lifecycle rule.

    Returns one row per bucket and UTC day on which objects not in the manifest were deleted and not rewritten.
    """
    events = Snapshot(spark, data_dir).table("object_events")
    return (
        find_unplanned_deletes(Planner.of_snapshot(spark, data_dir, run_time), events)
        .groupBy("bucket_name", F.expr(f"{utc_date('changed_at')} AS deleted_on"))
        .agg(*object_totals(), F.expr("min(uri) AS first_uri"))
    )
