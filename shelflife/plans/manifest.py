"""The delete manifest: the plan resolved to a deduplicated list of objects to delete."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import sum_columns
from shelflife.functions.paths import directory_of
from shelflife.operators.directories import explode_parent_folders
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import explode_ancestors
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import build_expiry_bands
from shelflife.plans.planner import LOCATION_KEY, Planner
from shelflife.session import checkpointed
from shelflife.sinks.tables import write_table
from shelflife.sources.notifications import OBJECT_KEY, get_latest_changes
from shelflife.sources.snapshot import Snapshot

LISTING_COLUMNS = [*OBJECT_KEY, "size_bytes", "time_created"]
# The manifest includes the listing timestamps so the delete step can skip objects modified since the listing.
MANIFEST_COLUMNS = [*LISTING_COLUMNS, "time_updated"]


def count_policies_per_location(planner: Planner) -> DataFrame:
    """Return one row per ``LOCATION_KEY``, with the lowest deleting ``policy_id`` and the incremental ``n_policies``.

    When locations of one dataset are nested, the newer band's policies are a subset of the older band's. Each location
    therefore counts only the policies that no ancestor has, so counts can be summed over an object's ancestor locations.
    """
    locations = planner.places(
        build_expiry_bands(planner.cutoffs), "dataset_id", "policy_id", "n_policies"
    )
    ancestor_counts = explode_ancestors(
        locations.select("dataset_id", *LOCATION_KEY), "outer", "location"
    ).join(
        locations.selectExpr(
            "dataset_id", "location AS outer", "n_policies AS n_above"
        ).distinct(),
        ["dataset_id", "outer"],
    )
    incremental_count_expr = (
        "greatest(max(n_policies) - coalesce(max(n_above), 0), 0) AS n_policies"
    )
    return (
        union_by_name(locations, ancestor_counts)
        .groupBy(*LOCATION_KEY, "dataset_id")
        .agg(F.expr("min(policy_id) AS policy_id"), F.expr(incremental_count_expr))
        .groupBy(*LOCATION_KEY)
        .agg(F.expr("min(policy_id) AS policy_id"), *sum_columns("n_policies"))
    )


def deleting_policy_aggs() -> list[Column]:
    """Return aggregates for an object's lowest ``policy_id`` and ``n_policies`` over :func:`count_policies_per_location` rows.

    The set has one element per ancestor location, so duplicate listing rows are not double-counted.
    """
    location_counts_expr = "collect_set(struct(octet_length(location), by_age, coalesce(n_policies, 0) AS n)).n"
    return [
        F.expr("min(policy_id) AS policy_id"),
        F.expr(f"aggregate({location_counts_expr}, 0L, (a, b) -> a + b) AS n_policies"),
    ]


def manifest(
    planner: Planner,
    columns: list[str] = MANIFEST_COLUMNS,
    among: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Return the listing ``columns`` of each object to delete, with its lowest deleting ``policy_id`` and policy count.

    With ``how="left"``, retained objects are also included, once each and with a null ``policy_id``.
    """
    return (
        planner.removals(count_policies_per_location(planner), columns, among, how)
        .groupBy(*columns)
        .agg(*deleting_policy_aggs())
    )


def find_delete_roots(planner: Planner) -> DataFrame:
    """Return the minimal set of ``DIRECTORY`` and ``FILE`` deletes that removes exactly the manifest's objects.

    A directory is blocked if it contains a retained object at any depth; bucket roots are always blocked. The delete
    roots are the files and unblocked directories whose parent is blocked.

    Objects in a directory expire either all together or oldest first. A directory therefore has retained objects if and
    only if its newest object is retained, which avoids joining the object listing to the manifest.
    """
    parent_expr = f"{directory_of('object_name')} AS parent"
    # An object without a creation time never expires by age, so treat it as the newest.
    created_micros_expr = f"coalesce(unix_micros(time_created), {2**63 - 1})"
    objects_to_delete = checkpointed(
        planner.removals(planner.expired_places(), LISTING_COLUMNS)
        .drop(*LOCATION_KEY)
        .distinct()
    )
    directory_stats = (
        union_by_name(
            planner.lake.objects.selectExpr(
                "bucket_name", parent_expr, f"{created_micros_expr} AS listed"
            ),
            objects_to_delete.selectExpr(
                "bucket_name",
                parent_expr,
                f"{created_micros_expr} AS gone",
                "size_bytes",
            ),
        )
        .groupBy("bucket_name", "parent")
        .agg(
            F.expr("count(gone) AS n_objects"),
            F.expr("sum(size_bytes) AS n_bytes"),
            F.expr("max(listed) IS DISTINCT FROM max(gone) AS blocked"),
        )
    )
    subtree_stats = checkpointed(
        explode_parent_folders(directory_stats, "parent")
        .groupBy("bucket_name", "folder")
        .agg(
            *sum_columns("n_objects", "n_bytes"),
            F.expr("bool_or(blocked OR depth = 0) AS blocked"),
        )
        .filter("n_objects > 0")
    )
    directory_deletes = subtree_stats.filter("NOT blocked").selectExpr(
        "bucket_name",
        "folder AS delete_name",
        "'DIRECTORY' AS kind",
        "n_objects",
        "n_bytes",
        f"{directory_of('left(folder, length(folder) - 1)')} AS parent",
    )
    file_deletes = objects_to_delete.selectExpr(
        "bucket_name",
        "object_name AS delete_name",
        "'FILE' AS kind",
        "1L AS n_objects",
        "size_bytes AS n_bytes",
        parent_expr,
    )
    blocked_directories = subtree_stats.filter("blocked").selectExpr(
        "bucket_name", "folder AS parent"
    )
    return lookup_join(
        union_by_name(directory_deletes, file_deletes),
        blocked_directories,
        ["bucket_name", "parent"],
        "left_semi",
    ).drop("parent")


def revalidate_manifest(manifest_df: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each manifest row based on the latest notification after the listed creation time."""
    latest_changes = get_latest_changes(events).select(
        *OBJECT_KEY, "changed_at", "deleted"
    )
    unchanged_expr = "changed_at IS NULL OR changed_at <= time_created"
    return manifest_df.join(latest_changes, OBJECT_KEY, "left").selectExpr(
        *manifest_df.columns,
        f"CASE WHEN {unchanged_expr} THEN 'PROCEED' WHEN deleted THEN 'ALREADY_GONE' ELSE 'REWRITTEN' END AS verdict",
        f"if({unchanged_expr}, NULL, changed_at) AS changed_at",
    )


def delete_manifest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the objects to delete, including the data of dropped tables and partitions.

    One row per object, with its lowest deleting ``policy_id`` and policy count. An object is deleted if any policy
    expires it, even if another would retain it. The output table, ``manifest``, also includes the listing timestamps.
    """
    manifest_df = manifest(Planner.of_snapshot(spark, data_dir, run_time))
    return write_table(manifest_df, output_dir, "manifest").drop(
        "time_created", "time_updated"
    )


def recursive_delete_roots(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Reduce the manifest to the fewest delete requests, for stores that support recursive directory deletes.

    One row per topmost directory with no retained objects, and one per file to delete outside those directories.
    """
    return find_delete_roots(Planner.of_snapshot(spark, data_dir, run_time))


def stale_plan_recheck(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Revalidate the manifest against later object changes, and write the rows that are still safe to delete.

    One row per manifest object, with the verdict ``PROCEED``, ``REWRITTEN`` or ``ALREADY_GONE``. The ``PROCEED`` rows
    are written to ``rechecked_manifest``.
    """
    manifest_df = manifest(Planner.of_snapshot(spark, data_dir, run_time))
    revalidated_df = checkpointed(
        revalidate_manifest(
            manifest_df, Snapshot(spark, data_dir).table("object_events")
        )
    )
    write_table(
        revalidated_df.filter("verdict = 'PROCEED'").select(*manifest_df.columns),
        output_dir,
        "rechecked_manifest",
    )
    return revalidated_df.select(*OBJECT_KEY, "verdict", "changed_at")
