"""Merge object store create and delete notifications into an object listing.

Listing rows and notifications are both converted to change records. The latest record by ``CHANGE_ORDER``
determines an object's state, so the merge tolerates duplicate, late and out-of-order events.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators.latest import latest_per_key
from shelflife.sinks.tables import write_table
from shelflife.sources.snapshot import Snapshot

OBJECT_KEY = ["bucket_name", "object_name"]
# On timestamp ties, listing rows take precedence over notifications, then the highest event ID wins.
CHANGE_ORDER = ["changed_at", "listed", "event_id"]
IS_CHANGE = "event_type IN ('CREATE', 'DELETE')"


def listing_to_changes(objects_df: DataFrame) -> DataFrame:
    """Convert listing rows to create records, preserving the ``event_id`` of rows from a previous merge."""
    event_id_expr = "event_id" if "event_id" in objects_df.columns else "bigint(NULL)"
    return objects_df.selectExpr(
        *OBJECT_KEY,
        "time_created AS changed_at",
        f"{event_id_expr} IS NULL AS listed",
        f"{event_id_expr} AS event_id",
        "false AS deleted",
        "size_bytes",
    )


def events_to_changes(events_df: DataFrame) -> DataFrame:
    """Convert create and delete notifications to change records, ignoring other event types."""
    return events_df.filter(IS_CHANGE).selectExpr(
        *OBJECT_KEY,
        "event_time AS changed_at",
        "false AS listed",
        "event_id",
        "event_type = 'DELETE' AS deleted",
        "size_bytes",
    )


def get_latest_changes(events_df: DataFrame) -> DataFrame:
    """Return the latest change record for each object in the notifications."""
    return latest_per_key(events_to_changes(events_df), OBJECT_KEY, CHANGE_ORDER)


def get_live_objects(latest_changes_df: DataFrame) -> DataFrame:
    """Build a listing from each object's latest change record, excluding deleted objects."""
    return latest_changes_df.filter("NOT deleted").selectExpr(
        *OBJECT_KEY,
        "size_bytes",
        "changed_at AS time_created",
        "if(listed, 'LISTING', 'EVENT') AS origin",
        "event_id",
    )


def merge_listing(objects_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Merge notifications into a listing. The merge is idempotent."""
    changes_df = listing_to_changes(objects_df).unionByName(
        events_to_changes(events_df)
    )
    return get_live_objects(latest_per_key(changes_df, OBJECT_KEY, CHANGE_ORDER))


def inventory_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the object listing from notifications, which is much cheaper than relisting the lake.

    Returns one row per object that exists after the last notification, with the ``origin`` of its size and timestamp.
    The output table, ``merged_objects``, can be used as the input listing for the next merge.
    """
    snapshot = Snapshot(spark, data_dir)
    merged_df = write_table(
        merge_listing(snapshot.objects, snapshot.table("object_events")),
        output_dir,
        "merged_objects",
    )
    return merged_df.drop("event_id")
