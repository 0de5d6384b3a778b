"""Incrementally update an object listing from a notification stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflife.session import new_temp_dir_uri
from shelflife.sinks.changelog import ChangeLog
from shelflife.sources.notifications import (
    CHANGE_ORDER,
    OBJECT_KEY,
    get_latest_changes,
    listing_to_changes,
    get_live_objects,
)
from shelflife.sources.replay import replay_as_stream
from shelflife.sources.snapshot import Snapshot


class CurrentListing:
    """Upserts notifications into an initial listing, tolerating late and duplicate events.

    Deletes are stored as tombstones, so an older create that arrives out of order cannot restore a deleted object.
    """

    def __init__(self, objects_df: DataFrame, state_dir: str):
        self.state_dir = state_dir
        self._records = ChangeLog(
            f"{state_dir}/listing",
            OBJECT_KEY,
            CHANGE_ORDER,
            listing_to_changes(objects_df),
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        self._records.upsert(batch_id, get_latest_changes(events_df))

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a notification stream. The caller sets the trigger and starts the query."""
        return events_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return the objects that currently exist."""
        return get_live_objects(self._records.read())


def stream_inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream a snapshot's notifications into its listing and aggregate the stored result per bucket.

    The final listing matches that of a batch merge, regardless of how the notifications are ordered or batched.
    """
    snapshot = Snapshot(spark, data_dir)
    listing = CurrentListing(
        snapshot.objects, output_dir or new_temp_dir_uri(spark, "stream")
    )
    replay_as_stream(snapshot.table("object_events"), listing.writer)
    return (
        listing.read()
        .groupBy("bucket_name")
        .agg(
            F.expr("count(*) AS n_objects"),
            F.expr("coalesce(sum(size_bytes), 0) AS n_bytes"),
            F.expr("count_if(origin = 'EVENT') AS n_from_events"),
            F.expr("max(time_created) AS newest_created"),
        )
    )
