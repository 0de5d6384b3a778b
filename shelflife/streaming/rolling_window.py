"""Streaming sink that writes to a week-partitioned directory and enforces a rolling retention window."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflife import files
from shelflife.jobs.deletes import DeleteLimits, delete_locations
from shelflife.plans.calendars import get_week_lists
from shelflife.session import new_temp_dir_uri, create_local_df
from shelflife.sinks.audit import Audit
from shelflife.sinks.scratch import ScratchLake
from shelflife.sinks.store import Store
from shelflife.sinks.tables import commit_once
from shelflife.sources.replay import replay_as_stream
from shelflife.sources.snapshot import Snapshot

_EXPIRED_SCHEMA = (
    "policy_id bigint, unit_kind string, unit string, location string, cutoff_week int"
)


class RollingWindowSink:
    """Appends micro-batches to ``folder/<column>=<week>/batch=<id>`` and retains only the last ``duration`` weeks.

    ``weeks`` lists the calendar weeks from newest to oldest. The window ends at the latest calendar week loaded so
    far, so a week outside the calendar never advances it. The latest week is never deleted, so the window can be
    derived from the directory listing alone. ``state_dir`` must be on the same file system as ``folder``.
    """

    def __init__(
        self,
        folder: str,
        column: str,
        duration: int,
        weeks: list[int],
        store: Store,
        state_dir: str,
    ):
        if duration < 1:
            raise ValueError("at least one week must be kept")
        self.folder = folder
        self.column = column
        self.duration = duration
        self.weeks = weeks
        self.store = store
        self.state_dir = state_dir

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the batch idempotently and move its partitions into place. A retry moves only those still staged."""
        spark = batch_df.sparkSession
        staging_dir = f"{self.state_dir}/staged/{batch_id}"
        commit_once(
            batch_df.hint("rebalance", self.column),
            staging_dir,
            partition_by=(self.column,),
        )
        for name in files.list_child_names(spark, staging_dir):
            if name.startswith(f"{self.column}="):
                files.rename(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{self.folder}/{name}/batch={batch_id}",
                )

    def _trim(self, spark: SparkSession, batch_id: int) -> None:
        folder = files.qualify_path(spark, self.folder)
        matches = (
            re.fullmatch(f"{re.escape(self.column)}=([0-9]+)", name)
            for name in files.list_child_names(spark, folder)
        )
        uri_by_week = {
            int(match[1]): f"{folder}/{match[0]}" for match in matches if match
        }
        window_bounds = zip(self.weeks, self.weeks[self.duration - 1 :])
        cutoff = next(
            (oldest for latest, oldest in window_bounds if latest in uri_by_week), None
        )
        expired = [
            (0, "FOLDER", uri, uri, cutoff)
            for week, uri in uri_by_week.items()
            if cutoff and week < cutoff
        ]
        if expired:
            outcomes = delete_locations(
                create_local_df(spark, expired, _EXPIRED_SCHEMA),
                self.store,
                DeleteLimits(),
                len(expired),
            )
            Audit(spark, self.state_dir, datetime.now(UTC), f"batch-{batch_id}").append(
                outcomes
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append(batch_df, batch_id)
        self._trim(batch_df.sparkSession, batch_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for this sink. The caller sets the trigger and starts the query."""
        files.create_directory(stream_df.sparkSession, self.folder)
        return stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )


def stream_scores_rolling_window(
    spark: SparkSession,
    data_dir: str,
    date_table: str = "mart_retail.dates",
    duration: int = 15,
) -> DataFrame:
    """Stream a snapshot's score rows to a rolling window sink in a scratch lake and aggregate the retained weeks.

    Expired partitions are physically deleted after every micro-batch, including any late-arriving rows for them.
    """
    snapshot = Snapshot(spark, data_dir)
    scores_df = snapshot.table("score_rows")
    calendar = get_week_lists(
        snapshot.dates.filter(F.col("date_table") == date_table)
    ).first()
    scratch_lake = ScratchLake(spark)
    folder = scratch_lake.uri("scores")
    weeks = calendar.weeks if calendar else []
    sink = RollingWindowSink(
        folder,
        "cadence_week",
        duration,
        weeks,
        scratch_lake,
        new_temp_dir_uri(spark, "stream"),
    )
    replay_as_stream(scores_df, sink.writer)
    return (
        spark.read.schema(scores_df.schema)
        .parquet(folder)
        .groupBy("cadence_week")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT score_id) AS n_ids"),
            F.expr("max(scored_at) AS last_scored"),
        )
    )
