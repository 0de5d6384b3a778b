"""Aggregate hourly creates and deletes per bucket to detect runaway deletions in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflife.functions.clock import SECONDS_PER_HOUR, utc_hour
from shelflife.session import new_temp_dir_uri, create_local_df
from shelflife.sinks.changelog import ChangeLog
from shelflife.sinks.periods import PeriodPartitionedTable
from shelflife.sources.notifications import IS_CHANGE
from shelflife.sources.replay import replay_as_stream
from shelflife.sources.snapshot import Snapshot

BURST_DELETE_THRESHOLD = 10
_HOUR_KEY = ["bucket_name", "hour_start"]
_SCHEMA = """bucket_name string, hour_start timestamp, n_creates bigint, n_deletes bigint, bytes_created bigint,
    burst boolean"""
_EVENT_SCHEMA = "event_id bigint, event_type string, bucket_name string, size_bytes bigint, hour_start timestamp"


class HourlyActivity:
    """Maintains hourly aggregates per bucket, updating them for late events with no limit on lateness.

    Events are partitioned by hour. Each micro-batch recomputes only the affected hours, so no state is held in memory
    between batches and no other partitions are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        burst_deletes: int = BURST_DELETE_THRESHOLD,
    ):
        self.state_dir = state_dir
        self.burst_deletes = burst_deletes
        epoch_hour_expr = f"unix_seconds(hour_start) DIV {SECONDS_PER_HOUR}"
        self._events = PeriodPartitionedTable(
            spark, f"{state_dir}/events", _EVENT_SCHEMA, epoch_hour_expr
        )
        empty_df = create_local_df(spark, [], _SCHEMA)
        # Counts increase monotonically, so the row with the highest counts is the latest version.
        self._hours = ChangeLog(
            f"{state_dir}/hours", _HOUR_KEY, ["n_creates", "n_deletes"], empty_df
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        changes_df = events_df.filter(IS_CHANGE).selectExpr(
            "*", f"{utc_hour('event_time')} AS hour_start"
        )
        self._events.append(changes_df)
        hourly_df = (
            self._events.read(self._events.periods_of(changes_df))
            .distinct()
            .groupBy(*_HOUR_KEY)
            .agg(
                F.expr("count_if(event_type = 'CREATE') AS n_creates"),
                F.expr("count_if(event_type = 'DELETE') AS n_deletes"),
                F.expr(
                    "coalesce(sum(CASE WHEN event_type = 'CREATE' THEN size_bytes END), 0) AS bytes_created"
                ),
            )
            .selectExpr("*", f"n_deletes >= {self.burst_deletes} AS burst")
        )
        self._hours.upsert(batch_id, hourly_df)

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a notification stream. The caller sets the trigger and starts the query."""
        return events_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return the current aggregates for every bucket and hour seen so far."""
        return self._hours.read()


def stream_delete_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream a snapshot's notifications and return hourly activity per bucket, flagging delete bursts.

    Returns one row per bucket and UTC hour with creates or deletes. An hour with at least
    ``BURST_DELETE_THRESHOLD`` deletes is flagged as a burst.
    """
    activity = HourlyActivity(spark, output_dir or new_temp_dir_uri(spark, "stream"))
    replay_as_stream(Snapshot(spark, data_dir).table("object_events"), activity.writer)
    return activity.read()
