"""Maintain a queue of files past their retention period, using notifications instead of repeated listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelflife import files
from shelflife.functions.clock import (
    MICROS_PER_DAY,
    epoch_day,
    to_epoch_micros,
    resolve_run_time,
)
from shelflife.functions.paths import OBJECT_URI_SQL
from shelflife.operators.prefixes import PrefixIndex
from shelflife.operators.unions import union_by_name
from shelflife.plans.policies import route_in, validate_entries
from shelflife.session import new_temp_dir_uri, create_local_df
from shelflife.sinks.changelog import ChangeLog
from shelflife.sinks.periods import PeriodPartitionedTable
from shelflife.sources.notifications import (
    CHANGE_ORDER,
    listing_to_changes,
    events_to_changes,
)
from shelflife.sources.replay import replay_as_stream
from shelflife.sources.snapshot import Snapshot


class ExpiryQueue:
    """Tracks when each object under an ``AGED_FILES`` policy expires.

    The watermark is the maximum event time seen so far, and is never earlier than ``start``. Unexpired records are
    also written to a pending table partitioned by expiry date. Each micro-batch upserts its own changes along with the
    pending records that the watermark has just passed, now marked ``due``, reading only the partitions in that range.
    A newer overwrite or delete supersedes such a record, so batches never need to read the full queue.
    """

    def __init__(
        self,
        policies_df: DataFrame,
        objects_df: DataFrame,
        start: datetime,
        state_dir: str,
    ):
        self.spark = objects_df.sparkSession
        self.state_dir = state_dir
        age_policies_df = policies_df.filter(route_in("AGED_FILES")).select(
            "target", "policy_id", "kept_days"
        )
        self._policies = PrefixIndex(age_policies_df, "target")
        initial_df = self._scheduled(
            listing_to_changes(objects_df), to_epoch_micros(start)
        )
        self._records = ChangeLog(
            f"{state_dir}/queue",
            ["policy_id", "uri"],
            [*CHANGE_ORDER, "due"],
            initial_df,
        )
        self._waiting = PeriodPartitionedTable(
            self.spark, f"{state_dir}/waiting", initial_df.schema, epoch_day("due_at")
        )
        self._own_days = files.OwnedDirectories(self.spark)
        if not files.exists(self.spark, f"{state_dir}/clock"):
            self._wait(self._records.versions())
        self._clock = ChangeLog(
            f"{state_dir}/clock",
            ["name"],
            ["now"],
            self._reading(to_epoch_micros(start)),
        )

    def _wait(self, records_df: DataFrame) -> None:
        pending_df = records_df.filter("NOT due AND due_at IS NOT NULL")
        with self._own_days.creating(
            *map(self._waiting.folder, self._waiting.periods_of(pending_df))
        ):
            self._waiting.append(pending_df)

    def _reading(self, watermark: int) -> DataFrame:
        return create_local_df(
            self.spark, [("event time", watermark)], "name string, now bigint"
        )

    def _scheduled(self, changes_df: DataFrame, watermark: int) -> DataFrame:
        due_at_expr = f"CASE WHEN NOT deleted THEN timestamp_micros(unix_micros(changed_at) + kept_days * {MICROS_PER_DAY}) END"
        return (
            self._policies.above(changes_df.selectExpr("*", f"{OBJECT_URI_SQL} AS uri"))
            .selectExpr(
                "policy_id",
                "uri",
                *CHANGE_ORDER,
                "size_bytes",
                f"{due_at_expr} AS due_at",
            )
            .selectExpr(
                "*", f"coalesce(due_at < timestamp_micros({watermark}), false) AS due"
            )
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        watermarks_df = self._clock.versions().selectExpr("now AS before", "now")
        timestamps_df = union_by_name(
            watermarks_df, events_df.selectExpr("unix_micros(event_time) AS now")
        )
        prev_watermark, watermark = timestamps_df.agg(
            F.max("before"), F.max("now")
        ).first()
        days = [
            day
            for day in self._waiting.stored_periods()
            if prev_watermark // MICROS_PER_DAY <= day <= watermark // MICROS_PER_DAY
        ]
        expired_df = self._waiting.read(days).filter(
            f"unix_micros(due_at) BETWEEN {prev_watermark} AND {watermark - 1}"
        )
        changes_df = self._scheduled(
            events_to_changes(events_df), watermark
        ).unionByName(expired_df.withColumn("due", F.lit(True)))
        self._records.upsert(batch_id, changes_df)
        self._wait(self._records.batch(batch_id))
        # Write the watermark last so that a batch retried after an interruption starts from the same value.
        self._clock.upsert(batch_id, self._reading(watermark))
        completed_dirs = {
            self._waiting.folder(day)
            for day in days
            if day < watermark // MICROS_PER_DAY
        }
        self._own_days.remove(lambda folder: folder in completed_dirs)

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a notification stream. The caller sets the trigger and starts the query."""
        return events_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return the live objects that have expired under each policy."""
        return (
            self._records.read()
            .filter("due")
            .select("policy_id", "uri", "due_at", "size_bytes")
        )


def stream_file_expiry(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream a snapshot's notifications and return the files that are expired after the last one is processed.

    Returns one row per policy and file, with its expiry time. Overwriting a file resets its age.
    """
    snapshot = Snapshot(spark, data_dir)
    run_time = resolve_run_time(run_time)
    queue = ExpiryQueue(
        validate_entries(snapshot.entries),
        snapshot.objects,
        run_time,
        output_dir or new_temp_dir_uri(spark, "stream"),
    )
    replay_as_stream(snapshot.table("object_events"), queue.writer)
    return queue.read()
