"""Advance retention cutoffs as new weeks of data arrive, and detect writes to already expired directories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelflife.functions.clock import epoch_day
from shelflife.functions.paths import OBJECT_URI_SQL
from shelflife.operators.directories import directories
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import PrefixIndex
from shelflife.plans.cutoffs import IS_EXPIRED
from shelflife.plans.planner import Planner
from shelflife.plans.policies import DATASET_KEY, DIRECTORY_ROUTES, get_datasets
from shelflife.plans.units import get_folder_units, with_folder, with_period
from shelflife.session import checkpointed, new_temp_dir_uri
from shelflife.sinks.changelog import ChangeLog
from shelflife.sinks.periods import PeriodPartitionedTable
from shelflife.sinks.tables import write_once
from shelflife.sources.replay import replay_as_stream
from shelflife.sources.snapshot import Snapshot

_ALERT_SCHEMA = "event_id bigint, policy_id bigint, folder string, event_time timestamp, size_bytes bigint"


def _created(events_df: DataFrame) -> DataFrame:
    return events_df.filter("event_type = 'CREATE'").selectExpr(
        "*", f"{OBJECT_URI_SQL} AS uri"
    )


class IncrementalCutoffs:
    """Incrementally updates the week cutoffs of a planner's folder policies and the directories they apply to.

    Each micro-batch upserts the cutoffs computed from its own objects. The row with the highest ``latest_week`` takes
    precedence, so late data never moves a cutoff backwards and batches do not need to read earlier state.
    """

    def __init__(self, planner: Planner, state_dir: str):
        self.planner = planner
        self.state_dir = state_dir
        initial_df = planner.units.selectExpr(*DATASET_KEY, "unit AS folder", "week_id")
        self._folders = ChangeLog(
            f"{state_dir}/folders", [*DATASET_KEY, "folder"], ["week_id"], initial_df
        )
        self._start = write_once(
            planner.cutoffs.select(
                "policy_id", *DATASET_KEY, "latest_week", "cutoff_week"
            ),
            f"{state_dir}/start_cutoffs",
        )
        self._cutoffs = ChangeLog(
            f"{state_dir}/cutoffs", ["policy_id"], ["latest_week"], self._start
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        self._folders.upsert(
            batch_id,
            get_folder_units(
                directories(_created(events_df)), get_datasets(self.planner.policies)
            ),
        )
        cutoffs_df = self.planner.cutoffs_from(self._folders.batch(batch_id))
        self._cutoffs.upsert(batch_id, cutoffs_df.filter("latest_week IS NOT NULL"))

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a notification stream. The caller sets the trigger and starts the query."""
        return events_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return each policy's ``start_cutoff`` and its current ``latest_week`` and ``cutoff_week``."""
        start_cutoffs_df = self._start.selectExpr(
            "policy_id", "cutoff_week AS start_cutoff"
        )
        return self._cutoffs.read().join(start_cutoffs_df, "policy_id")

    def newly_expired(self) -> DataFrame:
        """Return each policy's directories that are expired under its current cutoff but not its initial one."""
        changed_cutoffs_df = self.read().filter(
            "cutoff_week IS NOT NULL AND cutoff_week IS DISTINCT FROM start_cutoff"
        )
        return (
            lookup_join(self._folders.versions(), changed_cutoffs_df, DATASET_KEY)
            .filter("week_id < cutoff_week AND (week_id < start_cutoff) IS NOT TRUE")
            .select("policy_id", "folder")
            .distinct()
        )


class BackfillAlerts:
    """Appends an alert for each object created in a directory that is already past its policy's cutoff.

    Cutoffs are fixed on the first run, and late events are never dropped. Alerts are partitioned by event date, and
    each micro-batch deduplicates against only the affected partitions.
    """

    def __init__(self, planner: Planner, state_dir: str):
        self.state_dir = state_dir
        cutoffs_df = (
            planner.cutoffs_alone()
            .filter("cutoff IS NOT NULL")
            .select("policy_id", *DATASET_KEY, "cutoff")
        )
        self._cutoffs = PrefixIndex(
            write_once(cutoffs_df, f"{state_dir}/cutoffs"), "target"
        )
        self._alerts = PeriodPartitionedTable(
            cutoffs_df.sparkSession,
            f"{state_dir}/alerts",
            _ALERT_SCHEMA,
            epoch_day("event_time"),
        )

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        expired_df = with_period(
            with_folder(self._cutoffs.above(_created(events_df)))
        ).filter(IS_EXPIRED)
        alerts_df = checkpointed(
            expired_df.select(*self._alerts.schema.names).distinct()
        )
        existing_alerts_df = self._alerts.read(self._alerts.periods_of(alerts_df))
        self._alerts.append(
            alerts_df.join(existing_alerts_df, ["event_id", "policy_id"], "left_anti")
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a notification stream. The caller sets the trigger and starts the query."""
        return events_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read(self._alerts.stored_periods())


def stream_week_cutoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream a snapshot's notifications and report how far each cutoff advanced and how many directories it expired.

    Returns one row per week-based folder policy, with its cutoff before the first and after the last notification.
    """
    planner = Planner.of_snapshot(
        spark, data_dir, routes=("PATH_WEEK", "SCORE_FOLDERS")
    )
    cutoffs = IncrementalCutoffs(
        planner, output_dir or new_temp_dir_uri(spark, "stream")
    )
    replay_as_stream(Snapshot(spark, data_dir).table("object_events"), cutoffs.writer)
    return (
        cutoffs.read()
        .join(cutoffs.newly_expired().groupBy("policy_id").count(), "policy_id", "left")
        .selectExpr(
            "policy_id",
            "start_cutoff",
            "latest_week",
            "cutoff_week",
            "coalesce(count, 0) AS n_newly_expired",
        )
    )


def stream_expired_on_arrival(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream a snapshot's notifications and return alerts for backfilled objects that retention will delete.

    Returns one row per create notification and policy under which the object's directory had already expired.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, DIRECTORY_ROUTES)
    alerts = BackfillAlerts(planner, output_dir or new_temp_dir_uri(spark, "stream"))
    replay_as_stream(Snapshot(spark, data_dir).table("object_events"), alerts.writer)
    return alerts.read()
