"""Fault-tolerance tests for the streaming jobs: replayed batches, out-of-order events, and mid-batch restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shelflife.definitions import build_query_sql
from shelflife.plans.planner import Planner
from shelflife.plans.policies import validate_entries
from shelflife.queries import QUERIES
from shelflife.session import create_local_df
from shelflife.sinks.changelog import ChangeLog
from shelflife.sources.snapshot import SCHEMAS, Snapshot
from shelflife.streaming.bursts import HourlyActivity
from shelflife.streaming.cutoffs import BackfillAlerts
from shelflife.streaming.expiry_queue import ExpiryQueue
from shelflife.streaming.listing import CurrentListing
from tests.comparison import assert_matches_sql
from tests.lakes import LISTED_AT, days_ago, make_object, make_policy, write_snapshot


@pytest.fixture
def snapshot(spark, tmp_path) -> Snapshot:
    ages = {"old": 9, "ageing": 4, "rewritten": 4, "deleted": 9, "timeless": None}
    objects = [make_object(f"gs://b/files/{name}", age) for name, age in ages.items()]
    entries = [make_policy(1, "gs://b/files", "day", 5)]
    return Snapshot(
        spark,
        write_snapshot(tmp_path, lake_objects=objects * 2, retention_policies=entries),
    )


def make_events(spark, *changes: tuple[int, str, str, float]):
    rows = [
        (id_, kind, "b", f"files/{name}", None, days_ago(age), LISTED_AT)
        for id_, kind, name, age in changes
    ]
    return create_local_df(spark, rows, SCHEMAS["object_events"])


def corrupt_parquet_files(directory) -> None:
    """Corrupt all Parquet files under a directory so that any attempt to read them fails."""
    write_results = [
        path.write_text("not Parquet") for path in directory.rglob("*.parquet")
    ]
    assert write_results


def test_change_log_skips_replayed_batches_and_preserves_state_after_compaction(
    spark, tmp_path
):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, version int")

    def open_log(initial_df) -> ChangeLog:
        return ChangeLog(
            str(tmp_path), ["key"], ["version"], initial_df, compact_every=2
        )

    log = open_log(make_df(("a", 0), ("b", 5)))
    for batch_id, row in [(0, ("a", 2)), (1, ("b", 1)), (1, ("b", 99)), (2, ("c", 1))]:
        log.upsert(batch_id, make_df(row))
    assert dict(open_log(make_df(("z", 0))).read().collect()) == {
        "a": 2,
        "b": 5,
        "c": 1,
    }
    assert log.versions().count() == 3


def test_change_log_stays_bounded_and_rewrites_base_only_above_change_threshold(
    spark, tmp_path
):
    def make_df(n_rows: int, version: int):
        ids_df = spark.range(n_rows, numPartitions=1)
        return ids_df.selectExpr(
            "id AS key", f"{version} AS version", "md5(string(id)) AS payload"
        )

    def list_log_dirs(kind: str = "*") -> list[str]:
        return sorted(path.name for path in tmp_path.glob(f"*-{kind}"))

    log = ChangeLog(
        str(tmp_path), ["key"], ["version"], make_df(20_000, -1), compact_every=10
    )
    for batch_id in range(100):
        log.upsert(batch_id, make_df(10_000 if batch_id == 50 else 1, batch_id))
        assert len(list_log_dirs()) <= 22
        assert batch_id >= 50 or list_log_dirs("merged") == ["000000000000-merged"]
    assert (
        len(list_log_dirs("merged")) == 1
        and "000000000000-merged" not in list_log_dirs()
    )
    assert dict(log.read().groupBy("version").count().collect()) == {
        -1: 10_000,
        50: 9_999,
        99: 1,
    }


def test_out_of_order_create_does_not_restore_deleted_object(spark, snapshot, tmp_path):
    listing = CurrentListing(snapshot.objects, str(tmp_path / "state"))
    listing.apply(
        make_events(
            spark,
            (2, "DELETE", "new", -2),
            (3, "DELETE", "old", 9),
            (4, "DELETE", "timeless", 99),
        ),
        0,
    )
    listing.apply(
        make_events(spark, (1, "CREATE", "new", -1), (5, "METADATA", "other", -1)), 1
    )
    names = {row.object_name.removeprefix("files/") for row in listing.read().collect()}
    assert names == {"old", "ageing", "rewritten", "deleted"}


def test_files_expire_as_event_time_advances(spark, snapshot, tmp_path):
    def open_queue() -> ExpiryQueue:
        return ExpiryQueue(
            validate_entries(snapshot.entries),
            snapshot.objects,
            LISTED_AT,
            str(tmp_path / "state"),
        )

    def get_expired_files() -> set[str]:
        return {row.uri.rpartition("/")[2] for row in open_queue().read().collect()}

    assert get_expired_files() == {"old", "deleted"}
    open_queue().apply(
        make_events(
            spark, (1, "CREATE", "rewritten", -1), (2, "DELETE", "deleted", -1)
        ),
        0,
    )
    assert get_expired_files() == {"old"}
    for _ in range(2):
        open_queue().apply(
            make_events(
                spark, (3, "METADATA", "other", -2), (4, "CREATE", "backdated", 20)
            ),
            1,
        )
    assert get_expired_files() == {"old", "ageing", "backdated"}


def test_batch_reads_only_expiry_partitions_reached_by_event_time(
    spark, snapshot, tmp_path
):
    state_dir = tmp_path / "state"
    queue = ExpiryQueue(
        validate_entries(snapshot.entries), snapshot.objects, LISTED_AT, str(state_dir)
    )
    queue.apply(make_events(spark, (1, "CREATE", "young", 0)), 0)
    due_partition, future_partition = sorted((state_dir / "waiting").glob("period=*"))
    corrupt_parquet_files(future_partition)
    corrupt_parquet_files(state_dir / "queue")
    queue.apply(make_events(spark, (2, "METADATA", "other", -2)), 1)
    expired_rows = (
        spark.read.parquet(str(max((state_dir / "queue").glob("*-changes"))))
        .filter("due")
        .collect()
    )
    assert {row.uri for row in expired_rows} == {
        "gs://b/files/ageing",
        "gs://b/files/rewritten",
    }
    assert not due_partition.exists()


def run_batches(spark, job, input_dir, *batches: list[tuple]) -> None:
    """Restart the streaming job for each batch of events."""
    for batch in batches:
        make_events(spark, *batch).write.mode("append").parquet(str(input_dir))
        stream_df = spark.readStream.schema(SCHEMAS["object_events"]).parquet(
            str(input_dir)
        )
        job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def test_hourly_activity_accepts_late_events_and_reads_only_affected_partitions(
    spark, tmp_path
):
    activity = HourlyActivity(spark, str(tmp_path / "state"), burst_deletes=2)
    first_event = (1, "DELETE", "a", 0)
    other_hour_event = (9, "DELETE", "z", 5)
    run_batches(spark, activity, tmp_path / "inbox", [first_event, other_hour_event])
    corrupt_parquet_files(min((tmp_path / "state" / "events").glob("period=*")))
    run_batches(
        spark,
        activity,
        tmp_path / "inbox",
        [first_event, (2, "DELETE", "b", 0), (3, "DELETE", "c", 900)],
    )
    hourly_rows = activity.read().orderBy("hour_start").collect()
    assert [(row.n_deletes, row.burst) for row in hourly_rows] == [
        (1, False),
        (1, False),
        (2, True),
    ]
    assert not (tmp_path / "state" / "checkpoint" / "state").exists()


@pytest.mark.parametrize(
    "name",
    [
        "stream_delete_bursts",
        "stream_inventory_upsert",
        "stream_file_expiry",
        "stream_week_cutoffs",
    ],
)
def test_restart_between_batch_write_and_commit_is_idempotent(
    spark, awkward_snapshot, monkeypatch, name
):
    original_upsert = ChangeLog.upsert
    original_start = DataStreamWriter.start
    failed_batch_ids = []

    def upsert_then_fail_once(log: ChangeLog, batch_id: int, df) -> None:
        original_upsert(log, batch_id, df)
        if batch_id == 1 and not failed_batch_ids:
            failed_batch_ids.append(batch_id)
            raise RuntimeError("the stream was stopped")

    def start_with_retry(writer: DataStreamWriter):
        query = original_start(writer)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return original_start(writer)
        return query

    monkeypatch.setattr(ChangeLog, "upsert", upsert_then_fail_once)
    monkeypatch.setattr(DataStreamWriter, "start", start_with_retry)
    assert_matches_sql(
        QUERIES[name](spark, awkward_snapshot), build_query_sql(name), awkward_snapshot
    )
    assert failed_batch_ids


def test_backfill_alerts_once_per_event_regardless_of_lateness(spark, tmp_path):
    snapshot = write_snapshot(
        tmp_path, retention_policies=[make_policy(1, "gs://b/files", "day", 5, "d")]
    )
    planner = Planner.of_snapshot(spark, snapshot, LISTED_AT, ("PATH_DAY",))
    alerts = BackfillAlerts(planner, str(tmp_path / "state"))
    backfill = (1, "CREATE", "d=20260101/a", 0)
    current = (2, "CREATE", "d=20260318/a", 0)
    run_batches(
        spark,
        alerts,
        tmp_path / "inbox",
        [backfill, current],
        [backfill, (3, "CREATE", "d=20260101/b", 900)],
    )
    assert sorted(row.event_id for row in alerts.read().collect()) == [1, 3]
