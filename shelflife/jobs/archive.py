"""Archive expired week partitions before deleting them, and restore them from the archive."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflife import files
from shelflife.functions.paths import strip_prefix
from shelflife.functions.values import as_number
from shelflife.jobs.deletes import DeleteLimits, delete_locations, modification_cutoff
from shelflife.jobs.live import PolicyEntry, LivePlanner
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.session import checkpointed, run_concurrently, create_local_df
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store, lister_of
from shelflife.sources.catalog import quote_name

_WEEK_AUDIT_SCHEMA = "policy_id bigint, unit_kind string, unit string, outcome string, n_rows bigint, error_text string"
_FILE_PATH_SQL = "_metadata.file_path AS _file"
_MISMATCH_MESSAGE = "the copy does not hold all rows of the week"


class WeekCopyResult(NamedTuple):
    """Result of copying one week: source row count, whether rows were written, and whether the copy is complete."""

    n_rows: int
    written: bool
    verified: bool


def _partition_week(column: str) -> Column:
    """Parse a row's week id. It depends only on the partition column, so filters on it allow partition pruning."""
    return F.expr(as_number(f"string(`{column}`)"))


def _compute_week_checksums(df: DataFrame, column: str) -> dict[int, tuple]:
    """Return the row count and an order-independent content checksum for each week."""
    row_hash = F.xxhash64(
        *(f"`{name}`" for name in sorted(df.columns) if name != column)
    )
    week_stats = (
        df.groupBy(_partition_week(column))
        .agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)")))
        .collect()
    )
    return {week: (n_rows, checksum) for week, n_rows, checksum in week_stats}


def copy_weeks(
    source: DataFrame,
    read: Callable[[], DataFrame],
    append: Callable[[DataFrame], None],
    column: str,
) -> dict[int, WeekCopyResult]:
    """Copy missing rows and verify that the destination has each row at least as many times as ``source`` does.

    ``read`` reloads the same weeks from the destination and ``append`` writes rows to it. Weeks missing from the
    destination are copied without a shuffle. Weeks that differ, after an interrupted copy or delete or because of
    late-arriving data, receive only the missing rows, so the copy is idempotent.
    """

    def find_missing_rows(weeks: list[int]) -> DataFrame:
        week_filter = _partition_week(column).isin(weeks)
        return source.filter(week_filter).exceptAll(
            read().filter(week_filter).select(*source.columns)
        )

    source_stats, dest_stats_before = run_concurrently(
        source.sparkSession,
        [
            lambda: _compute_week_checksums(source, column),
            lambda: _compute_week_checksums(read(), column),
        ],
    )
    missing_weeks = [week for week in source_stats if week not in dest_stats_before]
    partial_weeks = [
        week
        for week in source_stats
        if week in dest_stats_before and dest_stats_before[week] != source_stats[week]
    ]
    dest_stats_after = dest_stats_before
    if missing_weeks or partial_weeks:
        append(
            source.filter(_partition_week(column).isin(missing_weeks)).unionByName(
                find_missing_rows(partial_weeks)
            )
        )
        dest_stats_after = _compute_week_checksums(read(), column)
    mismatched_weeks = [
        week
        for week in source_stats
        if dest_stats_after.get(week) != source_stats[week]
    ]
    incomplete_weeks = (
        _compute_week_checksums(find_missing_rows(mismatched_weeks), column)
        if mismatched_weeks
        else {}
    )
    return {
        week: WeekCopyResult(
            n_rows,
            dest_stats_after.get(week) != dest_stats_before.get(week),
            week not in incomplete_weeks,
        )
        for week, (n_rows, _) in source_stats.items()
    }


def _record_week_outcomes(
    audit: Audit,
    destination: str,
    column: str,
    copy_results: dict[int, WeekCopyResult],
    outcome: str,
) -> None:
    records = []
    for week, result in copy_results.items():
        unit = (0, "WEEK", f"{destination}/{column}={week}")
        if not result.verified:
            records.append((*unit, "FAILED", result.n_rows, _MISMATCH_MESSAGE))
        elif result.written:
            records.append((*unit, outcome, result.n_rows, None))
    if records:
        audit.append(
            create_local_df(audit.spark, records, _WEEK_AUDIT_SCHEMA).coalesce(1)
        )


def _build_week_planner(
    spark: SparkSession,
    entry: PolicyEntry,
    route: str,
    run_time: datetime,
    dates: DataFrame | None,
    store: Store | None,
) -> LivePlanner:
    planner = LivePlanner(spark, [entry], run_time, dates, lister_of(store))
    if planner.routes != (route,):
        raise ValueError(f"not a valid {route} entry: {entry}")
    return planner


def _expired_files(planner: LivePlanner) -> DataFrame:
    """List the files in expired weeks with their ``folder``. Success markers and checksums are treated as metadata."""
    expired = planner.verdicts(planner.units).filter("expired")
    weeks = expired.selectExpr("target", "location AS folder", "week_id", "cutoff_week")
    listed_files = planner.lake.objects.filter("NOT endswith(uri, '/')").select(
        "uri", "size_bytes", "time_created"
    )
    # Map each .crc sidecar to the file it checks, so both are kept or deleted together.
    subject_sql = r"regexp_replace(uri, r'/\.([^/]+)\.crc\z', '/$1') AS subject"
    return join_on_ancestor(listed_files, weeks, "folder").selectExpr(
        "*", subject_sql, "endswith(subject, '/_SUCCESS') AS is_marker"
    )


class _ArchiveMirror:
    """Pairs the ``week_dirs`` under ``target`` with the same relative paths under ``archive``.

    All partition columns are read as strings to preserve values like 007. Once a week's source files are deleted,
    its archived files are marked as sealed and excluded from later comparisons with the source. Otherwise a
    late-arriving row identical to an archived one would be deleted without being copied.
    """

    def __init__(
        self,
        audit: Audit,
        target: str,
        week_dirs: list[str],
        sample_file: str,
        archive: str,
    ):
        self._spark = audit.spark
        self._sealed = f"{audit.state_dir}/sealed_files"
        self._target = target
        self._folders = week_dirs
        self._archive = archive
        inferred_df = self._spark.read.option("basePath", target).parquet(
            *self._stored(week_dirs), mergeSchema=True
        )
        segments = sample_file.removeprefix(target).split("/")[:-1]
        self._levels = [
            unquote(segment.partition("=")[0]) for segment in segments if "=" in segment
        ]
        partition_fields = [StructField(name, StringType()) for name in self._levels]
        self._schema = StructType(
            [*inferred_df.drop(*self._levels).schema, *partition_fields]
        )
        self.originals = self._open(target, week_dirs)

    def _stored(self, week_dirs: list[str]) -> list[str]:
        return [
            files.escape_glob(week_dir)
            for week_dir in week_dirs
            if files.exists(self._spark, week_dir)
        ]

    def _open(self, base_path: str, week_dirs: list[str]) -> DataFrame | None:
        paths = self._stored(
            [base_path + week_dir.removeprefix(self._target) for week_dir in week_dirs]
        )
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*paths)
            if paths
            else None
        )

    def unsealed_copies(self) -> DataFrame:
        archived_df = self._open(self._archive, self._folders)
        if archived_df is None:
            return self.originals.limit(0)
        if not files.exists(self._spark, self._sealed):
            return archived_df
        sealed_files = self._spark.read.schema("_file string").parquet(self._sealed)
        return (
            archived_df.selectExpr("*", _FILE_PATH_SQL)
            .join(sealed_files, "_file", "left_anti")
            .drop("_file")
        )

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*self._levels).parquet(self._archive)

    def seal(self, week_dirs: list[str]) -> None:
        if (archived_df := self._open(self._archive, week_dirs)) is not None:
            archived_df.selectExpr(_FILE_PATH_SQL).distinct().write.parquet(
                self._sealed, "append"
            )


def _delete_verified_files(
    listed_files: DataFrame,
    read: DataFrame,
    verified_weeks: list[int],
    store: Store,
    pace: DeleteLimits,
) -> DataFrame:
    """Delete the listed files in ``verified_weeks`` that were ``read``, and return one audit record per directory."""
    flagged_files = checkpointed(
        listed_files.join(
            read.selectExpr("subject", "true AS copied"), "subject", "left"
        ).withColumn(
            "verified",
            F.col("week_id").isin(verified_weeks)
            & F.expr("is_marker OR copied IS NOT NULL"),
        )
    )
    files_to_delete = flagged_files.filter("verified").selectExpr(
        "folder",
        "cutoff_week",
        "'FILE' AS unit_kind",
        "uri AS location",
        modification_cutoff("time_created"),
    )
    unverified = flagged_files.filter("NOT verified AND NOT is_marker").selectExpr(
        "folder",
        "cutoff_week",
        "'FAILED' AS outcome",
        "concat('there is no verified copy of ', uri) AS error_text",
    )
    outcome_sql = """CASE WHEN any(outcome = 'FAILED') THEN 'FAILED' WHEN any(outcome = 'REWRITTEN') THEN 'REWRITTEN'
                      ELSE 'DELETED' END AS outcome"""
    return (
        union_by_name(delete_locations(files_to_delete, store, pace), unverified)
        .groupBy(F.expr("folder AS location"), "cutoff_week")
        .agg(
            F.expr(outcome_sql),
            F.expr("sum(bytes_freed) AS bytes_freed"),
            F.expr("max(error_text) AS error_text"),
        )
        .selectExpr("*", "0L AS policy_id", "'FOLDER' AS unit_kind", "location AS unit")
    )


def archive_expired_weeks(
    entry: PolicyEntry,
    archive: str,
    run_time: datetime,
    store: Store,
    audit: Audit,
    dates: DataFrame | None = None,
    pace: DeleteLimits = DeleteLimits(),
) -> None:
    """Copy the expired week partitions of a Parquet directory to ``archive``, then delete the verified source files.

    The archive preserves the partition layout and values exactly. A file is deleted only if it was listed before the
    copy, was read by it and has not changed since; files that arrive mid-run are left for the next run. A week
    containing a file with no verified copy is recorded as ``FAILED``. Directories are emptied but never removed.
    """
    spark, column = audit.spark, entry.partition_col
    planner = _build_week_planner(spark, entry, "PATH_WEEK", run_time, dates, store)
    outer, inner = sorted(
        f"{files.qualify_path(spark, path).rstrip('/')}/"
        for path in (entry.path, archive)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"the archive must lie apart from the folder, or it would be deleted with it: {archive}"
        )
    listed_files = checkpointed(_expired_files(planner))
    is_data_file = f"size_bytes > 0 AND {strip_prefix('uri', 'folder')} NOT RLIKE '/[_.][^/=]*(/|$)'"
    week_dirs = [
        week_dir
        for (week_dir,) in listed_files.filter(is_data_file)
        .select("folder")
        .distinct()
        .collect()
    ]
    if not week_dirs:
        if not listed_files.isEmpty():
            audit.append(_delete_verified_files(listed_files, [], [], store, pace))
        return
    sample_file = listed_files.filter(is_data_file).first()
    mirror = _ArchiveMirror(
        audit,
        sample_file.target,
        week_dirs,
        sample_file.uri,
        files.qualify_path(spark, archive),
    )
    copy_results = copy_weeks(
        mirror.originals, mirror.unsealed_copies, mirror.append, column
    )
    _record_week_outcomes(audit, archive, column, copy_results, "ARCHIVED")
    verified_weeks = [week for week, result in copy_results.items() if result.verified]
    uris = [
        (unquote(files.normalize_uri(uri)),) for uri in mirror.originals.inputFiles()
    ]
    input_files = create_local_df(spark, uris, "subject string")
    records = checkpointed(
        _delete_verified_files(listed_files, input_files, verified_weeks, store, pace)
    )
    audit.append(records)
    # A file that arrived between the listing and the copy is archived but not deleted, so its week is still pending.
    pending_files = join_on_ancestor(
        input_files.join(listed_files, "subject", "left_anti"),
        records,
        "location",
        "subject",
    )
    completed_dirs = (
        records.filter("outcome = 'DELETED'")
        .select("location")
        .subtract(pending_files.select("location"))
    )
    mirror.seal([week_dir for (week_dir,) in completed_dirs.collect()])


def restore_retained_weeks(
    entry: PolicyEntry,
    archive: str,
    run_time: datetime,
    audit: Audit,
    dates: DataFrame | None = None,
) -> None:
    """Restore all archived weeks within the entry's current retention period to its week-partitioned table.

    The archive is not modified. Raises ``RuntimeError`` if any of their rows are missing from the table afterwards.
    """
    spark = audit.spark
    policy = (
        _build_week_planner(spark, entry, "TABLE_WEEK", run_time, dates, store=None)
        .cutoffs_alone()
        .first()
    )
    table = quote_name(policy.target)
    column = entry.partition_col
    is_retained = _partition_week(column) >= (policy.cutoff_week or 0)
    schema = spark.table(table).schema
    source = (
        spark.read.schema(schema)
        .parquet(archive)
        .filter(is_retained)
        .select(*schema.names)
    )
    archived_weeks = [
        week for (week,) in source.select(_partition_week(column)).distinct().collect()
    ]
    copy_results = copy_weeks(
        source,
        read=lambda: spark.table(table).filter(
            _partition_week(column).isin(archived_weeks)
        ),
        append=lambda df: df.write.insertInto(table),
        column=column,
    )
    _record_week_outcomes(audit, policy.target, column, copy_results, "RESTORED")
    if not all(result.verified for result in copy_results.values()):
        raise RuntimeError(f"{policy.target}: {_MISMATCH_MESSAGE}")
