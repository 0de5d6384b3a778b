"""Command-line interface for applying retention configs, running other jobs and querying snapshots."""

import argparse
import inspect
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.clock import RUN_TIME_ENV_VAR, to_utc, run_stamp
from shelflife.jobs.archive import archive_expired_weeks, restore_retained_weeks
from shelflife.jobs.conformance import check_store
from shelflife.jobs.deletes import DeleteLimits
from shelflife.jobs.lake_run import execute_manifest
from shelflife.jobs.live import PolicyEntry
from shelflife.jobs.retention import run_retention
from shelflife.jobs.rows import expire_rows
from shelflife.queries import QUERIES
from shelflife.session import build_session
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store
from shelflife.sinks.tables import write_table
from shelflife.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 40
EXIT_NEEDS_ATTENTION = 1


def _create_session(options: Namespace) -> SparkSession:
    logger.info(
        "run time %s; pass it as --run-time to repeat or finish this run",
        options.run_time.isoformat(),
    )
    return build_session(
        {"spark.sql.catalogImplementation": "hive"} if options.hive else {}
    )


def _load_store(options: Namespace) -> Store | None:
    return pkgutil.resolve_name(options.store)() if options.store else None


def _create_audit(options: Namespace) -> Audit:
    return Audit.of_job(
        _create_session(options),
        options.state_dir,
        options.run_time,
        options.command,
        options.target,
    )


def _build_week_entry(options: Namespace) -> PolicyEntry:
    return PolicyEntry(
        options.target, "week", str(options.weeks), options.column, options.calendar
    )


def _show_preview(df: DataFrame, n_rows: int = PREVIEW_ROWS) -> None:
    """Print the first ``n_rows`` rows. Spark notes any omitted rows; ``--output`` writes the full result."""
    df.show(n_rows, truncate=False)


def _report_outcomes(audit: Audit) -> int:
    counts = dict(audit.last_records().groupBy("outcome").count().collect())
    print(
        ", ".join(f"{count} {outcome}" for outcome, count in sorted(counts.items()))
        or "nothing to do"
    )
    return EXIT_NEEDS_ATTENTION if "FAILED" in counts else 0


def _run(options: Namespace) -> int:
    """Apply a config. Without --store this is a dry run."""
    if options.store and not options.state_dir:
        raise SystemExit("--store needs --state-dir")
    result = run_retention(
        _create_session(options),
        options.config,
        options.run_time,
        store=_load_store(options),
        state_dir=options.state_dir,
        pace=DeleteLimits(tasks=options.tasks),
        guarded=options.guarded,
    )
    _show_preview(
        result.entries.orderBy("policy_id").drop("config_name"), result.entries.count()
    )
    _show_preview(result.plan)
    if options.output:
        write_table(result.entries, options.output, "entries")
        write_table(result.plan, options.output, "plan")
    n_faulty = result.faulty_entries.count()
    n_remaining = result.remaining.count()
    summary = (
        f"{n_remaining} units could not be deleted"
        if options.store
        else f"dry run: {n_remaining} units would be deleted"
    )
    print(f"{summary}; {n_faulty} entries need attention")
    return EXIT_NEEDS_ATTENTION if n_faulty or (options.store and n_remaining) else 0


def _execute(options: Namespace) -> int:
    """Delete the objects listed in a stored manifest."""
    audit = _create_audit(options)
    execute_manifest(
        audit.spark.read.parquet(options.target),
        _load_store(options),
        audit,
        DeleteLimits(tasks=options.tasks),
    )
    return _report_outcomes(audit)


def _archive(options: Namespace) -> int:
    """Move the expired week partitions of a Parquet directory to an archive."""
    audit = _create_audit(options)
    limits = DeleteLimits(tasks=options.tasks)
    archive_expired_weeks(
        _build_week_entry(options),
        options.archive,
        options.run_time,
        _load_store(options),
        audit,
        pace=limits,
    )
    return _report_outcomes(audit)


def _restore_weeks(options: Namespace) -> int:
    """Restore a table's archived weeks that fall within an extended retention period."""
    audit = _create_audit(options)
    restore_retained_weeks(
        _build_week_entry(options), options.archive, options.run_time, audit
    )
    return _report_outcomes(audit)


def _expire_rows(options: Namespace) -> int:
    """Delete expired rows from an unpartitioned table."""
    audit = _create_audit(options)
    cutoff = options.run_time - timedelta(days=options.days)
    n_rows = expire_rows(
        options.target,
        options.column,
        cutoff,
        _load_store(options),
        audit,
        DeleteLimits(tasks=options.tasks),
    )
    print(f"{n_rows} rows removed")
    return _report_outcomes(audit)


def _check_store(options: Namespace) -> int:
    """Validate a store against placeholders for a snapshot's objects before using it on real data."""
    objects = Snapshot(_create_session(options), options.snapshot).objects
    checks = check_store(_load_store(options), options.folder, objects)
    _show_preview(checks)
    return 0 if checks.filter("NOT passed").isEmpty() else EXIT_NEEDS_ATTENTION


def _run_query(options: Namespace) -> int:
    """Run a query over a snapshot."""
    query = QUERIES[options.name]
    available_kwargs = {"run_time": options.run_time, "output_dir": options.output}
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(_create_session(options), options.snapshot, **kwargs)
    if options.output:
        result = write_table(result, options.output, options.name)
    _show_preview(result)
    return 0


def _list_queries(options: Namespace) -> int:
    """List all queries with a one-line summary, or describe a single query."""
    summaries = (
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    print(
        inspect.getdoc(QUERIES[options.name]) if options.name else "\n".join(summaries)
    )
    return 0


def _print_run_stamp(options: Namespace) -> int:
    """Print the yyMMdd stamp used to label a run."""
    print(run_stamp(options.run_time))
    return 0


def _parse_utc_timestamp(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _add_store_arguments(
    parser: argparse.ArgumentParser, required: bool = True
) -> None:
    parser.add_argument(
        "--store",
        required=required,
        metavar="MODULE:NAME",
        help="a callable that returns the store",
    )
    parser.add_argument(
        "--state-dir",
        required=required,
        help="where plans and the audit trail are kept",
    )
    parser.add_argument(
        "--tasks",
        type=_parse_positive_int,
        help="how many tasks may delete at the same time",
    )


def _add_week_arguments(parser: argparse.ArgumentParser, target_kind: str) -> None:
    parser.add_argument(
        "target", metavar=target_kind, help=f"the week-partitioned {target_kind}"
    )
    parser.add_argument("archive", help="the folder that holds its archived weeks")
    parser.add_argument("--column", required=True, help="the partition column")
    parser.add_argument(
        "--weeks",
        required=True,
        type=_parse_positive_int,
        help="how many weeks are kept",
    )
    parser.add_argument("--calendar", required=True, help="the table of fiscal dates")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflife", description="Data retention for a lake and its catalog."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    common = argparse.ArgumentParser(add_help=False)
    default_run_time = os.environ.get(RUN_TIME_ENV_VAR) or datetime.now(UTC).replace(
        microsecond=0
    )
    common.add_argument(
        "--run-time",
        type=_parse_utc_timestamp,
        default=default_run_time,
        help="an ISO time, in UTC unless it names a zone",
    )
    common.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )

    def add_command(
        name: str, handler: Callable[[Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "config", help="a JSON config file, or a folder or glob of them"
    )
    run_parser.add_argument(
        "--guarded",
        action="store_true",
        help="hold back entries whose plan looks like an accident",
    )
    run_parser.add_argument(
        "--output", help="a folder in which to write the entries and the plan as tables"
    )
    _add_store_arguments(run_parser, required=False)

    execute_parser = add_command("execute", _execute)
    execute_parser.add_argument(
        "target", metavar="manifest", help="a plain, guarded or rechecked manifest"
    )
    _add_store_arguments(execute_parser)

    archive_parser = add_command("archive", _archive)
    _add_week_arguments(archive_parser, "folder")
    _add_store_arguments(archive_parser)

    restore_parser = add_command("restore", _restore_weeks)
    _add_week_arguments(restore_parser, "table")
    restore_parser.add_argument(
        "--state-dir", required=True, help="where the audit trail is kept"
    )

    expire_parser = add_command("expire-rows", _expire_rows)
    expire_parser.add_argument(
        "target", metavar="table", help="an unpartitioned Parquet or ORC table"
    )
    expire_parser.add_argument(
        "--column", required=True, help="the timestamp column that gives a row its age"
    )
    expire_parser.add_argument(
        "--days", required=True, type=_parse_positive_int, help="how many days are kept"
    )
    _add_store_arguments(expire_parser)

    check_parser = add_command("check-store", _check_store)
    check_parser.add_argument(
        "snapshot", help="the folder of Parquet tables whose object names are tried"
    )
    check_parser.add_argument(
        "folder",
        help="a scratch folder in which the store may delete; a new one is made inside it",
    )
    check_parser.add_argument(
        "--store",
        required=True,
        metavar="MODULE:NAME",
        help="a callable that returns the store",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument("snapshot", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="a folder for the result and for the other tables that the query writes",
    )

    add_command("list", _list_queries).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="name", help="a query to describe"
    )
    add_command("stamp", _print_run_stamp)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code. Faulty entries and failed deletes return 1 after all other work is done."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflife").setLevel(logging.INFO)
    return options.handler(options)
