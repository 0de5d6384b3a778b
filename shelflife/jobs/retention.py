"""The retention job: read a config, build and save a plan, delete expired data, and write the audit log."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.jobs.deletes import DeleteLimits
from shelflife.jobs.enforcement import enforce_plan
from shelflife.jobs.live import PolicyEntry, LivePlanner
from shelflife.operators.joins import Lookup
from shelflife.operators.unions import union_by_name
from shelflife.plans.guard import find_policies_to_review
from shelflife.plans.planner import PLAN_COLUMNS
from shelflife.session import checkpointed
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store, lister_of
from shelflife.sinks.tables import commit_once
from shelflife.sources.config import read_config

# The cutoffs and the plan are saved as one table, so a restart never sees one without the other.
_DECISIONS_SCHEMA = """policy_id bigint, unit string, route string, unit_kind string, location string,
    cutoff_week int, cutoff_time timestamp, config_name string, entry_key string, path string, status string,
    latest_week int, error_text string"""
_ENTRY_COLUMNS = [
    "policy_id",
    "config_name",
    "entry_key",
    "path",
    "route",
    "status",
    "latest_week",
    "cutoff_week",
    "cutoff_time",
    "error_text",
]


@dataclass(frozen=True)
class RetentionResult:
    """A retention run's decisions and audit log. ``audit`` is ``None`` for a dry run."""

    decisions: DataFrame
    audit: Audit | None = None

    @property
    def entries(self) -> DataFrame:
        """One row per config entry, with its route, status, cutoff and any listing error."""
        return self.decisions.filter("unit_kind = 'POLICY'").select(*_ENTRY_COLUMNS)

    @property
    def faulty_entries(self) -> DataFrame:
        """Entries that could not be fully applied, excluding those whose target is simply empty."""
        return self.entries.filter(
            "status NOT IN ('OK', 'NO_DATA') OR error_text IS NOT NULL"
        )

    @property
    def plan(self) -> DataFrame:
        """One row per entry and expired unit, with the cutoff that was applied."""
        return self.decisions.filter("unit_kind != 'POLICY'").select(
            *PLAN_COLUMNS, "cutoff_week", "cutoff_time"
        )

    @property
    def remaining(self) -> DataFrame:
        """Planned units that are still unprocessed or have only failed attempts."""
        return self.audit.unsettled(self.plan) if self.audit else self.plan


def load_entries(spark: SparkSession, config_path: str) -> list[PolicyEntry]:
    """Load a config's entries in file order. Raise ``ValueError`` if the config is invalid."""
    rows = read_config(spark, config_path).collect()
    invalid_configs = (
        [row.config_name for row in rows if row.state == "UNREADABLE"]
        if rows
        else [config_path]
    )
    if invalid_configs:
        raise ValueError(
            f"not a JSON object whose archival_list is an object: {', '.join(invalid_configs)}"
        )
    sorted_rows = sorted(
        (row for row in rows if row.state == "ENTRY"),
        key=lambda row: (row.config_name, row.position),
    )
    return [
        PolicyEntry(*(row[field] for field in PolicyEntry._fields))
        for row in sorted_rows
    ]


def _build_decisions(planner: LivePlanner, guarded: bool) -> DataFrame:
    """Return the plan plus one ``POLICY`` row per config entry."""
    cutoffs = planner.cutoffs
    plan = planner.expiries()
    if guarded:
        flagged = Lookup(find_policies_to_review(planner).select("policy_id", "reason"))
        cutoffs = flagged.join(cutoffs, ["policy_id"], "left").withColumn(
            "status", F.coalesce("reason", "status")
        )
        plan = flagged.join(plan, ["policy_id"], "left_anti")
    entries = cutoffs.join(planner.lake.errors, "target", "left").selectExpr(
        *_ENTRY_COLUMNS,
        "'POLICY' AS unit_kind",
        "concat(config_name, '#', entry_key) AS unit",
    )
    return union_by_name(plan, entries)


def run_retention(
    spark: SparkSession,
    config_path: str,
    run_time: datetime,
    *,
    store: Store | None = None,
    state_dir: str | None = None,
    dates: DataFrame | None = None,
    pace: DeleteLimits = DeleteLimits(),
    guarded: bool = False,
) -> RetentionResult:
    """Apply a JSON config as of ``run_time``. Without a ``store`` this is a dry run, which changes nothing.

    All entries are validated and the full plan is saved under ``state_dir`` before the first delete. Invalid entries
    and failed deletes are recorded in ``state_dir/audit`` and do not block other work. Runs are idempotent: calling
    again with the same config and run time resumes the saved plan, and is a no-op once the plan is complete.

    The calendar comes from the catalog table named in the config, or from the rows with that name in ``dates``. A
    ``guarded`` run deletes nothing for entries flagged by :func:`~shelflife.plans.guard.find_policies_to_review`,
    and reports the reason as the entry's status.
    """
    if store is not None and state_dir is None:
        raise ValueError(
            "a run that deletes needs a state_dir for its plan and audit trail"
        )
    entries = load_entries(spark, config_path)
    if store is None:
        return RetentionResult(
            checkpointed(
                _build_decisions(LivePlanner(spark, entries, run_time, dates), guarded)
            )
        )

    audit = Audit.of_job(spark, state_dir, run_time, guarded, *map(tuple, entries))
    plan_path = f"{state_dir}/plans/{audit.run_id}"
    if not files.exists(spark, plan_path):
        commit_once(
            _build_decisions(
                LivePlanner(spark, entries, run_time, dates, lister_of(store)), guarded
            ),
            plan_path,
        )
    result = RetentionResult(
        spark.read.schema(_DECISIONS_SCHEMA).parquet(plan_path), audit
    )

    audit.append_unsettled(
        result.decisions.filter("unit_kind = 'POLICY'").withColumnRenamed(
            "status", "outcome"
        )
    )
    enforce_plan(result.plan, store, audit, pace)
    return result
