"""Safety checks for plans that comply with their policies but look like accidental data loss."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.prefixes import PrefixIndex
from shelflife.operators.unions import union_by_name
from shelflife.plans.calendars import get_calendar_coverage
from shelflife.plans.holds import LegalHoldPlan
from shelflife.plans.manifest import MANIFEST_COLUMNS
from shelflife.plans.planner import Planner
from shelflife.plans.policies import DATASET_KEY
from shelflife.plans.survivors import get_retained_locations
from shelflife.plans.units import file_day_sql
from shelflife.session import checkpointed, run_concurrently, new_temp_dir_uri
from shelflife.sinks.tables import write_table
from shelflife.sources.notifications import OBJECT_KEY
from shelflife.sources.snapshot import Snapshot


def find_policies_to_review(planner: Planner) -> DataFrame:
    """Return the policies whose plan needs manual review, with the ``reason``.

    ``ALL_EXPIRED``: every dated unit would be deleted, as happens when loads stall under a cutoff based on run time.
    ``FUTURE_WEEK``: the cutoff was computed from a week that has not started yet.
    """
    files = planner.aged_files().selectExpr(
        *DATASET_KEY, f"{file_day_sql(planner.run_time)} AS dated"
    )
    dated_units = union_by_name(
        planner.units.select(*DATASET_KEY, "dated"), files
    ).filter("dated IS NOT NULL")
    current_weeks = get_calendar_coverage(planner.lake.dates, planner.run_time).select(
        "date_table", "current_week"
    )
    policies = planner.cutoffs.join(current_weeks, "date_table", "left").selectExpr(
        *DATASET_KEY, "policy_id", "cutoff", "latest_week > current_week AS ahead"
    )
    reason_expr = "CASE WHEN n_expired = n_units THEN 'ALL_EXPIRED' WHEN ahead THEN 'FUTURE_WEEK' END"
    return (
        planner.with_rules(dated_units.groupBy(*DATASET_KEY, "dated").count(), policies)
        .groupBy("policy_id", "route", "ahead")
        .agg(
            F.expr("sum(count) AS n_units"),
            F.expr("sum(if(dated < cutoff, count, 0)) AS n_expired"),
        )
        .selectExpr(
            "policy_id", "route", f"{reason_expr} AS reason", "n_units", "n_expired"
        )
        .filter("n_expired > 0 AND reason IS NOT NULL")
    )


def get_guarded_verdicts(
    hold_plan: LegalHoldPlan, flagged_policies: Lookup
) -> DataFrame:
    """Assign a ``verdict`` to each object in the full manifest, withholding the plan rows of ``flagged_policies``."""
    trusted_cutoffs, flagged_cutoffs = (
        flagged_policies.join(hold_plan.planner.cutoffs, ["policy_id"], how)
        for how in ("left_anti", "left_semi")
    )
    retained_locations = (
        get_retained_locations(
            hold_plan.planner.narrowed(hold_plan.free_units, trusted_cutoffs)
        )
        .select("location")
        .distinct()
    )
    verdict_expr = """CASE WHEN NOT free THEN 'LEGAL_HOLD' WHEN policy_id IS NULL THEN 'HELD_POLICY'
                      WHEN live THEN 'LIVE_TABLE' ELSE 'DELETE' END AS verdict"""
    planned_objects = hold_plan.planned_objects(
        trusted_cutoffs,
        flagged_cutoffs,
        live=PrefixIndex(retained_locations, "location"),
    )
    return planned_objects.selectExpr(
        *MANIFEST_COLUMNS, verdict_expr, "policy_id", "n_policies"
    )


def wipeout_guard(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Withhold policies that would empty their dataset or whose cutoff is based on an unexpected future week.

    Returns those policies with the reason and the number of dated units that expire. The plan is written as two
    tables: ``held_units`` for manual review, and ``guarded_plan`` with everything else.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time)
    plan = planner.plan()
    flagged_policies, plan = run_concurrently(
        spark,
        [
            lambda: checkpointed(find_policies_to_review(planner)),
            lambda: checkpointed(plan),
        ],
    )
    plan_with_reasons = lookup_join(
        plan, flagged_policies.select("policy_id", "reason"), ["policy_id"], "left"
    )
    output_dir = output_dir or new_temp_dir_uri(spark, "output")
    run_concurrently(
        spark,
        [
            lambda: write_table(
                plan_with_reasons.filter("reason IS NULL").drop("reason"),
                output_dir,
                "guarded_plan",
            ),
            lambda: write_table(
                plan_with_reasons.filter("reason IS NOT NULL"), output_dir, "held_units"
            ),
        ],
    )
    return flagged_policies


def guarded_delete_manifest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Determine what a lake-wide run can delete, accounting for legal holds, flagged policies and retained tables.

    One row per object in the unguarded manifest, with the first matching ``verdict``: ``LEGAL_HOLD`` if holds block
    every plan row that would delete it, ``HELD_POLICY`` if the guard withholds the remaining rows, ``LIVE_TABLE`` if a
    retained table or partition needs it, and otherwise ``DELETE``. Writes ``guarded_plan``, ``guarded_manifest``,
    which can be executed like the unguarded manifest, and ``withheld_objects`` for review.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time)
    hold_plan = LegalHoldPlan(planner, Snapshot(spark, data_dir).table("legal_holds"))
    flagged_policies, unblocked_rows = run_concurrently(
        spark,
        [
            lambda: Lookup(find_policies_to_review(planner).select("policy_id")),
            hold_plan.free_rows,
        ],
    )
    object_verdicts = get_guarded_verdicts(hold_plan, flagged_policies)
    output_tables = {
        "guarded_plan": flagged_policies.join(
            unblocked_rows, ["policy_id"], "left_anti"
        ),
        "guarded_manifest": object_verdicts.filter("verdict = 'DELETE'").drop(
            "verdict"
        ),
        "withheld_objects": object_verdicts.filter("verdict != 'DELETE'"),
    }
    output_dir = output_dir or new_temp_dir_uri(spark, "output")
    write_tasks = [
        partial(write_table, df, output_dir, name) for name, df in output_tables.items()
    ]
    _, deletable, withheld = run_concurrently(spark, write_tasks)
    verdicts = union_by_name(deletable.selectExpr("*", "'DELETE' AS verdict"), withheld)
    return verdicts.select(*OBJECT_KEY, "size_bytes", "verdict", "policy_id")
