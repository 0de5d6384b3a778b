"""Retention cutoffs: the oldest week or timestamp that a policy retains. Anything strictly older expires.

Week routes compute the cutoff relative to the latest week in the data, so nothing more expires when loads stall.
All other routes compute it relative to the run time. A null cutoff expires nothing.

A policy's ``cutoff`` and a unit's ``dated`` value are both numeric, so that one comparison works for every route:
a week id on week routes, and epoch microseconds on the others.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.clock import MICROS_PER_DAY, to_utc, to_epoch_micros
from shelflife.plans.calendars import get_week_lists
from shelflife.plans.policies import DATASET_KEY, WEEK_ROUTES, route_in

IS_EXPIRED = "coalesce(dated < cutoff, false)"


def with_clock_cutoffs(policies: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``cutoff`` and the equivalent ``cutoff_date`` and ``cutoff_time`` for routes based on the run time.

    File cutoffs use the exact run time; partition and table cutoffs use midnight of the run date.
    """
    run_date = to_utc(run_time).date()
    reference_time_expr = f"if(route = 'AGED_FILES', {to_epoch_micros(run_time)}L, {to_epoch_micros(datetime.combine(run_date, time.min))}L)"
    retention_days_expr = f"CASE WHEN NOT {route_in(*WEEK_ROUTES)} THEN kept_days END"
    cutoff_expr = f"{reference_time_expr} - {retention_days_expr} * {MICROS_PER_DAY}"
    return policies.selectExpr(
        "*",
        f"{cutoff_expr} AS cutoff",
        f"date_sub(DATE '{run_date}', {retention_days_expr}) AS cutoff_date",
        f"timestamp_micros({cutoff_expr}) AS cutoff_time",
    )


def with_latest_week(policies: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``latest_week``, the maximum ``week_id`` among the units of each policy's dataset."""
    latest_weeks = units.groupBy(*DATASET_KEY).agg(
        F.expr("max(week_id) AS latest_week")
    )
    return policies.join(latest_weeks, DATASET_KEY, "left")


def with_week_cutoffs(policies: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``cutoff_week``, which is ``duration - 1`` weeks before ``latest_week`` in the policy's calendar.

    If a week route has no such week, ``status`` gives the reason: ``NO_DATA``, ``OFF_CALENDAR`` or ``SHORT_HISTORY``.
    """
    status_expr = f"""CASE
        WHEN status != 'OK' OR NOT {route_in(*WEEK_ROUTES)} THEN status
        WHEN latest_week IS NULL THEN 'NO_DATA'
        WHEN place IS NULL THEN 'OFF_CALENDAR'
        WHEN place + duration - 1 > size(weeks) THEN 'SHORT_HISTORY'
        ELSE 'OK' END"""
    return (
        policies.join(get_week_lists(dates), "date_table", "left")
        .selectExpr("*", "int(nullif(array_position(weeks, latest_week), 0)) AS place")
        .selectExpr(
            "* EXCEPT (status, weeks, place)",
            f"{status_expr} AS status",
            "try_element_at(weeks, place + duration - 1) AS cutoff_week",
        )
    )


def get_strictest_cutoffs(cutoffs: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest ``cutoff`` per dataset and ``group_cols``. It expires everything that earlier cutoffs do."""
    return cutoffs.groupBy(*DATASET_KEY, *group_cols).agg(
        F.expr("max(cutoff) AS cutoff")
    )


def build_expiry_bands(cutoffs: DataFrame) -> DataFrame:
    """Build each dataset's expiry bands: the intervals ``[since, cutoff)`` between consecutive distinct cutoffs.

    All units dated within a band are expired by the same ``n_policies`` policies, the lowest being ``policy_id``.
    A unit falls in at most one band of its dataset, however many policies target that dataset. ``band_id`` and
    ``dataset_id`` are surrogate keys. The window runs over distinct cutoffs, so it has at most one row per day or week.
    """
    window_clause = f"OVER (PARTITION BY {', '.join(DATASET_KEY)} ORDER BY cutoff DESC)"
    return (
        cutoffs.filter("cutoff IS NOT NULL")
        .groupBy(*DATASET_KEY, "cutoff")
        .agg(F.expr("min(policy_id) AS band_id"), F.expr("count(*) AS n_policies"))
        .selectExpr(
            *DATASET_KEY,
            f"lead(cutoff) {window_clause} AS since",
            "cutoff",
            "band_id",
            f"first(band_id) {window_clause} AS dataset_id",
            f"min(band_id) {window_clause} AS policy_id",
            f"sum(n_policies) {window_clause} AS n_policies",
        )
    )
