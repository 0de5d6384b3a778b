"""Fiscal calendars. Years have 52 or 53 weeks, so week offsets use calendar position, never week id arithmetic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import to_utc, resolve_run_time
from shelflife.functions.values import as_iso_date
from shelflife.sources.snapshot import Snapshot

_DAY_EXPR = f"{as_iso_date('date_short_name')} AS day"


def get_week_lists(dates: DataFrame) -> DataFrame:
    """Collect the distinct ``weeks`` of each ``date_table``, newest first. A century has only about 5,200."""
    return dates.groupBy("date_table").agg(
        F.expr("sort_array(collect_set(fis_week_id), false) AS weeks")
    )


def rank_weeks(dates: DataFrame) -> DataFrame:
    """Return the weeks of each calendar with their rank (1 is the newest) and date range."""
    return (
        dates.filter("fis_week_id IS NOT NULL")
        .selectExpr("*", _DAY_EXPR)
        .groupBy("date_table", "fis_week_id")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(DISTINCT day) AS n_days"),
        )
        .selectExpr(
            "date_table",
            "fis_week_id",
            "row_number() OVER (PARTITION BY date_table ORDER BY fis_week_id DESC) AS week_rank",
            "first_day",
            "last_day",
            "n_days",
        )
    )


def get_calendar_coverage(dates: DataFrame, run_time: datetime) -> DataFrame:
    """Return each calendar's latest date and week, the week of the run date, and the number of missing days."""
    return (
        dates.selectExpr("*", _DAY_EXPR)
        .groupBy("date_table")
        .agg(
            F.expr("max(day) AS latest_date"),
            F.expr("max(fis_week_id) AS latest_week"),
            F.expr(
                f"max(CASE WHEN day = DATE '{to_utc(run_time).date()}' THEN fis_week_id END) AS current_week"
            ),
            F.expr(
                "datediff(max(day), min(day)) + 1 - count(DISTINCT day) AS missing_days"
            ),
        )
    )


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the weeks of every fiscal calendar from newest to oldest.

    Returns one row per calendar and week, with its date range. Week cutoffs are offsets in this ordering.
    """
    return rank_weeks(Snapshot(spark, data_dir).dates)


def calendar_latest(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report calendar coverage; a calendar that ends before the data does silently disables week policies.

    Returns one row per calendar, with its latest date and week, the week of the run date, and the missing day count.
    """
    return get_calendar_coverage(
        Snapshot(spark, data_dir).dates, resolve_run_time(run_time)
    )
