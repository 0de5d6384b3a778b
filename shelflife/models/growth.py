"""Linear forecast of the bytes ingested into each bucket."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import (
    MICROS_PER_DAY,
    to_utc,
    timestamp_literal,
    to_epoch_micros,
    resolve_run_time,
)
from shelflife.sources.notifications import OBJECT_KEY
from shelflife.sources.snapshot import Snapshot


def forecast_intake(
    objects_df: DataFrame,
    run_time: datetime,
    history_weeks: int = 12,
    horizon_weeks: int = 15,
) -> DataFrame:
    """Fit a least-squares trend per bucket to the bytes created in the last ``history_weeks`` full UTC weeks.

    ``forecast_bytes`` sums the trend over the next ``horizon_weeks`` weeks, clamping negative weeks to zero. Weeks are
    evenly spaced and an empty week contributes nothing to either sum, so the closed-form fit needs no gap filling.
    """
    run_date = to_utc(run_time).date()
    end = datetime.combine(run_date - timedelta(days=run_date.weekday()), time.min)
    start = end - timedelta(weeks=history_weeks)
    week_index_sql = f"(unix_micros(time_created) - {to_epoch_micros(start)}) DIV {7 * MICROS_PER_DAY}"
    mean_week = (history_weeks - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(history_weeks))
    return (
        objects_df.filter(
            f"time_created >= {timestamp_literal(start)} AND time_created < {timestamp_literal(end)}"
        )
        .select(*OBJECT_KEY, "size_bytes", "time_created")
        .distinct()
        .groupBy("bucket_name")
        .agg(
            F.expr("sum(size_bytes) AS observed_bytes"),
            F.expr(
                f"double(sum((int({week_index_sql}) - {mean_week}BD) * size_bytes)) / {sum_of_squares}D AS slope"
            ),
        )
        .selectExpr(
            "*", f"observed_bytes / {history_weeks} - slope * {mean_week}D AS intercept"
        )
        .selectExpr(
            "*",
            f"""aggregate(sequence({history_weeks}, {history_weeks + horizon_weeks - 1}), 0D,
                          (total, week) -> total + greatest(intercept + slope * week, 0D)) AS forecast_bytes""",
        )
    )


def storage_growth_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Forecast the bytes ingested into each bucket over the next 15 weeks, a typical retention window.

    Returns one row per bucket that received data in the last twelve full weeks, with the linear fit for those weeks.
    """
    return forecast_intake(
        Snapshot(spark, data_dir).objects, resolve_run_time(run_time)
    )
