"""Reports for tuning retention durations: what-if analysis, deletion forecasts and minimum safe durations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals, sum_columns
from shelflife.functions.clock import (
    ceil_days_between,
    to_utc,
    timestamp_literal,
    utc_date,
)
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import with_latest_week, with_week_cutoffs
from shelflife.plans.planner import Planner
from shelflife.plans.policies import (
    DATASET_KEY,
    FOLDER_ROUTES,
    PERIOD_DAYS,
    get_datasets,
)
from shelflife.plans.units import with_folder, with_period
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot

TRIAL_DURATIONS = (1, 2, 4, 8, 15, 26, 52, 90)
_CLOCK_FOLDER_ROUTES = ("PATH_DAY", "AGED_FILES")


def build_age_profile(planner: Planner) -> DataFrame:
    """Aggregate each governed folder's object count and bytes by ``week_id``, or by ``age_days`` at the run time.

    Under a time-based policy, an object expires if and only if ``age_days`` exceeds the retention in days. Any
    duration can therefore be evaluated against this small aggregate without rescanning the object listing.
    """
    objects = planner.lake.objects.select("uri", "size_bytes", "time_created")
    governed_objects = join_on_ancestor(
        objects, get_datasets(planner.policies, *FOLDER_ROUTES), "target"
    ).distinct()
    file_age = ceil_days_between("time_created", timestamp_literal(planner.run_time))
    folder_age = f"datediff(DATE '{to_utc(planner.run_time).date()}', part_date)"
    return with_period(
        with_folder(governed_objects)
        .groupBy(
            *DATASET_KEY,
            "part_value",
            F.expr(f"CASE WHEN route = 'AGED_FILES' THEN {file_age} END AS file_age"),
        )
        .agg(*object_totals())
    ).selectExpr(
        *DATASET_KEY,
        "week_id",
        f"coalesce(file_age, {folder_age}) AS age_days",
        "n_objects",
        "n_bytes",
    )


def sweep_durations(
    planner: Planner, durations: Sequence[int] = TRIAL_DURATIONS
) -> DataFrame:
    """Compute the objects and bytes each folder policy would delete in isolation for each of ``durations``."""
    profile = checkpointed(build_age_profile(planner))
    trials = with_week_cutoffs(
        with_latest_week(planner.policies, profile).withColumn(
            "duration", F.explode(F.lit(list(durations)))
        ),
        planner.lake.dates,
    ).selectExpr(
        *DATASET_KEY,
        "policy_id",
        "duration AS trial_duration",
        "cutoff_week",
        f"duration * {PERIOD_DAYS} AS kept_days",
    )
    expired = lookup_join(profile, trials, DATASET_KEY).filter(
        "week_id < cutoff_week OR age_days > kept_days"
    )
    all_trials = planner.policies.select(
        "policy_id", F.explode(F.lit(list(durations))).alias("trial_duration")
    )
    return (
        union_by_name(expired, all_trials)
        .groupBy("policy_id", "trial_duration")
        .agg(*sum_columns("n_objects", "n_bytes"))
    )


def forecast_deletions(planner: Planner) -> DataFrame:
    """Forecast the deletions and remaining bytes of each upcoming daily run, per time-based folder policy."""
    policies = planner.policies.select(*DATASET_KEY, "policy_id", "kept_days")
    days_until_expiry = (
        "CASE WHEN age_days > kept_days THEN 0 ELSE int(kept_days - age_days + 1) END"
    )
    # The window has one row per day, not per object. Data that never expires has a null run date, treated as latest.
    remaining_bytes = """sum(n_bytes) OVER (PARTITION BY policy_id ORDER BY run_date DESC NULLS FIRST
                                        ROWS UNBOUNDED PRECEDING) - n_bytes"""
    return (
        lookup_join(build_age_profile(planner), policies, DATASET_KEY)
        .groupBy(
            "policy_id",
            F.expr(
                f"date_add(DATE '{to_utc(planner.run_time).date()}', {days_until_expiry}) AS run_date"
            ),
        )
        .agg(*sum_columns("n_objects", "n_bytes"))
        .selectExpr("*", f"{remaining_bytes} AS bytes_left")
        .filter("run_date IS NOT NULL")
    )


def _age_days_sql(as_of: str) -> str:
    """Return SQL for an object's age in days: the minimum time-based retention that keeps it in a run at ``as_of``."""
    return f"if(route = 'AGED_FILES', {ceil_days_between('time_created', as_of)}, datediff({utc_date(as_of)}, part_date))"


def compute_safe_durations(planner: Planner, reads: DataFrame) -> DataFrame:
    """Compute, per time-based folder policy, the shortest duration that covers all reads of data with a known age.

    The age is always known in a date partition. A file's age is known only while the version that was read is still
    listed; other file reads are counted in ``n_undated_reads``. Objects and reads are unioned and aggregated rather
    than joined, so a frequently read object shuffles only one row per task. The window has one row per day of age.
    """
    listed_objects = planner.lake.objects.select("uri", "size_bytes", "time_created")
    distinct_reads = reads.select("uri", "read_id", "read_at").distinct()
    object_stats = (
        join_on_ancestor(
            union_by_name(listed_objects, distinct_reads),
            get_datasets(planner.policies),
            "target",
        )
        .groupBy(*DATASET_KEY, "uri")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("size_bytes", "time_created", "read_at")
            ),
            F.expr("count(read_id) AS n_reads"),
        )
    )
    is_undated = (
        "route = 'AGED_FILES' AND (size_bytes IS NULL OR read_at < time_created)"
    )
    dataset_window = f"OVER (PARTITION BY {', '.join(DATASET_KEY)})"
    profile = (
        with_period(with_folder(object_stats))
        .groupBy(
            *DATASET_KEY,
            F.expr(f"{_age_days_sql(timestamp_literal(planner.run_time))} AS age_days"),
        )
        .agg(
            F.expr("count(size_bytes) AS n_objects"),
            F.expr("coalesce(sum(size_bytes), 0) AS n_bytes"),
            F.expr(
                f"max(if({is_undated}, NULL, {_age_days_sql('read_at')})) AS read_days"
            ),
            F.expr(f"sum(if({is_undated}, n_reads, 0)) AS n_undated"),
        )
        .selectExpr(
            "*",
            f"int(max(read_days) {dataset_window}) AS oldest_read_days",
            f"sum(n_undated) {dataset_window} AS n_undated_reads",
        )
        .filter("oldest_read_days IS NOT NULL OR n_undated_reads > 0")
    )
    policies = planner.policies.select(
        *DATASET_KEY, "policy_id", "archival_cadence", "duration", "kept_days"
    )
    is_reclaimable = (
        f"age_days > safe_duration * {PERIOD_DAYS} AND age_days <= kept_days"
    )
    return (
        planner.with_rules(profile, policies)
        .selectExpr(
            "*",
            f"int(if(oldest_read_days < 1, 1, ceil(oldest_read_days / {PERIOD_DAYS}))) AS safe_duration",
        )
        .groupBy(
            "policy_id",
            "duration",
            "oldest_read_days",
            "safe_duration",
            "n_undated_reads",
        )
        .agg(
            *(
                F.expr(f"sum(if({is_reclaimable}, {measure}, 0)) AS {measure}")
                for measure in ("n_objects", "n_bytes")
            )
        )
    )


def compute_row_impact(
    weeks_by_dataset: dict[str, DataFrame], trials: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count the weeks and rows that trial week-based policies would expire in unpartitioned tables.

    ``weeks_by_dataset`` maps each table to its rows, which need a ``week_id``. ``trials`` has ``policy_id``,
    ``dataset``, ``duration`` and ``date_table`` (the calendar to use). Each table is scanned once for all trials.
    """
    all_rows = union_by_name(
        *(
            df.select(F.lit(name).alias("dataset"), "week_id")
            for name, df in weeks_by_dataset.items()
        )
    )
    dataset_key_exprs = [
        "'TABLE_WEEK' AS route",
        "dataset AS target",
        "'week_id' AS partition_col",
    ]
    units = checkpointed(all_rows.groupBy("dataset", "week_id").count()).selectExpr(
        *dataset_key_exprs, "week_id", "count AS n"
    )
    policies = trials.selectExpr(
        "policy_id",
        "date_table",
        *dataset_key_exprs,
        "CASE WHEN duration >= 1 THEN duration END AS duration",
        "if(duration >= 1, 'OK', 'INVALID_DURATION') AS status",
    )
    return (
        with_week_cutoffs(with_latest_week(policies, units), dates)
        .join(units, DATASET_KEY, "left")
        .groupBy(
            "policy_id",
            F.expr("target AS dataset"),
            "latest_week",
            "cutoff_week",
            "status",
        )
        .agg(
            F.expr("count_if(week_id < cutoff_week) AS n_expired_weeks"),
            F.expr("sum(if(week_id < cutoff_week, n, 0)) AS n_expired_rows"),
            F.expr("coalesce(sum(n), 0) AS n_rows"),
        )
    )


def duration_sweep(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report how much storage each folder policy would free across a range of candidate durations.

    Returns one row per policy and duration in ``TRIAL_DURATIONS``, measured in units of the policy's cadence.
    """
    return sweep_durations(
        Planner.of_snapshot(spark, data_dir, run_time, FOLDER_ROUTES)
    )


def expiry_schedule(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Forecast when data under time-based folder policies will be deleted, assuming the job runs daily.

    Returns one row per policy and day with deletions, including the bytes remaining if no new data arrives.
    """
    return forecast_deletions(
        Planner.of_snapshot(spark, data_dir, run_time, _CLOCK_FOLDER_ROUTES)
    )


def shortest_safe_duration(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report how far each time-based folder policy could be shortened without failing any read in the access log.

    Returns one row per policy whose data was read, with its ``safe_duration`` and the objects and bytes this would
    free beyond the current plan. A safe duration above the current one means that expired data is still in use.
    ``n_undated_reads`` counts reads of files that have since been deleted or replaced, which may have needed longer
    retention. If all reads are undated, ``safe_duration`` is null.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, _CLOCK_FOLDER_ROUTES)
    return compute_safe_durations(planner, Snapshot(spark, data_dir).served_reads)
