"""Config entry validation and route assignment. A route determines how a policy expires data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.paths import GCS_DIRECTORY_PATTERN
from shelflife.sinks.tables import write_table
from shelflife.sources.snapshot import Snapshot

DIRECTORY_ROUTES = ("PATH_WEEK", "PATH_DAY", "SCORE_FOLDERS")
FOLDER_ROUTES = (*DIRECTORY_ROUTES, "AGED_FILES")
PARTITION_ROUTES = ("TABLE_WEEK", "TABLE_DAY")
ALL_ROUTES = (*FOLDER_ROUTES, *PARTITION_ROUTES, "AGED_TABLES")
# Cutoffs for these routes are relative to the latest week in the data. All others are relative to the run time.
WEEK_ROUTES = ("PATH_WEEK", "SCORE_FOLDERS", "TABLE_WEEK")

# Policies with the same dataset key cover the same units, so units are discovered once per key.
DATASET_KEY = ["route", "target", "partition_col"]

# Path substrings that identify folders containing one ``scores_<week>`` directory per week.
SCORE_FAMILIES = ("category_scores", "category_brand_scores")
SCORE_PREFIX = "scores_"

# Number of days per unit of an entry's duration.
PERIOD_DAYS = "if(archival_cadence = 'week', 7, 1)"

MAX_DURATION = 9999
_DURATION_REGEX = r"\A *0*[1-9]\d{0,3} *\z"
_TABLE_NAME_REGEX = r"\A\w+\.\w+\z"
_TABLE_GLOB_REGEX = r"\A\w+\.[\w*|]+\z"


def validate_entries(
    entries: DataFrame, folder_pattern: str = GCS_DIRECTORY_PATTERN
) -> DataFrame:
    """Convert config entries to policies by adding ``status``, ``route``, ``target`` and ``kept_days``.

    ``duration`` is cast to an integer. Unless the status is ``OK``, the derived columns and ``duration`` are null,
    so an invalid entry matches no data. A null ``partition_col`` is invalid: only an empty string selects
    age-based deletion.
    """
    folder_expr = "trim(TRAILING '/' FROM path)"
    status_expr = f"""CASE
        WHEN path IS NULL OR archival_cadence IS NULL OR duration IS NULL OR partition_col IS NULL THEN 'BAD_POLICY'
        WHEN archival_cadence NOT IN ('week', 'day') THEN 'UNKNOWN_CADENCE'
        WHEN duration NOT RLIKE r'{_DURATION_REGEX}' THEN 'INVALID_DURATION'
        WHEN {folder_expr} RLIKE r'{folder_pattern}' OR path RLIKE r'{_TABLE_NAME_REGEX}'
          OR partition_col = '' AND path RLIKE r'{_TABLE_GLOB_REGEX}' THEN 'OK'
        ELSE 'BAD_PATH' END"""
    is_score_path = " OR ".join(
        f"contains(path, '{family}')" for family in SCORE_FAMILIES
    )
    derived_cols = {
        "route": f"""CASE
            WHEN partition_col != '' AND contains(path, '/') THEN if(archival_cadence = 'week', 'PATH_WEEK', 'PATH_DAY')
            WHEN partition_col != '' THEN if(archival_cadence = 'week', 'TABLE_WEEK', 'TABLE_DAY')
            WHEN NOT contains(path, '/') THEN 'AGED_TABLES'
            WHEN archival_cadence = 'week' AND ({is_score_path}) THEN 'SCORE_FOLDERS'
            ELSE 'AGED_FILES' END""",
        "target": f"if(contains(path, '/'), {folder_expr}, lower(path))",
        "duration": "try_cast(duration AS int)",
        "kept_days": f"try_cast(duration AS int) * {PERIOD_DAYS}",
    }
    return entries.withColumn("status", F.expr(status_expr)).withColumns(
        {
            name: F.expr(f"CASE WHEN status = 'OK' THEN {expr} END")
            for name, expr in derived_cols.items()
        }
    )


def route_in(*routes: str) -> str:
    """Build a SQL predicate that matches the given routes."""
    return f"route IN ({', '.join(map(repr, routes))})"


def get_datasets(policies: DataFrame, *routes: str) -> DataFrame:
    """Return the distinct datasets covered by the policies, optionally filtered to the given routes."""
    return (
        policies.filter(route_in(*routes or ALL_ROUTES)).select(*DATASET_KEY).distinct()
    )


def policy_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a status and route to every config entry, and quarantine rejected entries with their raw values.

    Returns one row per entry. The status is ``OK`` or the first validation error: ``BAD_POLICY`` for a missing field,
    ``UNKNOWN_CADENCE``, ``INVALID_DURATION`` or ``BAD_PATH``. The quarantine table is ``rejected_policies``.
    """
    entries = Snapshot(spark, data_dir).entries
    write_table(get_rejected_entries(entries), output_dir, "rejected_policies")
    return validate_entries(entries).select(
        "policy_id", "status", "route", "target", "duration"
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the invalid entries with their raw values and validation ``status``."""
    validated = validate_entries(
        entries.withColumn("_written", F.struct(*entries.columns))
    )
    return validated.filter("status != 'OK'").select("_written.*", "status")
