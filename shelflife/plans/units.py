"""Discovery of the units a policy can expire: directories, catalog partitions and whole tables.

The week or date is always parsed from the partition level named by the policy. Using the leaf directory instead
would interpret ``week=202640/store=17`` as week 17 and delete current data.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from shelflife.functions.aggregates import object_totals
from shelflife.functions.clock import MICROS_PER_DAY, to_epoch_micros
from shelflife.functions.columns import project_once
from shelflife.functions.paths import strip_prefix
from shelflife.functions.values import as_date, as_number
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_prefix, join_on_ancestor
from shelflife.plans.policies import DATASET_KEY, SCORE_PREFIX, WEEK_ROUTES, route_in

# Prefix of the path segment named by a policy. A partition column containing a slash cannot match any segment.
_FOLDER_PREFIX_EXPR = f"""CASE
    WHEN route = 'SCORE_FOLDERS' THEN '/{SCORE_PREFIX}'
    WHEN partition_col != '' AND NOT contains(partition_col, '/') THEN concat('/', partition_col, '=') END"""


def with_folder(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Add the ``folder`` that a URI belongs to within its dataset, and that folder's raw ``part_value``.

    The folder is the first directory under the target that matches the partition column, or a score directory
    directly under the target. Both columns are null if the URI is not in such a directory.
    """
    in_folder = "contains(_rest, '/') AND (route != 'SCORE_FOLDERS' OR _between = '')"
    folder_expr = "concat(target, _between, _start, _value)"
    # URI layout: <target><_between><_start><_value>/...
    return (
        df.selectExpr(
            "*",
            f"{_FOLDER_PREFIX_EXPR} AS _start",
            f"{strip_prefix(uri_col, 'target')} AS _below",
        )
        .selectExpr("*", "substring_index(_below, _start, 1) AS _between")
        .selectExpr("*", f"{strip_prefix('_below', '_between', '_start')} AS _rest")
        .selectExpr(
            "*",
            f"CASE WHEN {in_folder} THEN substring_index(_rest, '/', 1) END AS _value",
        )
        .selectExpr(*df.columns, project_once(folder=folder_expr, part_value="_value"))
    )


def with_period(units: DataFrame) -> DataFrame:
    """Replace ``part_value`` with ``week_id`` for week routes or ``part_date`` for day routes, and add ``dated``."""
    is_week_route = route_in(*WEEK_ROUTES)
    return units.selectExpr(
        "* EXCEPT (part_value)",
        f"CASE WHEN {is_week_route} THEN {as_number('part_value')} END AS week_id",
        f"CASE WHEN NOT {is_week_route} THEN {as_date('part_value')} END AS part_date",
    ).selectExpr(
        "*", f"coalesce(week_id, unix_date(part_date) * {MICROS_PER_DAY}) AS dated"
    )


def file_day_sql(run_time: datetime) -> str:
    """Build a SQL expression that rounds ``time_created`` down to a whole-day offset from the run time.

    The result is in epoch microseconds, like ``dated``. Every file cutoff falls on one of these day boundaries,
    so files can be aggregated by this value without changing which ones expire.
    """
    return f"unix_micros(time_created) - pmod(unix_micros(time_created) - {to_epoch_micros(run_time)}, {MICROS_PER_DAY})"


def _get_dataset_folders(directories: DataFrame, datasets: DataFrame) -> DataFrame:
    folders = with_folder(
        join_on_ancestor(
            directories.select("directory"), datasets, "target", "directory"
        ),
        "directory",
    )
    return folders.filter("folder IS NOT NULL").select(
        *DATASET_KEY, "folder", "part_value"
    )


def get_folder_units(directories: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each dataset's week, date or score folders that contain any of the directories, with their periods."""
    return with_period(_get_dataset_folders(directories, datasets).distinct())


def get_folder_weeks(directories: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the ``week_id`` of every folder in the datasets. Skips deduplication to avoid a shuffle."""
    return with_period(_get_dataset_folders(directories, datasets)).select(
        *DATASET_KEY, "week_id"
    )


def get_folder_units_with_sizes(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_folder_units` with recursive ``n_objects`` and ``n_bytes`` totals."""
    dataset_objects = join_on_ancestor(
        objects.select("uri", "size_bytes"), datasets, "target"
    )
    return with_period(
        with_folder(dataset_objects.distinct())
        .filter("folder IS NOT NULL")
        .groupBy(*DATASET_KEY, "folder", "part_value")
        .agg(*object_totals())
    )


def get_partition_units(
    tables: DataFrame, partitions: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return every catalog partition of the tables targeted by the datasets, with its period."""
    table_names = tables.selectExpr("table_id", "full_name AS target")
    dataset_tables = table_names.join(datasets, "target").selectExpr(
        "*", f"{_FOLDER_PREFIX_EXPR} AS _start"
    )
    dataset_partitions = lookup_join(partitions, dataset_tables, ["table_id"])
    spec_path = "concat('/', partition_spec)"
    spec_suffix = strip_prefix(
        spec_path, f"substring_index({spec_path}, _start, 1)", "_start"
    )
    part_value_expr = project_once(part_value=f"substring_index({spec_suffix}, '/', 1)")
    return with_period(
        dataset_partitions.selectExpr(
            *DATASET_KEY, *partitions.columns, part_value_expr
        )
    )


def get_table_units(tables: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each row of ``patterns`` to the tables matching its ``target``, excluding views and temporary tables.

    In a pattern, ``|`` separates alternatives and ``*`` is a wildcard. A table is only compared with patterns whose
    literal prefix matches its name, rather than with every pattern for its database.
    """
    prefixes = "array_distinct(transform(split(_pattern, '[|]'), choice -> substring_index(choice, '*', 1)))"
    # Drop prefixes that extend another. A name can match only one of the rest, so it joins each pattern at most once.
    minimal_prefixes = "filter(_beginnings, this -> NOT exists(_beginnings, that -> this != that AND startswith(this, that)))"
    pattern_prefixes = (
        patterns.selectExpr(
            "*",
            "split_part(target, '.', 1) AS db_name",
            "split_part(target, '.', 2) AS _pattern",
        )
        .selectExpr("*", f"{prefixes} AS _beginnings")
        .selectExpr(
            "* EXCEPT (_beginnings)", f"explode({minimal_prefixes}) AS _beginning"
        )
    )
    persistent_tables = tables.filter(
        "table_type IN ('MANAGED', 'EXTERNAL') AND NOT is_temporary"
    )
    return (
        join_on_prefix(
            persistent_tables,
            "table_name",
            pattern_prefixes,
            "_beginning",
            within="db_name",
        )
        .filter(
            r"table_name RLIKE concat(r'(?s)\A(', replace(_pattern, '*', '.*'), r')\z')"
        )
        .select(
            *patterns.columns,
            "table_id",
            "table_name",
            "full_name",
            "created_at",
            "location",
        )
        .selectExpr("*", "unix_micros(created_at) AS dated")
    )
