"""Suggest retention policies for ungoverned datasets based on the most similar governed datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import sum_columns
from shelflife.functions.clock import utc_date
from shelflife.functions.paths import dataset_root, directory_of
from shelflife.functions.values import WEEK_ID_PATTERN, as_date
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import PrefixIndex, explode_ancestors
from shelflife.operators.unions import union_by_name
from shelflife.plans.planner import Inventory
from shelflife.plans.policies import (
    MAX_DURATION,
    PERIOD_DAYS,
    SCORE_PREFIX,
    validate_entries,
)
from shelflife.reports.health import get_governed_locations
from shelflife.reports.usage import with_age_at_read
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot

MIN_PEERS = 5
# Fallback retention when the lake has no governed datasets to learn from.
DEFAULT_DAYS = 15 * 7

# Suffix patterns for week and date directory names.
_WEEK_PARTITION_PATTERN = f"={WEEK_ID_PATTERN}/"
_WEEK_FOLDER_PATTERN = f"(?:=|/{SCORE_PREFIX})({WEEK_ID_PATTERN})(?=/)"
_DATE_PARTITION_PATTERN = r"=(\d{4}-?[01]\d-?[0-3]\d)/"


def _partition_column_sql(suffix_pattern: str) -> str:
    return f"substring_index(left(directory, regexp_instr(directory, r'{suffix_pattern}') - 1), '/', -1)"


def _get_known_locations(policies_df: DataFrame, inventory: Inventory) -> DataFrame:
    """Return each ``location`` that is covered by a policy (``kept_days``) or holds table data (``table_id``)."""
    partitions_df = lookup_join(
        inventory.partitions,
        inventory.tables.selectExpr("table_id", "location AS home"),
        ["table_id"],
    )
    external_partitions_df = partitions_df.filter(
        "startswith(location, concat(home, '/')) IS NOT TRUE"
    )
    return (
        union_by_name(
            get_governed_locations(policies_df, inventory),
            inventory.tables,
            external_partitions_df,
        )
        .groupBy("location")
        .agg(F.expr("min(kept_days) AS kept_days"), F.expr("min(table_id) AS table_id"))
    )


def _aggregate_directory_usage(objects_df: DataFrame, reads_df: DataFrame) -> DataFrame:
    """Aggregate size, read count and maximum age at read time, as each route measures it, per ``directory``.

    Includes directories that appear only in the reads. If a path has several weeks or dates, age is based on the
    oldest. Weeks are numbered as if every year had 53, so a difference never underestimates the weeks elapsed.
    """
    weeks_sql = f"transform(regexp_extract_all(directory, r'{_WEEK_FOLDER_PATTERN}'), id -> int(id) DIV 100 * 53 + int(id) % 100)"
    dates_sql = f"transform(regexp_extract_all(directory, r'{_DATE_PARTITION_PATTERN}'), day -> {as_date('day')})"
    distinct_reads_df = reads_df.select("read_id", "uri", "read_at").distinct()
    # Only the maximum age is used, so these reads need no deduplication.
    read_ages_df = with_age_at_read(
        reads_df.select("uri", "read_at"), objects_df
    ).select("uri", "age")
    return (
        union_by_name(
            objects_df.select("uri", "size_bytes").distinct(),
            read_ages_df,
            distinct_reads_df,
        )
        .groupBy(F.expr(f"{directory_of('uri')} AS directory"))
        .agg(
            F.expr("count(size_bytes) AS n_objects"),
            F.expr("sum(size_bytes) AS n_bytes"),
            F.expr("count(read_id) AS n_reads"),
            F.expr("max(ceil(age)) AS file_days"),
            F.expr(f"{utc_date('max(read_at)')} AS last_read"),
        )
        .selectExpr(
            "*",
            f"datediff(last_read, array_min({dates_sql})) AS date_days",
            f"CASE WHEN n_reads > 0 THEN array_min({weeks_sql}) END AS read_week",
            f"array_max({weeks_sql}) AS latest_week",
        )
    )


def profile_datasets(
    inventory: Inventory, reads_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return one profile row per dataset, keyed by the ``path`` its policy would use.

    A dataset is a catalog table, a family of unpartitioned tables whose names differ by a date suffix, or a folder.
    ``layout`` is the most common layout among its objects. ``kept_days`` is null unless a policy covers part of it.
    ``oldest_read_days`` measures age the way that layout's route does: from the directory's date, from file or table
    creation, or back from the latest week.
    """
    usage_df = checkpointed(_aggregate_directory_usage(inventory.objects, reads_df))
    layout_sql = rf"""CASE WHEN directory RLIKE r'{_WEEK_PARTITION_PATTERN}' THEN 'WEEKS'
                       WHEN directory RLIKE r'{_DATE_PARTITION_PATTERN}' THEN 'DATES'
                       WHEN table_id IS NOT NULL THEN 'TABLES'
                       WHEN directory RLIKE r'/{SCORE_PREFIX}\d+/' THEN 'SCORES'
                       ELSE 'FILES' END"""
    partition_col_sql = f"""CASE layout WHEN 'WEEKS' THEN {_partition_column_sql(_WEEK_PARTITION_PATTERN)}
                             WHEN 'DATES' THEN {_partition_column_sql(_DATE_PARTITION_PATTERN)} ELSE '' END"""
    table_path_sql = r"if(layout = 'TABLES', regexp_replace(table, r'_(19|20)\d{4}[\d_]*\z', '_$1*'), table)"
    read_days_sql = """CASE layout WHEN 'FILES' THEN file_days WHEN 'DATES' THEN date_days WHEN 'TABLES' THEN table_days
                               ELSE 7 * (latest_week - read_week) END"""
    agg_exprs = [
        *sum_columns("n_objects", "n_bytes", "n_reads"),
        *(
            F.max(name).alias(name)
            for name in ("file_days", "date_days", "table_days", "latest_week")
        ),
        *(F.min(name).alias(name) for name in ("kept_days", "read_week")),
    ]
    enriched_usage_df = (
        PrefixIndex(locations_df, "location")
        .above(usage_df, "directory", "left", stored=True)
        .groupBy(*usage_df.columns)
        .agg(F.expr("min(kept_days) AS kept_days"), F.expr("min(table_id) AS table_id"))
    )
    return (
        lookup_join(
            enriched_usage_df,
            inventory.tables.selectExpr("table_id", "full_name AS table", "created_at"),
            ["table_id"],
            "left",
        )
        .selectExpr(
            "*",
            f"{layout_sql} AS layout",
            f"datediff(last_read, {utc_date('created_at')}) AS table_days",
        )
        .selectExpr(
            "*",
            f"coalesce({table_path_sql}, {dataset_root('directory')}) AS path",
            f"{partition_col_sql} AS partition_col",
        )
        .groupBy("path", "layout", "partition_col")
        .agg(*agg_exprs)
        .groupBy("path")
        .agg(
            *agg_exprs,
            F.expr("max(struct(n_objects AS n, layout, partition_col)) AS main"),
        )
        .filter("n_objects > 0")
        .select("*", "main.layout", "main.partition_col")
        .selectExpr(
            *(
                "path",
                "layout",
                "partition_col",
                "kept_days",
                "n_objects",
                "n_bytes",
                "n_reads",
            ),
            f"bigint({read_days_sql}) AS oldest_read_days",
        )
    )


def predict_retention_days(
    governed_df: DataFrame, ungoverned_df: DataFrame
) -> DataFrame:
    """Add ``peer_days``, the median retention of the most similar governed datasets, and its ``basis``.

    Peers have the same layout and, within a factor of two, the same maximum age at read time. With fewer than
    ``MIN_PEERS`` peers, fall back to all governed datasets with that layout, then to all governed datasets.
    """
    peer_group_keys = {
        "LAYOUT_AND_USE": "concat_ws('/', layout, coalesce(string(floor(log2(1 + oldest_read_days))), 'unread'))",
        "LAYOUT": "layout",
    }
    # The result is small regardless of lake size: five layouts with about twenty read-age bins each.
    medians_df = checkpointed(
        governed_df.selectExpr(
            f"explode(array({', '.join(peer_group_keys.values())}, 'all')) AS peers",
            "kept_days",
        )
        .groupBy("peers")
        .agg(
            F.expr("percentile_approx(kept_days, 0.5) AS peer_days"),
            F.expr("count(*) AS n_peers"),
        )
    )
    reliable_medians_df = medians_df.filter(f"n_peers >= {MIN_PEERS}")
    predictions_df = ungoverned_df
    for basis, group_key_sql in peer_group_keys.items():
        peer_stats_df = reliable_medians_df.selectExpr(
            "peers", f"struct(peer_days, n_peers, '{basis}' AS basis) AS by_{basis}"
        )
        predictions_df = predictions_df.withColumn("peers", F.expr(group_key_sql)).join(
            F.broadcast(peer_stats_df), "peers", "left"
        )
    global_stats = medians_df.filter("peers = 'all'").first()
    fallback_days, n_peers, basis = (
        (global_stats.peer_days, global_stats.n_peers, "LAKE")
        if global_stats
        else (DEFAULT_DAYS, 0, "DEFAULT")
    )
    fallback_sql = f"struct({fallback_days} AS peer_days, {n_peers}L AS n_peers, '{basis}' AS basis)"
    best_estimate = F.coalesce(
        *(f"by_{basis}" for basis in peer_group_keys), F.expr(fallback_sql)
    )
    return predictions_df.withColumn("best", best_estimate).select(
        *ungoverned_df.columns, "best.*"
    )


def suggest(
    policies_df: DataFrame, inventory: Inventory, reads_df: DataFrame
) -> DataFrame:
    """Return a valid config entry, with supporting metrics, for each ungoverned dataset that can safely have one.

    The duration is the peer median, extended to cover every observed read and every dataset nested under the path.
    Durations over ``MAX_DURATION`` days are expressed in weeks. Skips date-partitioned datasets over that limit,
    single undated tables, and folders that contain a table, a governed location or a partitioned dataset.
    """
    locations_df = checkpointed(_get_known_locations(policies_df, inventory))
    datasets_df = checkpointed(profile_datasets(inventory, reads_df, locations_df))
    partitioned_df = datasets_df.filter("layout != 'FILES'")
    protected_df = union_by_name(
        locations_df.selectExpr("location AS uri"),
        partitioned_df.selectExpr("path AS uri"),
    )
    candidates_df = datasets_df.filter(
        "kept_days IS NULL AND (layout != 'TABLES' OR endswith(path, '*'))"
    ).join(
        explode_ancestors(protected_df, "path").select("path").distinct(),
        "path",
        "left_anti",
    )
    retention_df = checkpointed(
        predict_retention_days(
            datasets_df.filter("kept_days IS NOT NULL"), candidates_df
        ).selectExpr("*", "greatest(peer_days, oldest_read_days + 1) AS days")
    )
    nested_retention_df = explode_ancestors(
        retention_df.selectExpr("path AS uri", "days"), "path"
    )
    is_weekly_sql = f"layout IN ('WEEKS', 'SCORES') OR layout != 'DATES' AND longest > {MAX_DURATION}"
    entries_df = retention_df.join(
        nested_retention_df.groupBy("path").agg(F.expr("max(days) AS days_below")),
        "path",
        "left",
    ).selectExpr(
        "*",
        "greatest(days, days_below) AS longest",
        f"if({is_weekly_sql}, 'week', 'day') AS archival_cadence",
        f"string(ceil(longest / {PERIOD_DAYS})) AS duration",
    )
    return (
        validate_entries(entries_df)
        .filter("status = 'OK'")
        .select(
            *("path", "archival_cadence", "partition_col", "duration", "route"),
            *(
                "n_objects",
                "n_bytes",
                "n_reads",
                "oldest_read_days",
                "peer_days",
                "n_peers",
                "basis",
            ),
        )
    )


def suggest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a path, cadence, partition column and duration for datasets that no policy covers.

    Returns one row per dataset, ready to use as a config entry, with its size, usage and peer statistics.
    """
    snapshot = Snapshot(spark, data_dir)
    return suggest(
        checkpointed(validate_entries(snapshot.entries)),
        snapshot,
        snapshot.served_reads,
    )
