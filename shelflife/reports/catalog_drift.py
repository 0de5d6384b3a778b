"""Reports on drift between the catalog and the files in storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals
from shelflife.functions.columns import project_once
from shelflife.functions.paths import directory_of
from shelflife.operators.directories import (
    directories,
    join_objects_to_directories,
    exclude_locations,
)
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.plans.survivors import PARTITION_FOLDER_EXPR
from shelflife.sources.snapshot import Snapshot


def find_orphan_folders(
    objects: DataFrame, tables: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Return the non-empty directories under each partitioned table that no partition of any table covers."""
    table_locations = tables.filter("location IS NOT NULL").selectExpr(
        "table_id", "location AS home"
    )
    partition_locations = lookup_join(
        partitions, table_locations, ["table_id"], "left"
    ).selectExpr(project_once(location=PARTITION_FOLDER_EXPR))
    partitioned_tables = table_locations.join(
        partitions.select("table_id").distinct(), "table_id", "left_semi"
    )
    table_dirs = join_on_ancestor(
        directories(objects), partitioned_tables, "home", "directory"
    ).drop("home")
    return (
        join_objects_to_directories(
            objects.select("uri", "size_bytes", "time_created"),
            exclude_locations(table_dirs, partition_locations, "location"),
        )
        .groupBy("table_id", F.expr("left(directory, length(directory) - 1) AS folder"))
        .agg(*object_totals(), F.expr("max(time_created) AS newest_created"))
    )


def find_dangling_partitions(objects: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the partitions whose location is empty or contains only zero-byte marker objects."""
    partitions_with_location = partitions.filter("location IS NOT NULL")
    # Only markers are counted, so all other objects deduplicate to one row per directory before the shuffle.
    directory_contents = objects.selectExpr(
        f"{directory_of('uri')} AS directory",
        "CASE WHEN size_bytes <= 0 THEN uri END AS marker",
    ).distinct()
    location_stats = (
        join_on_ancestor(
            directory_contents,
            partitions_with_location.select("location").distinct(),
            "location",
            "directory",
        )
        .groupBy("location")
        .agg(
            F.expr("bool_or(marker IS NULL) AS has_data"),
            F.expr("count(marker) AS n_markers"),
        )
    )
    return (
        lookup_join(partitions_with_location, location_stats, ["location"], "left")
        .filter("has_data IS NOT TRUE")
        .selectExpr(
            "table_id",
            "partition_spec",
            "location",
            "coalesce(n_markers, 0) AS n_markers",
            "CASE WHEN num_rows >= 0 THEN num_rows END AS claimed_rows",
        )
    )


def orphan_table_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files not referenced by any partition, such as those left behind by dropped external partitions.

    Returns one row per partitioned table and directory with orphaned files. Table policies never delete these files.
    """
    lake = Snapshot(spark, data_dir)
    return find_orphan_folders(lake.objects, lake.tables, lake.partitions)


def dangling_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions whose data files are missing, for example after a table's files were deleted by path.

    Returns one row per dangling partition, with the number of remaining markers and the catalog's row count.
    """
    lake = Snapshot(spark, data_dir)
    return find_dangling_partitions(lake.objects, lake.partitions)
