"""File inventory and weekly statistics for a live partitioned directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.session import create_local_df
from shelflife.sinks.tables import write_table
from shelflife.sources.listing import list_objects


def list_data_files(spark: SparkSession, folder: str, week_column: str) -> DataFrame:
    """List each data file's ``path``, ``length``, ``modified_at`` and week, skipping hidden paths and markers."""
    listing = list_objects(
        create_local_df(spark, [(files.qualify_path(spark, folder),)], "root string")
    )
    relative_path = F.expr("substr(uri, length(root) + 1)")
    week = F.regexp_extract(
        relative_path, f"/{re.escape(week_column)}=([^/]*)/", 1
    ).try_cast("int")
    assert_no_error = F.expr(
        "CASE WHEN error_text IS NULL THEN true ELSE raise_error(error_text) END"
    )
    return listing.filter(assert_no_error & ~relative_path.rlike(r"/[_.]|/\z")).select(
        F.col("uri").alias("path"),
        F.col("size_bytes").alias("length"),
        F.col("time_created").alias("modified_at"),
        week.alias(week_column),
    )


def compute_weekly_stats(
    spark: SparkSession,
    folder: str,
    week_column: str,
    time_column: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the row count, time range, file count and total bytes per week of a Parquet directory.

    Also writes the ``file_inventory`` table.
    """
    inventory = write_table(
        list_data_files(spark, folder, week_column), output_dir, "file_inventory"
    )
    df = spark.read.schema(f"`{time_column}` timestamp, `{week_column}` int").parquet(
        folder
    )
    return (
        df.select(week_column, F.col(time_column).alias("time"))
        .unionByName(inventory.select(week_column, "length"), allowMissingColumns=True)
        .groupBy(week_column)
        .agg(
            F.expr("count_if(length IS NULL) AS n_rows"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
            F.expr("count(length) AS n_files"),
            F.expr("sum(length) AS n_bytes"),
        )
    )
