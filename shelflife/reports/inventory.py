"""Policy-independent inventory reports: the lake's partitioned datasets and the distribution of old data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals, sum_columns
from shelflife.functions.clock import days_between, timestamp_literal, resolve_run_time
from shelflife.functions.paths import directory_of, strip_prefix
from shelflife.functions.values import NULL_PARTITION, as_date, as_number, unescaped
from shelflife.operators.directories import explode_parent_folders
from shelflife.sources.notifications import OBJECT_KEY
from shelflife.sources.snapshot import Snapshot

OLD_AGE_THRESHOLD = timedelta(weeks=15)
# A KLL quantile sketch of this size has a rank error of at most about 0.25%.
SKETCH_SIZE = 1000


def _deduplicate_objects(objects: DataFrame) -> DataFrame:
    return objects.select(*OBJECT_KEY, "size_bytes", "time_created").distinct()


def explode_partition_specs(partitions: DataFrame) -> DataFrame:
    """Explode partition specs into one row per level, with the column name and its value as string, number and date."""
    raw_value = (
        f"nullif(substr(level, nullif(instr(level, '='), 0) + 1), '{NULL_PARTITION}')"
    )
    return (
        partitions.selectExpr(
            "table_id",
            "partition_spec",
            "posexplode(split(partition_spec, '/')) AS (index, level)",
        )
        .selectExpr(
            "table_id",
            "partition_spec",
            "index + 1 AS level_no",
            "substring_index(level, '=', 1) AS column_name",
            f"{raw_value} AS raw_value",
        )
        .selectExpr("* EXCEPT (raw_value)", f"{unescaped('raw_value')} AS part_value")
        .selectExpr(
            "*",
            f"{as_number('part_value')} AS as_number",
            f"{as_date('part_value')} AS as_date",
        )
    )


def discover_partitioned_datasets(objects: DataFrame) -> DataFrame:
    """Discover folders with Hive-style ``column=value`` partition directories, using only object names."""
    # Object names have the form <named>=<value>/..., where the last path segment of <named> is the partition column.
    before_equals = "substring_index(object_name, '=', 1)"
    after_equals = strip_prefix("object_name", before_equals, "'='")
    root = "concat('gs://', bucket_name, left(concat('/', named), length(named) - length(column_name)))"
    return (
        _deduplicate_objects(objects.filter(f"contains({after_equals}, '/')"))
        .selectExpr(
            "*",
            f"{before_equals} AS named",
            f"substring_index({after_equals}, '/', 1) AS value",
        )
        .groupBy("bucket_name", "named", "value")
        .agg(*object_totals(), F.expr("max(time_created) AS last_created"))
        .groupBy("bucket_name", "named")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            *sum_columns("n_objects", "n_bytes"),
            F.expr("max(last_created) AS last_created"),
        )
        .selectExpr("substring_index(named, '/', -1) AS column_name", "*")
        .selectExpr(f"{root} AS root", "* EXCEPT (bucket_name, named)")
    )


def roll_up_folders(objects: DataFrame, old_before: datetime) -> DataFrame:
    """Compute recursive totals for every directory. Objects are pre-aggregated per directory before the rollup."""
    directory_totals = (
        _deduplicate_objects(objects)
        .groupBy("bucket_name", F.expr(f"{directory_of('object_name')} AS prefix"))
        .agg(
            *object_totals(),
            F.expr(
                f"sum(if(time_created < {timestamp_literal(old_before)}, size_bytes, 0)) AS old_bytes"
            ),
            F.expr("max(time_created) AS newest_created"),
        )
    )
    return (
        explode_parent_folders(directory_totals, "prefix")
        .groupBy("bucket_name", "folder", "depth")
        .agg(
            *sum_columns("n_objects", "n_bytes", "old_bytes"),
            F.expr("max(newest_created) AS newest_created"),
        )
    )


def compute_age_quantiles(objects: DataFrame, run_time: datetime) -> DataFrame:
    """Compute approximate quantiles of age in days and of size, per bucket and for the whole lake (null bucket)."""
    return (
        _deduplicate_objects(objects.filter("time_created IS NOT NULL"))
        .selectExpr(
            "*", f"{days_between('time_created', timestamp_literal(run_time))} AS age"
        )
        .groupBy("bucket_name")
        .agg(
            F.expr(f"kll_sketch_agg_double(age, {SKETCH_SIZE}) AS ages"),
            F.expr(f"kll_sketch_agg_bigint(size_bytes, {SKETCH_SIZE}) AS sizes"),
        )
        .rollup("bucket_name")
        .agg(
            F.expr(f"kll_merge_agg_double(ages, {SKETCH_SIZE}) AS ages"),
            F.expr(f"kll_merge_agg_bigint(sizes, {SKETCH_SIZE}) AS sizes"),
        )
        .selectExpr(
            "bucket_name",
            "kll_sketch_get_n_double(ages) AS n_objects",
            *(
                f"kll_sketch_get_quantile_double(ages, 0.{percentile}D) AS age_p{percentile}"
                for percentile in (50, 90, 99)
            ),
            *(
                f"kll_sketch_get_quantile_bigint(sizes, 0.{percentile}D) AS size_p{percentile}"
                for percentile in (50, 99)
            ),
        )
    )


def partition_spec_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog's partition specs into typed column values.

    Returns one row per partition and level, with the unescaped value as a string and, if parseable, a number or date.
    """
    return explode_partition_specs(
        Snapshot(spark, data_dir).table("catalog_partitions")
    )


def path_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every partitioned dataset in the lake, with its partition column, values and size.

    Returns one row per folder and top-level partition column, whether or not a policy governs it.
    """
    return discover_partitioned_datasets(Snapshot(spark, data_dir).objects)


def folder_age_rollup(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report the object count, total bytes and bytes older than 15 weeks for every directory.

    Returns one row per bucket and folder at every depth, including the bucket root. Totals include all subfolders.
    """
    return roll_up_folders(
        Snapshot(spark, data_dir).objects,
        resolve_run_time(run_time) - OLD_AGE_THRESHOLD,
    )


def approx_object_age_quantiles(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Profile the age and size of stored objects, per bucket and for the whole lake.

    The lake-wide row has a null bucket. Counts are exact; quantiles have a rank error well under 1%.
    """
    return compute_age_quantiles(
        Snapshot(spark, data_dir).objects, resolve_run_time(run_time)
    )
