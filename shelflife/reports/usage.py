"""Access pattern reports that help with choosing retention periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import days_between, utc_date
from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.plans.policies import FOLDER_ROUTES, route_in, validate_entries
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_age_at_read(reads: DataFrame, objects: DataFrame) -> DataFrame:
    """Join logged reads to listed objects, adding ``time_created`` and the object's ``age`` in days at read time.

    Neither input is materialized, and unread objects are filtered out before the listing is shuffled.
    """
    creation_times = objects.filter("time_created IS NOT NULL").select(
        "uri", "time_created"
    )
    accessed_objects, _ = Lookup(
        reads.selectExpr("xxhash64(uri) AS digest").distinct()
    ).split(creation_times.selectExpr("*", "xxhash64(uri) AS digest"), ["digest"])
    return (
        lookup_join(
            reads, accessed_objects.drop("digest").distinct(), ["uri"], stored=True
        )
        .filter("time_created <= read_at")
        .selectExpr("*", f"{days_between('time_created', 'read_at')} AS age")
    )


def get_read_ages(reads: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``uri`` and the ``age`` in days at read time for each distinct read of a listed object."""
    return (
        with_age_at_read(reads.select("read_id", "uri", "read_at"), objects)
        .distinct()
        .select("uri", "age")
    )


def compute_read_age_quantiles(
    policies: DataFrame, objects: DataFrame, reads: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of object age at read time per folder policy, alongside its retention days."""
    folder_policies = policies.filter(route_in(*FOLDER_ROUTES)).select(
        "target", "policy_id", "kept_days"
    )
    stats_by_target = (
        join_on_ancestor(
            get_read_ages(reads, objects),
            folder_policies.select("target").distinct(),
            "target",
        )
        .groupBy("target")
        .agg(
            F.expr("count(*) AS n_reads"),
            F.expr(
                f"percentile_approx(age, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS ages"
            ),
        )
    )
    return lookup_join(stats_by_target, folder_policies, ["target"]).selectExpr(
        "policy_id",
        "n_reads",
        "kept_days",
        "ages[0] AS age_p50",
        "ages[1] AS age_p95",
        "ages[2] AS age_p99",
    )


def estimate_working_set(reads: DataFrame) -> DataFrame:
    """Estimate distinct object and reader counts per bucket and week, per bucket, and overall.

    The log is scanned once to build HyperLogLog sketches per bucket and week, which are then merged for the totals.
    """
    return (
        reads.groupBy(
            "bucket_name", F.expr(f"trunc({utc_date('read_at')}, 'week') AS week_start")
        )
        .agg(
            F.expr(
                f"hll_sketch_agg(xxhash64(bucket_name, object_name), {HLL_LG_CONFIG_K}) AS objects"
            ),
            F.expr(f"hll_sketch_agg(reader_id, {HLL_LG_CONFIG_K}) AS readers"),
        )
        .rollup("bucket_name", "week_start")
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(objects)) AS n_objects"),
            F.expr("hll_sketch_estimate(hll_union_agg(readers)) AS n_readers"),
        )
    )


def approx_read_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age of data at read time for each folder policy.

    Returns one row per policy whose data was read. An upper quantile close to ``kept_days`` means that readers use
    the full retention period.
    """
    lake = Snapshot(spark, data_dir)
    return compute_read_age_quantiles(
        checkpointed(validate_entries(lake.entries)), lake.objects, lake.served_reads
    )


def approx_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active objects and readers, for comparison with the retained data.

    Returns one row per bucket and week (starting on Monday), plus rollup totals with a null week or bucket.
    Expect an error of about 1%.
    """
    return estimate_working_set(Snapshot(spark, data_dir).served_reads)
