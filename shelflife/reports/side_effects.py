"""Side effects of executing the manifest: collateral data loss and early deletion charges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals
from shelflife.functions.clock import MICROS_PER_DAY, to_epoch_micros
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.plans.cutoffs import build_expiry_bands
from shelflife.plans.planner import LOCATION_KEY, Planner
from shelflife.plans.survivors import get_retained_locations
from shelflife.session import checkpointed

# Minimum storage duration per cold storage class. Objects deleted earlier are still billed for the full duration.
MIN_STORAGE_DAYS = {"NEARLINE": 30, "COLDLINE": 90, "ARCHIVE": 365}


def _attribute_deletes_to_policies(planner: Planner, *extra_columns: str) -> DataFrame:
    """Return one row per object to delete, with the lowest ``policy_id`` that deletes it."""
    object_columns = ["size_bytes", "uri", *extra_columns]
    min_policy_id = F.expr("min(policy_id) AS policy_id")
    locations = (
        planner.places(build_expiry_bands(planner.cutoffs), "policy_id")
        .groupBy(*LOCATION_KEY)
        .agg(min_policy_id)
    )
    return (
        planner.removals(locations, object_columns)
        .groupBy(*object_columns)
        .agg(min_policy_id)
    )


def find_collateral_deletes(planner: Planner) -> DataFrame:
    """Return the partitions and unpartitioned tables that remain in the catalog but have data in the manifest.

    This happens when a folder policy overlaps a table, or when a dropped table or partition shares its directory.
    A partition without a location is assumed to be under its table's location. Zero-byte marker objects are ignored.
    ``policy_id`` is the lowest ID among the responsible policies.
    """
    retained = checkpointed(get_retained_locations(planner))
    loss_totals = (
        join_on_ancestor(
            _attribute_deletes_to_policies(planner).filter("size_bytes > 0"),
            retained.select("location").distinct(),
            "location",
        )
        .groupBy("location")
        .agg(F.expr("min(policy_id) AS policy_id"), *object_totals())
    )
    return lookup_join(retained, loss_totals, ["location"]).select(
        *retained.columns, "policy_id", "n_objects", "n_bytes"
    )


def summarise_early_deletes(
    planner: Planner, min_storage_days: dict[str, int] = MIN_STORAGE_DAYS
) -> DataFrame:
    """Aggregate objects that would be deleted before their minimum storage duration, by policy and storage class.

    ``billed_gib_days`` is the remaining storage that is still billed, and ``free_from`` is the earliest time at which
    all of them can be deleted without charge. Each object is attributed to the lowest ``policy_id`` that deletes it.
    """
    min_days = F.create_map(
        *(F.lit(value) for pair in min_storage_days.items() for value in pair)
    )[F.col("storage_class")]
    return (
        _attribute_deletes_to_policies(planner, "time_created", "storage_class")
        .withColumn(
            "paid_until",
            F.unix_micros("time_created") + min_days.cast("bigint") * MICROS_PER_DAY,
        )
        .filter(f"paid_until > {to_epoch_micros(planner.run_time)}")
        .selectExpr(
            "*",
            f"(paid_until - {to_epoch_micros(planner.run_time)}) / {MICROS_PER_DAY} AS days_left",
        )
        .groupBy("policy_id", "storage_class")
        .agg(
            *object_totals(),
            F.expr(f"sum(size_bytes * days_left) / {2**30} AS billed_gib_days"),
            F.expr("timestamp_micros(max(paid_until)) AS free_from"),
        )
    )


def collateral_data_loss(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report tables and partitions that remain in the catalog but would have files deleted by another policy.

    Returns one row per affected partition or unpartitioned table, with the object and byte counts lost and the lowest
    responsible ``policy_id``.
    """
    return find_collateral_deletes(Planner.of_snapshot(spark, data_dir, run_time))


def early_delete_charges(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report the policies that would incur early deletion charges for objects in cold storage.

    Returns one row per policy and storage class, with the unused storage billed and the time when charges end.
    """
    return summarise_early_deletes(Planner.of_snapshot(spark, data_dir, run_time))
