"""Conflict detection for overlapping folder policies, where one deletes objects that another retains."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals, sum_columns
from shelflife.functions.clock import resolve_run_time
from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.plans.cutoffs import IS_EXPIRED
from shelflife.plans.planner import Inventory, Planner
from shelflife.plans.policies import (
    DATASET_KEY,
    FOLDER_ROUTES,
    get_datasets,
    route_in,
    validate_entries,
)
from shelflife.plans.units import file_day_sql, with_folder, with_period
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot

_DATASET_STRUCT = f"struct({', '.join(DATASET_KEY)}) AS dataset"
_RULE_STRUCT = "struct(dataset, cutoff)"


def find_overlapping_policies(policies: DataFrame) -> DataFrame:
    """Return the folder policies whose target equals, contains or is nested under another policy's target."""
    target_counts = policies.groupBy("target").count()
    nested_targets = join_on_ancestor(
        target_counts.selectExpr("target AS inner"),
        target_counts.select("target"),
        "target",
        "inner",
    )
    shared_targets = target_counts.filter("count > 1").select("target")
    overlapping_targets = (
        nested_targets.selectExpr("explode(array(inner, target)) AS target")
        .unionByName(shared_targets)
        .distinct()
    )
    return lookup_join(policies, overlapping_targets, ["target"], "left_semi")


def _aggregate_object_classes(planner: Planner) -> DataFrame:
    """Aggregate object and byte counts by ``readings``: the datasets covering an object and its period in each."""
    listing = planner.lake.objects.select("uri", "size_bytes", "time_created")
    dataset_objects = with_period(
        with_folder(
            join_on_ancestor(
                listing, get_datasets(planner.policies, *FOLDER_ROUTES), "target"
            )
        )
    )
    dated_expr = (
        f"if(route = 'AGED_FILES', {file_day_sql(planner.run_time)}, dated) AS dated"
    )
    return (
        dataset_objects.selectExpr(
            "size_bytes",
            "uri",
            f"struct({_DATASET_STRUCT}, week_id, {dated_expr}) AS reading",
        )
        .groupBy("size_bytes", "uri")
        .agg(F.expr("sort_array(collect_set(reading)) AS readings"))
        .groupBy("readings")
        .agg(*object_totals())
    )


def find_conflicts(
    policies: DataFrame, lake: Inventory, run_time: datetime
) -> DataFrame:
    """Return ordered pairs of folder policies, with totals for the objects the first deletes and the second retains.

    To avoid joining objects directly to policies, objects are grouped into classes with the same datasets and
    periods, and policies into rules with the same dataset and cutoff. Only conflicting rule pairs are expanded
    back into policy pairs.
    """
    planner = Planner(
        checkpointed(
            find_overlapping_policies(policies.filter(route_in(*FOLDER_ROUTES)))
        ),
        lake,
        run_time,
    )
    object_classes = checkpointed(_aggregate_object_classes(planner))
    weeks = object_classes.selectExpr("inline(readings)").select("dataset.*", "week_id")
    policy_cutoffs = checkpointed(
        planner.cutoffs_from(weeks).selectExpr("policy_id", _DATASET_STRUCT, "cutoff")
    )
    rules = Lookup(policy_cutoffs.drop("policy_id").distinct())

    def join_rules(df: DataFrame) -> DataFrame:
        return rules.join(df.selectExpr("*", "inline(readings)"), ["dataset"])

    expired_classes = (
        join_rules(object_classes)
        .filter(IS_EXPIRED)
        .selectExpr(*object_classes.columns, f"{_RULE_STRUCT} AS removing")
    )
    conflicts = (
        join_rules(expired_classes)
        .filter(f"NOT {IS_EXPIRED}")
        .groupBy("removing", F.expr(f"{_RULE_STRUCT} AS keeping"))
        .agg(*sum_columns("n_objects", "n_bytes"))
    )
    for side in ("removing", "keeping"):
        policy_lookup = policy_cutoffs.selectExpr(
            f"{_RULE_STRUCT} AS {side}", f"policy_id AS {side}_policy_id"
        )
        conflicts = lookup_join(conflicts, policy_lookup, [side])
    return conflicts.selectExpr(
        "removing_policy_id",
        "keeping_policy_id",
        "removing.dataset.target = keeping.dataset.target AS same_target",
        "n_objects",
        "n_bytes",
    )


def policy_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Find folder policies, across all configs, that delete objects another policy would retain.

    Returns one row per pair of deleting and retaining policies, with the affected object and byte counts.
    At run time, the deleting policy takes precedence.
    """
    lake = Snapshot(spark, data_dir)
    return find_conflicts(
        checkpointed(validate_entries(lake.entries)), lake, resolve_run_time(run_time)
    )
