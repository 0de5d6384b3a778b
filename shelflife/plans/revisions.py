"""Upsert submitted config revisions into the policy table and preview their impact."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals
from shelflife.functions.clock import resolve_run_time
from shelflife.operators.joins import lookup_join
from shelflife.operators.latest import latest_per_key
from shelflife.plans.cutoffs import get_strictest_cutoffs
from shelflife.plans.manifest import LISTING_COLUMNS
from shelflife.plans.planner import LOCATION_KEY, Inventory, Planner
from shelflife.plans.policies import DATASET_KEY, validate_entries
from shelflife.session import checkpointed, materialize_with_metric
from shelflife.sinks.tables import write_table, written
from shelflife.sources.config import ENTRY_FIELDS, explode_entries, parse_documents
from shelflife.sources.snapshot import Snapshot

ENTRY_KEY = ["config_name", "entry_key"]
ID_HASH_BUCKETS = 1024
_CURRENT, _PROPOSED = 1, 2


def diff_entries(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Diff the current entries against each config's latest parseable revision.

    The ``action`` is ``INSERT``, ``UPDATE``, ``DELETE`` or ``KEEP``. Entry fields hold the new values, or the old
    values for a deleted entry.
    """
    parsed_revisions = (
        parse_documents(revisions).filter("entry_map IS NOT NULL").drop("body")
    )
    latest_revisions = checkpointed(
        latest_per_key(
            parsed_revisions, ["config_name"], ["submitted_at", "revision_id"]
        )
    )
    entry_struct = f"struct({', '.join(ENTRY_FIELDS)})"
    new_entries = (
        explode_entries(latest_revisions, "config_name")
        .filter("state = 'ENTRY'")
        .selectExpr(*ENTRY_KEY, f"{entry_struct} AS new")
    )
    old_entries = lookup_join(
        entries.selectExpr(
            *ENTRY_KEY, "policy_id AS old_policy_id", f"{entry_struct} AS old"
        ),
        latest_revisions.selectExpr("config_name", "true AS revised"),
        ["config_name"],
        "left",
    )
    action_expr = """CASE WHEN old IS NULL THEN 'INSERT' WHEN revised IS NULL OR old <=> new THEN 'KEEP'
                     WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END"""
    return (
        old_entries.join(new_entries, ENTRY_KEY, "full")
        .selectExpr(
            *ENTRY_KEY,
            f"{action_expr} AS action",
            "old_policy_id",
            "coalesce(new, old) AS entry",
        )
        .select(*ENTRY_KEY, "action", "old_policy_id", "entry.*")
    )


def apply_entry_changes(changes: DataFrame, next_policy_id: int) -> DataFrame:
    """Return the updated policy table. Existing entries keep their ID; new IDs are ``next_policy_id`` or higher.

    New entries are numbered within hash buckets, which is deterministic and avoids a single-partition sort.
    """
    row_index = "row_number() OVER (PARTITION BY stripe ORDER BY old_policy_id NULLS FIRST, config_name, entry_key) - 1L"
    return (
        changes.filter("action != 'DELETE'")
        .selectExpr(
            "*", f"pmod(xxhash64(config_name, entry_key), {ID_HASH_BUCKETS}) AS stripe"
        )
        .selectExpr(
            f"coalesce(old_policy_id, {next_policy_id} + ({row_index}) * {ID_HASH_BUCKETS} + stripe) AS policy_id",
            *ENTRY_KEY,
            *ENTRY_FIELDS,
        )
    )


def compute_change_impact(
    current: DataFrame, proposed: DataFrame, lake: Inventory, run_time: datetime
) -> DataFrame:
    """Aggregate by bucket the objects that only the proposed entries delete (``NEWLY_DELETED``) or keep (``SPARED``).

    Both versions are planned together to avoid scanning the lake once per version. Each rule has a bitmask of the
    versions in which it is the strictest rule for its dataset.
    """
    entries = current.selectExpr(*ENTRY_FIELDS, f"{_CURRENT} AS version").union(
        proposed.selectExpr(*ENTRY_FIELDS, f"{_PROPOSED} AS version")
    )
    planner = Planner(written(validate_entries(entries)), lake, run_time)
    rules = (
        get_strictest_cutoffs(planner.cutoffs, "version")
        .groupBy(*DATASET_KEY, "cutoff")
        .agg(F.expr("bit_or(version) AS versions"))
    )
    locations = (
        planner.places(rules, "versions")
        .groupBy(*LOCATION_KEY)
        .agg(F.expr("bit_or(versions) AS versions"))
    )
    return (
        planner.removals(locations, LISTING_COLUMNS)
        .groupBy(*LISTING_COLUMNS)
        .agg(
            F.expr(
                f"decode(bit_or(versions), {_CURRENT}, 'SPARED', {_PROPOSED}, 'NEWLY_DELETED') AS effect"
            )
        )
        .filter("effect IS NOT NULL")
        .groupBy("bucket_name", "effect")
        .agg(*object_totals(), F.expr("max(time_created) AS newest_created"))
    )


def policy_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the submitted revisions into the policy table, write the result, and return the changes.

    A config's latest parseable revision replaces all its entries. Returns one row per config and entry key, with
    its ``action``. Existing entries keep their ID in the new ``retention_policies`` table.
    """
    lake = Snapshot(spark, data_dir)
    changes, next_policy_id = materialize_with_metric(
        diff_entries(lake.entries, lake.table("config_revisions")),
        "coalesce(max(old_policy_id), 0) + 1",
    )
    write_table(
        apply_entry_changes(changes, next_policy_id), output_dir, "retention_policies"
    )
    return changes


def config_change_impact(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Preview how much data the submitted revisions would newly delete or retain.

    Returns one row per bucket and ``effect``. Objects deleted under both versions are excluded, even if by
    different policies.
    """
    lake = Snapshot(spark, data_dir)
    proposed = diff_entries(lake.entries, lake.table("config_revisions")).filter(
        "action != 'DELETE'"
    )
    return compute_change_impact(
        lake.entries, proposed, lake, resolve_run_time(run_time)
    )
