"""Registry of snapshot queries, keyed by name. Each takes a SparkSession and the snapshot directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelflife.jobs import lake_run
from shelflife.models import growth, reread, suggestions
from shelflife.plans import (
    calendars,
    dry_run,
    guard,
    holds,
    manifest,
    policies,
    revisions,
)
from shelflife.reports import (
    catalog_drift,
    conflicts,
    durations,
    health,
    history,
    impact,
    inventory,
    migration,
    safety,
    side_effects,
    targets,
    usage,
    violations,
)
from shelflife.sources import config, notifications
from shelflife.streaming import bursts, cutoffs, expiry_queue, listing, rolling_window

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        config.config_load,
        policies.policy_validation,
        revisions.policy_upsert,
        revisions.config_change_impact,
        calendars.calendar_weeks,
        calendars.calendar_latest,
        dry_run.policy_cutoffs,
        dry_run.plan_path_week_partitions,
        dry_run.plan_path_date_partitions,
        dry_run.plan_score_folders,
        dry_run.plan_aged_files,
        dry_run.plan_table_week_partitions,
        dry_run.plan_table_date_partitions,
        dry_run.plan_aged_tables,
        dry_run.retention_plan,
        manifest.delete_manifest,
        manifest.recursive_delete_roots,
        manifest.stale_plan_recheck,
        lake_run.lake_retention_run,
        notifications.inventory_merge,
        impact.impact_report,
        impact.exclusive_impact,
        durations.duration_sweep,
        durations.expiry_schedule,
        durations.shortest_safe_duration,
        conflicts.policy_conflicts,
        guard.wipeout_guard,
        holds.legal_hold_exclusions,
        guard.guarded_delete_manifest,
        targets.policy_target_check,
        safety.shared_location_hazards,
        safety.broken_views,
        safety.expired_but_read,
        side_effects.collateral_data_loss,
        side_effects.early_delete_charges,
        health.week_window_health,
        health.unexpirable_objects,
        health.partition_column_check,
        health.ungoverned_storage,
        catalog_drift.orphan_table_folders,
        catalog_drift.dangling_partitions,
        migration.loose_path_rule_diff,
        migration.latest_partition_order_check,
        history.run_summary,
        history.failed_delete_retries,
        history.failure_causes,
        history.deletion_verification,
        history.reads_after_deletion,
        history.unplanned_deletes,
        violations.legal_hold_violations,
        inventory.partition_spec_values,
        inventory.path_partition_inventory,
        inventory.folder_age_rollup,
        inventory.approx_object_age_quantiles,
        usage.approx_read_age_quantiles,
        usage.approx_working_set,
        growth.storage_growth_forecast,
        reread.reread_risk_model,
        suggestions.suggest_policies,
        listing.stream_inventory_upsert,
        cutoffs.stream_week_cutoffs,
        cutoffs.stream_expired_on_arrival,
        expiry_queue.stream_file_expiry,
        bursts.stream_delete_bursts,
        rolling_window.stream_scores_rolling_window,
    )
}
