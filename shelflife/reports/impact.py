"""Impact reports: the storage a deletion plan would free, attributed to policies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals, sum_columns
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import build_expiry_bands
from shelflife.plans.manifest import manifest
from shelflife.plans.planner import IN_BAND, LOCATION_KEY, Planner
from shelflife.plans.policies import DATASET_KEY
from shelflife.session import checkpointed

_MEASURES = ["n_units", "n_objects", "n_bytes", "n_table_rows"]
_SCOPE_KEY = ["scope", "config_name", "policy_id"]


def _aggregate_shares(planner: Planner, bands: DataFrame) -> DataFrame:
    """Aggregate units and objects by ``share``, with one row for each ``band_id`` that deletes that share.

    A share is a group of objects under the same set of locations, or of units expired by the same set of bands.
    """
    location_id_expr = (
        f"unhex(md5(to_json(struct({', '.join(LOCATION_KEY)})))) AS place_id"
    )
    locations = checkpointed(
        planner.places(bands, "band_id").distinct().selectExpr("*", location_id_expr)
    )
    object_shares = (
        planner.removals(locations.drop("band_id").distinct(), ["size_bytes", "uri"])
        .groupBy("size_bytes", "uri")
        .agg(F.expr("sort_array(collect_set(place_id)) AS places"))
        .groupBy("places")
        .agg(*object_totals())
        .selectExpr(
            "n_objects",
            "n_bytes",
            "md5(to_json(places)) AS share",
            "explode(places) AS place_id",
        )
    )
    unit_shares = (
        planner.with_rules(planner.units, bands)
        .filter(IN_BAND)
        .groupBy("unit_kind", "unit")
        .agg(
            F.expr("sort_array(collect_set(band_id)) AS bands"),
            F.expr("greatest(max(num_rows), 0) AS n_table_rows"),
        )
        .groupBy("bands")
        .agg(F.expr("count(*) AS n_units"), *sum_columns("n_table_rows"))
        .selectExpr(
            "n_units",
            "n_table_rows",
            "md5(to_json(bands)) AS share",
            "explode(bands) AS band_id",
        )
    )
    return union_by_name(
        object_shares.join(locations.select("place_id", "band_id"), "place_id"),
        unit_shares,
    ).fillna(0, _MEASURES)


def summarise_impact(planner: Planner) -> DataFrame:
    """Count the units, objects, bytes and table rows that would be deleted per policy, per config and in total.

    Data deleted by several policies is counted once per scope, so a total can be less than the sum of its parts.
    Units and objects are pre-aggregated before the join to policies.
    """
    bands = checkpointed(
        build_expiry_bands(planner.cutoffs).select(
            *DATASET_KEY, "since", "cutoff", "band_id"
        )
    )
    shares = _aggregate_shares(planner, bands)
    policies = planner.cutoffs.selectExpr(
        *DATASET_KEY, "policy_id", "config_name", "cutoff AS policy_cutoff"
    )
    policy_shares = planner.with_rules(shares.join(bands, "band_id"), policies)
    scopes_expr = """inline(array(
        struct('POLICY' AS scope, config_name, policy_id),
        struct('CONFIG' AS scope, config_name, bigint(NULL) AS policy_id),
        struct('TOTAL' AS scope, string(NULL) AS config_name, bigint(NULL) AS policy_id)))"""
    # Individual files count as units only under AGED_FILES policies.
    unit_count_expr = "n_units + if(route = 'AGED_FILES', n_objects, 0) AS n_units"
    deduplicated_shares = (
        policy_shares.filter("cutoff <= policy_cutoff")
        .selectExpr(
            "share",
            unit_count_expr,
            "n_objects",
            "n_bytes",
            "n_table_rows",
            scopes_expr,
        )
        .groupBy("share", *_SCOPE_KEY)
        .agg(*(F.expr(f"max({measure}) AS {measure}") for measure in _MEASURES))
    )
    # Placeholder rows without measures ensure that every scope appears, even if it has no deletions.
    total_placeholder = planner.policies.sparkSession.sql("SELECT 'TOTAL' AS scope")
    return (
        union_by_name(
            deduplicated_shares,
            planner.policies.selectExpr(scopes_expr),
            total_placeholder,
        )
        .groupBy(*_SCOPE_KEY)
        .agg(*sum_columns(*_MEASURES))
    )


def summarise_exclusive_impact(planner: Planner) -> DataFrame:
    """Summarise, per valid policy, the objects that only it deletes and that pausing it would therefore retain."""
    exclusive_totals = (
        manifest(planner)
        .filter("n_policies = 1")
        .groupBy("policy_id")
        .agg(*object_totals())
    )
    valid_policies = planner.policies.filter("status = 'OK'")
    return valid_policies.join(exclusive_totals, "policy_id", "left").selectExpr(
        "policy_id",
        "route",
        "target",
        "coalesce(n_objects, 0) AS n_objects",
        "coalesce(n_bytes, 0) AS n_bytes",
    )


def impact_report(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report dry-run totals for each policy, each config and the whole lake.

    Returns one row per ``scope``, with the units, objects, bytes and catalog row counts to delete, including zeros.
    """
    return summarise_impact(Planner.of_snapshot(spark, data_dir, run_time))


def exclusive_impact(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report the data deleted exclusively by each policy, to show whether pausing it would retain anything.

    Returns one row per valid policy. Zero means it expires nothing today, or only data that other policies also expire.
    """
    return summarise_exclusive_impact(Planner.of_snapshot(spark, data_dir, run_time))
