"""Safety checks to run on a plan before anything is deleted."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import timestamp_literal, resolve_run_time
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import join_on_file_or_ancestor, join_on_ancestor
from shelflife.operators.reachability import find_reachable_nodes
from shelflife.operators.unions import union_by_name
from shelflife.plans.planner import Planner
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot

RECENT_USE_WINDOW = timedelta(days=14)


def find_location_overlaps(tables: DataFrame, dropped_tables: DataFrame) -> DataFrame:
    """Return pairs of dropped and retained tables whose locations are identical or nested."""
    dropped = dropped_tables.selectExpr(
        "table_id AS dropped_table_id", "location AS dropped_location"
    )
    retained = lookup_join(
        tables, dropped_tables.select("table_id"), ["table_id"], "left_anti"
    ).selectExpr("table_id AS kept_table_id", "location AS kept_location")
    same_or_contains = join_on_ancestor(
        retained, dropped, "dropped_location", "concat(kept_location, '/')"
    ).selectExpr(
        "*", "if(kept_location = dropped_location, 'SAME', 'CONTAINS') AS relation"
    )
    inside = join_on_ancestor(
        dropped, retained, "kept_location", "dropped_location"
    ).selectExpr("*", "'INSIDE' AS relation")
    return same_or_contains.unionByName(inside).select(
        "dropped_table_id",
        "kept_table_id",
        "relation",
        "dropped_location",
        "kept_location",
    )


def find_dependent_views(tables: DataFrame, dropped_tables: DataFrame) -> DataFrame:
    """Return the views that depend on a dropped table, directly or transitively."""
    views = tables.filter("table_type = 'VIEW'")
    dependencies = views.selectExpr(
        "table_id AS destination", "explode(reads_from) AS name"
    ).selectExpr("destination", "lower(name) AS full_name")
    # Retained tables cannot break a view, so dependencies on them are excluded from the graph.
    source_nodes = union_by_name(views, dropped_tables).selectExpr(
        "full_name", "table_id AS source"
    )
    edges = lookup_join(dependencies, source_nodes, ["full_name"]).select(
        "source", "destination"
    )
    return (
        find_reachable_nodes(dropped_tables.selectExpr("table_id AS origin"), edges)
        .join(views.selectExpr("table_id AS node", "full_name"), "node")
        .selectExpr(
            "node AS table_id",
            "full_name AS view_name",
            "hops",
            "n_origins AS n_dropped",
        )
    )


def find_recently_read_units(
    plan: DataFrame, reads: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the plan rows whose data was read in ``[since, until)``, with read and distinct reader counts.

    Reads are aggregated once per location, even if several plan rows share it.
    """
    units_with_location = checkpointed(
        plan.filter("location IS NOT NULL").drop("route")
    )
    recent_reads = reads.filter(
        f"read_at >= {timestamp_literal(since)} AND read_at < {timestamp_literal(until)}"
    )
    distinct_reads = recent_reads.select(
        "read_id", "uri", "reader_id", "read_at"
    ).distinct()
    location_key = ["location", "unit_kind"]
    read_stats = (
        join_on_file_or_ancestor(
            distinct_reads,
            units_with_location.select(*location_key).distinct(),
            "location",
        )
        .groupBy(*location_key)
        .agg(
            F.expr("count(*) AS n_reads"),
            F.expr("count(DISTINCT reader_id) AS n_readers"),
            F.expr("max(read_at) AS last_read"),
        )
    )
    return lookup_join(units_with_location, read_stats, location_key).select(
        "policy_id", "unit", "unit_kind", "n_reads", "n_readers", "last_read"
    )


def shared_location_hazards(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report cases where deleting an expired table's directory would also delete a retained table's data.

    Returns one row per overlapping pair of dropped and retained tables. Their locations are the ``SAME``, or the
    dropped location ``CONTAINS`` the retained one or is ``INSIDE`` it.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, ("AGED_TABLES",))
    return find_location_overlaps(
        planner.lake.tables, checkpointed(planner.dropped_tables())
    )


def broken_views(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report every view that would break once the expired tables are dropped.

    Returns one row per view, with the number of dropped tables it depends on and the ``hops`` to the nearest one.
    """
    planner = Planner.of_snapshot(spark, data_dir, run_time, ("AGED_TABLES",))
    return find_dependent_views(
        planner.lake.tables, checkpointed(planner.dropped_tables())
    )


def expired_but_read(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report planned deletes of data that was read in the two weeks before the run.

    Returns one row per plan row with successful reads, including its read count, reader count and last read time.
    """
    run_time = resolve_run_time(run_time)
    plan = Planner.of_snapshot(spark, data_dir, run_time).plan()
    return find_recently_read_units(
        plan,
        Snapshot(spark, data_dir).served_reads,
        run_time - RECENT_USE_WINDOW,
        run_time,
    )
