"""Directed graph reachability: the nodes reachable from a set of origins, with hop counts and origin counts.

Each iteration is materialized as a table. A checkpoint would inherit the size estimate of its joins, which is
squared on every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.joins import Lookup
from shelflife.operators.unions import union_by_name
from shelflife.session import new_temp_dir_uri, materialize_with_metric
from shelflife.sinks.tables import write_table, written


def _find_anchors(edges: Lookup) -> Lookup:
    """Map each ``node`` with incoming edges to its nearest ``anchor`` (itself or upstream) and the ``distance`` from it.

    An anchor is a node with multiple incoming edges or none. Every path to any other node passes through its anchor.
    Uses pointer jumping, so the number of iterations is logarithmic in the length of a chain. Nodes on a cycle with
    no entry edge have no anchor and are excluded.
    """
    pointers = edges.frame.groupBy(F.expr("destination AS node")).agg(
        F.expr("if(count(*) > 1, min(destination), min(source)) AS anchor"),
        F.expr("if(count(*) > 1, 0L, 1L) AS distance"),
        F.expr("count(*) > 1 AS settled"),
    )
    pointers, n_unresolved = materialize_with_metric(
        pointers, "count_if(NOT settled)", written
    )
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        next_pointers = Lookup(
            pointers.selectExpr(
                "node AS anchor", "struct(anchor, distance, settled) AS next"
            )
        )
        updated_pointers = next_pointers.join(pointers, ["anchor"], "left").selectExpr(
            "node",
            "coalesce(next.anchor, anchor) AS anchor",
            "distance + coalesce(next.distance, 0) AS distance",
            "coalesce(next.settled, true) AS settled",
        )
        prev_n_unresolved = n_unresolved
        pointers, n_unresolved = materialize_with_metric(
            updated_pointers, "count_if(NOT settled)", written
        )
    return Lookup(pointers.filter("settled").drop("settled"))


def _find_shortest_paths(origins: DataFrame, weighted_edges: Lookup) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to each reachable ``anchor``.

    Each iteration expands only the previous iteration's frontier and writes only the new or shorter paths.
    """
    spark = origins.sparkSession
    path_key = ["origin", "anchor"]
    temp_dir = new_temp_dir_uri(spark, "paths")
    table_names = []

    def write_iteration(paths: DataFrame) -> DataFrame:
        table_names.append(f"pass-{len(table_names)}")
        return write_table(paths, temp_dir, table_names[-1])

    frontier, frontier_size = materialize_with_metric(
        origins.selectExpr("origin", "origin AS anchor", "0L AS hops"),
        "count(*)",
        write_iteration,
    )
    known_paths = frontier
    while frontier_size:
        expanded = weighted_edges.join(frontier, ["anchor"]).groupBy(
            "origin", F.expr("destination AS anchor")
        )
        candidates = Lookup(expanded.agg(F.expr("min(hops + length) AS hops")))
        existing_paths = candidates.join(
            known_paths, path_key, "left_semi"
        ).withColumnRenamed("hops", "known")
        min_aggs = [F.min(name).alias(name) for name in ("hops", "known")]
        compared = (
            union_by_name(candidates.frame, existing_paths)
            .groupBy(*path_key)
            .agg(*min_aggs)
        )
        frontier, frontier_size = materialize_with_metric(
            compared.filter("known IS NULL OR hops < known").drop("known"),
            "count(*)",
            write_iteration,
        )
        known_paths = spark.read.schema(frontier.schema).parquet(
            *(f"{temp_dir}/{name}" for name in table_names)
        )
    return known_paths.groupBy(*path_key).agg(F.expr("min(hops) AS hops"))


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from an ``origin`` along edges from ``source`` to ``destination``.

    ``hops`` is the shortest path length and ``n_origins`` is the number of origins that reach the node. Origins must
    have no incoming edges. Cycles are allowed and depth is unlimited. Paths are tracked per origin only at nodes
    where they merge; all other nodes derive both values from their anchor.
    """
    distinct_edges = Lookup(edges.filter("source != destination").distinct())
    anchors = _find_anchors(distinct_edges)
    merge_nodes = Lookup(
        anchors.frame.filter("distance = 0").selectExpr("node AS destination")
    )
    incoming_edges = merge_nodes.join(
        distinct_edges.frame, ["destination"], "left_semi"
    ).withColumnRenamed("source", "node")
    weighted_edges = anchors.join(incoming_edges, ["node"], "left").selectExpr(
        "coalesce(anchor, node) AS anchor",
        "destination",
        "coalesce(distance, 0) + 1 AS length",
    )
    reachable_anchors = (
        _find_shortest_paths(origins, Lookup(weighted_edges))
        .groupBy("anchor")
        .agg(F.expr("min(hops) AS hops"), F.expr("count(*) AS n_origins"))
    )
    reachable_nodes = Lookup(reachable_anchors).join(anchors.frame, ["anchor"])
    return reachable_nodes.selectExpr(
        "node", "int(hops + distance) AS hops", "n_origins"
    )
