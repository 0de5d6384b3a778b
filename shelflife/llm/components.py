"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps alternate until every component is a star rooted at its minimum node; see Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Here the small-star step contracts all edges in a batch,
rather than one node's edges at a time, which eliminates most iterations.

Each iteration is written to a table. A checkpoint would inherit its joins' size estimate, which each iteration cubes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import Batches, rebatch_by_group
from shelflife.llm.spread import salted_join
from shelflife.session import materialize_with_metric
from shelflife.sinks.tables import written


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star: return the sorted non-root nodes and the minimum node each is connected to."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def _small_star(batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "node"):
        nodes, roots = to_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
        yield pa.record_batch({"node": nodes, "root": roots})


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Aggregate the neighbours of each node, keyed by ``root``.

    ``parents`` counts the smaller neighbours, ``parent`` is their minimum, and ``copies`` counts the larger ones.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (root, parent)")
    return endpoints.groupBy("root").agg(
        F.count("parent").alias("parents"),
        F.min("parent").alias("parent"),
        F.count_if(F.isnull("parent")).alias("copies"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component (``root``). Roots get no row of their own.

    ``edges`` must be a materialized DataFrame with the same two columns and ``root`` as the smaller endpoint.
    Duplicate edges are allowed.
    """
    convergence_expr = "struct(sum(copies) AS edges, bool_or(parents > 1 OR (parents > 0 AND copies > 0)) AS unsettled)"
    while True:
        degrees, metrics = materialize_with_metric(
            _aggregate_neighbours(edges).filter("copies > 0 OR parents > 1"),
            convergence_expr,
            written,
        )
        if not metrics.unsettled:
            return edges
        joined = salted_join(
            edges,
            degrees.filter("copies > 0"),
            ["root"],
            metrics.edges,
            "left",
            spread_by="node",
        )
        large_star = joined.selectExpr("node", "coalesce(parent, root) AS root")
        partitioned = large_star.repartition("node").sortWithinPartitions("node")
        edges = written(partitioned.mapInArrow(_small_star, "node long, root long"))
