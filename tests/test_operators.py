"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from shelflife.operators.directories import (
    directories,
    join_objects_to_directories,
    exclude_locations,
)
from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.latest import latest_per_key
from shelflife.operators.prefixes import (
    PrefixIndex,
    join_on_prefix,
    join_on_file_or_ancestor,
    join_on_ancestor,
)
from shelflife.operators.reachability import find_reachable_nodes
from shelflife.operators.unions import except_distinct
from shelflife.session import create_local_df

NAMES = ["x", "x/", "x/1", "x/y/1", "x//1", "x_v2/1", "x/y", "é/😀/1", "X/1"]
URIS = [f"gs://b/{name}" for name in NAMES] + ["gs://bb/x/1"]
LOCATIONS = [
    f"gs://b/{name}" for name in ("x", "x/", "x/y", "x/y/1", "x_v", "é/😀", "none")
]


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def make_string_df(spark, column: str, values: list):
    return create_local_df(spark, [(value,) for value in values], f"{column} string")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_matches_plain_join(spark, how):
    keys = [1] * 60 + [None] * 20 + list(range(2, 12))
    left_df = create_local_df(
        spark, [(key, i % 25) for i, key in enumerate(keys)], "key int, value int"
    )
    right_df = create_local_df(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    expected = collect_multiset(left_df.join(right_df, "key", how))
    assert collect_multiset(lookup_join(left_df, right_df, ["key"], how)) == expected
    assert (
        collect_multiset(
            Lookup(right_df).join(
                left_df,
                ["key"],
                how,
                left_df.groupBy("key").count().toDF("key", "n_rows"),
            )
        )
        == expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(2000).selectExpr("if(id < 1500, 0, id) AS key", "id")
    joined_df = lookup_join(skewed_df, spark.range(2000).toDF("key"), ["key"])
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 800


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "repeat('gs://bucket/folder', 500) AS place"
    ).write.parquet(str(tmp_path / "places"))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000
    assert not Lookup(spark.read.parquet(str(tmp_path / "places"))).fits


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    ids_df = spark.range(3000)
    unknown_size_df = ids_df.join(ids_df.selectExpr("id", "id AS other"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        assert Lookup(unknown_size_df).fits
        assert not Lookup(
            unknown_size_df.selectExpr("id", "repeat('x', 100) AS wide")
        ).fits
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ancestor_join_matches_all_ancestor_folders(spark):
    joined_df = join_on_ancestor(
        make_string_df(spark, "uri", URIS * 2),
        make_string_df(spark, "place", [*LOCATIONS, None]),
        "place",
    )
    expected = Counter(
        (uri, location)
        for uri in URIS * 2
        for location in LOCATIONS
        if uri.startswith(f"{location}/")
    )
    assert collect_multiset(joined_df.select("uri", "place")) == expected
    assert "NestedLoop" not in physical_plan(
        joined_df
    ) and "Cartesian" not in physical_plan(joined_df)


def test_left_ancestor_join_keeps_unmatched_rows(spark):
    joined_df = PrefixIndex(make_string_df(spark, "place", LOCATIONS), "place").above(
        make_string_df(spark, "uri", URIS), how="left"
    )
    actual = {
        uri: set(locations)
        for uri, locations in joined_df.groupBy("uri")
        .agg(F.collect_set("place"))
        .collect()
    }
    assert actual == {
        uri: {location for location in LOCATIONS if uri.startswith(f"{location}/")}
        for uri in URIS
    }


def test_file_unit_matches_only_exact_uri(spark):
    units = [
        (location, kind)
        for location in [*LOCATIONS, "gs://b"]
        for kind in ("FILE", "FOLDER")
    ]
    units_df = create_local_df(spark, units, "place string, unit_kind string")
    joined_df = join_on_file_or_ancestor(
        make_string_df(spark, "uri", URIS), units_df, "place"
    )
    assert collect_multiset(joined_df.select("uri", "place", "unit_kind")) == Counter(
        (uri, location, kind)
        for uri in URIS
        for location, kind in units
        if (uri == location if kind == "FILE" else uri.startswith(f"{location}/"))
    )


def test_prefix_join_matches_partial_path_segments(spark):
    uris_df = make_string_df(spark, "uri", URIS).selectExpr(
        "*", "split_part(uri, '/', 3) AS bucket"
    )
    prefixes_df = make_string_df(spark, "start", LOCATIONS).selectExpr(
        "*", "'b' AS bucket"
    )
    joined_df = join_on_prefix(uris_df, "uri", prefixes_df, "start", within="bucket")
    assert collect_multiset(joined_df.select("uri", "start")) == Counter(
        (u, p) for u in URIS for p in LOCATIONS if u.startswith(p)
    )


def test_exclude_locations_returns_each_remaining_object_once(spark):
    objects_df = make_string_df(spark, "uri", URIS * 2)
    remaining_df = join_objects_to_directories(
        objects_df,
        exclude_locations(
            directories(objects_df), make_string_df(spark, "place", LOCATIONS), "place"
        ),
    )
    expected = Counter(
        (uri,)
        for uri in URIS
        if not any(uri.startswith(f"{location}/") for location in LOCATIONS)
    )
    assert collect_multiset(remaining_df.select("uri")) == expected


def test_except_distinct_deduplicates_and_is_null_safe(spark):
    result_df = except_distinct(
        make_string_df(spark, "name", ["a", "a", "b", "b", None, ""]),
        make_string_df(spark, "name", ["b", None, "c"]),
    )
    assert collect_multiset(result_df) == Counter([("a",), ("",)])


def test_latest_per_key_keeps_latest_row_and_orders_nulls_first(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, None),
        ("a", 1, 0, "z"),
        (None, None, 0, "k"),
        (None, None, 0, "k"),
    ]
    latest_df = latest_per_key(
        create_local_df(spark, rows, "key string, at int, id int, value string"),
        ["key"],
        ["at", "id"],
    )
    assert collect_multiset(latest_df) == Counter(
        [("a", 1, 1, None), (None, None, 0, "k")]
    )


def reference_bfs(origins: list[int], edges: list[tuple[int, int]]) -> Counter:
    adjacency = defaultdict(list)
    path_lengths = defaultdict(list)
    for source, destination in edges:
        adjacency[source].append(destination)
    for origin in origins:
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for neighbor in set(adjacency[node]) - hops.keys():
                hops[neighbor] = hops[node] + 1
                path_lengths[neighbor].append(hops[neighbor])
                queue.append(neighbor)
    return Counter(
        (node, min(lengths), len(lengths)) for node, lengths in path_lengths.items()
    )


def test_reachability_matches_bfs_on_long_chains_cycles_and_random_graphs(spark):
    rng = random.Random(5)
    random_edges = [(rng.randrange(25), rng.randrange(4, 25)) for _ in range(40)]
    chain = [(0, 100), *((node, node + 1) for node in range(100, 400))]
    unreachable_cycle = [(500, 501), (501, 502), (502, 500), (502, 503)]
    reachable_cycle = [(1, 600), (600, 601), (601, 600), (601, 601)]
    edges = random_edges + chain + unreachable_cycle + reachable_cycle
    origins_df = create_local_df(
        spark, [(origin,) for origin in range(3)], "origin bigint"
    )
    reachable_df = find_reachable_nodes(
        origins_df, create_local_df(spark, edges, "source bigint, destination bigint")
    )
    assert collect_multiset(reachable_df) == reference_bfs([0, 1, 2], edges)
