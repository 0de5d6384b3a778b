"""Tests comparing SimHash fingerprints, edges and connected components with brute-force references."""

import random

import pytest
import xxhash

from shelflife.llm import queries
from shelflife.llm.components import find_connected_components
from shelflife.llm.corpus import read_table
from shelflife.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from shelflife.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for doc_id in queue:
            neighbours = [
                other_id
                for other_id in fingerprints.keys() - components
                if (fingerprints[doc_id] ^ fingerprints[other_id]).bit_count()
                <= max_distance
            ]
            components |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return components


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_fingerprints_and_components_match_reference_on_edge_case_rows(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in EDGE_CASE_ROWS
    }
    expected = [
        (
            doc_id,
            signed(fingerprints[doc_id]),
            reference_components(fingerprints)[doc_id],
        )
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        find_near_duplicates(make_edge_case_documents(spark))
    ) == sorted(expected)


def test_empty_input_returns_no_components(spark):
    assert not find_near_duplicates(make_documents(spark, [])).collect()


def test_matches_all_pairs_comparison_on_sample(spark, sample_snapshot):
    docs = read_table(spark, sample_snapshot, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    assert collect_sorted(queries.near_duplicates(spark, sample_snapshot)) == sorted(
        expected
    )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(4, 8192), (4, 150), (2, 100)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_rows):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 5)) for _ in range(500)
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        )
    fingerprints += [centre] * 400
    rng.shuffle(fingerprints)
    fingerprints_df = create_local_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "doc_id long, fingerprint long",
    )
    components_df = cluster_fingerprints(fingerprints_df, distance, bucket_rows)
    assert collect_sorted(components_df, "doc_id", "component_id") == sorted(
        reference_components(dict(enumerate(fingerprints)), distance).items()
    )


def test_connects_long_chains_and_hubs_across_partitions(spark, no_broadcasts):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5001, 5000),
        (5001, 5000),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = (
        dict.fromkeys(range(1, 400), 0)
        | dict.fromkeys([*range(1001, 1300), 2000], 1000)
        | {5001: 5000}
    )
    assert collect_sorted(find_connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_keeps_one_document_per_near_duplicate_cluster(spark):
    text = generate_text(4, 3000)
    docs_df = make_documents(
        spark,
        [
            (3, text),
            (1, f"{text} and more"),
            (2, generate_text(5, 3000)),
            (4, text.replace("the", "THE")),
        ],
    )
    assert collect_sorted(drop_near_duplicates(docs_df), "doc_id") == [(1,), (2,)]
