"""Tests comparing the inverted multi-index with brute-force search."""

import math

import numpy as np
import pytest

from shelflife.llm import queries
from shelflife.llm.corpus import read_table
from shelflife.llm.multi_index import MultiIndex, IndexConfig, cells_by_distance
from shelflife.session import create_local_df
from tests.llm.corpora import collect_sorted


def make_vectors(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'x' AS cell", "'x' AS score", "'x' AS shard", "'x' AS rank"
    )


def recall(neighbours: list, embeddings: np.ndarray) -> float:
    """Return recall@5, asserting that scores are exact cosine similarities and results are ranked by score."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    hits = 0
    for query_id, _, vec_id, score in neighbours:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits += similarities[vec_id] >= np.sort(similarities)[-6] - 1e-12
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    return hits / len(neighbours)


def test_yields_each_cell_once_ordered_by_total_distance():
    first_distances = np.array([3.0, 1, 4, 1, 5])
    second_distances = np.array([9.0, 2, 6])
    cells = list(cells_by_distance(first_distances, second_distances))
    total_distances = np.add.outer(first_distances, second_distances).ravel()
    assert sorted(cells) == list(range(15)) and total_distances[
        cells
    ].tolist() == sorted(total_distances)


def test_high_recall_on_clustered_vectors_with_short_candidate_list(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        scale=0.3, size=(4000, 16)
    )
    embeddings *= rng.uniform(0.1, 10, (4000, 1))
    vectors_df = make_vectors(spark, list(enumerate(embeddings.tolist())))
    index = MultiIndex(vectors_df, 5, IndexConfig(sample_rows=1000, shard_rows=700))
    neighbours = collect_sorted(index.search(vectors_df.filter("vec_id % 50 = 0")))
    assert len(neighbours) == 80 * 5 and recall(neighbours, embeddings) >= 0.9
    assert index.entries.count() == 4000 and index.list_length < 400


def test_high_recall_on_unclustered_sample(spark, sample_snapshot):
    rows = collect_sorted(
        read_table(spark, sample_snapshot, "embeddings"), "vec_id", "embedding"
    )
    embeddings = np.array([embedding for _, embedding in rows])
    neighbours = collect_sorted(queries.nearest_neighbours(spark, sample_snapshot))
    assert (
        len(neighbours) == 5 * math.ceil(len(embeddings) / 50)
        and recall(neighbours, embeddings) >= 0.9
    )


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    rng = np.random.default_rng(1)
    hot_vector = rng.normal(size=9).tolist()
    vectors_df = make_vectors(
        spark,
        [(n, rng.normal(size=9).tolist() if n % 2 else hot_vector) for n in range(300)],
    )
    neighbours_df = MultiIndex(vectors_df, 3, IndexConfig(shard_rows=50)).search(
        vectors_df.filter("vec_id IN (2, 100)")
    )
    assert collect_sorted(neighbours_df, "query_id", "rank", "vec_id") == [
        *[(2, 1, 0), (2, 2, 4), (2, 3, 6)],
        *[(100, 1, 0), (100, 2, 2), (100, 3, 4)],
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    cos_45 = pytest.approx(math.sqrt(0.5))
    assert collect_sorted(
        MultiIndex(vectors_df, 5).search(vectors_df.filter("vec_id IS DISTINCT FROM 1"))
    ) == [
        *[(0, 1, 1, cos_45), (0, 2, 2, -1), (0, 3, 2, -1)],
        *[(2, 1, 1, pytest.approx(-math.sqrt(0.5))), (2, 2, 0, -1)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    neighbours_df = MultiIndex(make_vectors(spark, rows), 5).search(
        make_vectors(spark, rows)
    )
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not neighbours_df.collect()
    )
