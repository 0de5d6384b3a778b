"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and each pair of centroids defines a cell. A query visits
cells in ascending order of summed distance until it has enough candidates, which are then reranked exactly. See
Babenko and Lempitsky, "The Inverted Multi-Index" (2012). The number of candidates needed depends on the data, so it
is calibrated when the index is built.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    WorkerSingleton,
    lengths_to_offsets,
    find_run_offsets,
    expand_run_lengths,
    iter_groups,
)
from shelflife.llm.spread import repartition_by_shard, get_shuffle_partitions
from shelflife.session import create_local_df
from shelflife.sinks.tables import written

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell int"
KMEANS_ITERATIONS = 12
ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class IndexConfig:
    cell_rows: int = 16
    """Target mean number of entries per cell, used to size the codebooks."""
    max_centroids: int = 1024
    """Maximum centroids per vector half. Its square bounds the size of the broadcast table of cell sizes."""
    sample_rows: int = 20_000
    """Maximum number of vectors used to fit the codebooks. All vectors are still indexed."""
    probes: int = 256
    """Number of sampled vectors used as brute-force queries to calibrate the candidate list length."""
    recall: float = 0.98
    """Target recall: the fraction of the probes' true neighbours that a search must find."""
    shard_rows: int = 8192
    """Approximate number of entries per task. Larger cells are split across multiple tasks."""


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as a matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow and underflow when squaring.
    """
    vectors = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / _norms(vectors)[..., None], 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    chunks = np.array_split(points, math.ceil(len(points) / ROWS_PER_BATCH))
    return np.concatenate(
        [(half_squared_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(points)[:num_centroids]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def cells_by_distance(
    row_distances: np.ndarray, col_distances: np.ndarray
) -> Iterator[int]:
    """Yield cell ids in ascending order of distance, using the multi-sequence algorithm.

    Cell ``i * len(col_distances) + j`` has distance ``row_distances[i] + col_distances[j]``.
    """
    row_order = np.argsort(row_distances).tolist()
    col_order = np.argsort(col_distances).tolist()
    sorted_row_dists = row_distances[row_order].tolist()
    sorted_col_dists = col_distances[col_order].tolist()
    heap = [(sorted_row_dists[0] + sorted_col_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield row_order[i] * len(col_order) + col_order[j]
        if j == 0 and i + 1 < len(row_order):
            heapq.heappush(
                heap, (sorted_row_dists[i + 1] + sorted_col_dists[0], i + 1, 0)
            )
        if j + 1 < len(col_order):
            heapq.heappush(
                heap, (sorted_row_dists[i] + sorted_col_dists[j + 1], i, j + 1)
            )


class _CellLayout:
    """The codebooks, the entry count per cell, and the mapping from cells to shards."""

    def __init__(self, codebooks: list[np.ndarray], sizes: np.ndarray, shard_rows: int):
        self._codebooks, self.sizes = codebooks, sizes
        self.first_shard = lengths_to_offsets(sizes)[:-1] // shard_rows
        self.shards = -(-sizes // shard_rows)

    def _distances(self, vector: np.ndarray) -> list[np.ndarray]:
        return [
            ((codebook - half) ** 2).sum(axis=1)
            for codebook, half in zip(self._codebooks, _normalize_and_split(vector))
        ]

    def entries_before(self, vector: np.ndarray, cell: int) -> int:
        """Return the maximum number of entries a search can scan before reaching ``cell``."""
        distances = np.add.outer(*self._distances(vector)).ravel()
        return int(self.sizes[distances <= distances[cell]].sum() - self.sizes[cell])

    def visits(
        self, vector: np.ndarray, entries_needed: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Select the nearest cells covering ``entries_needed`` entries; return their shards and the cells per shard."""
        visited = []
        for cell in cells_by_distance(*self._distances(vector)):
            visited.append(cell)
            entries_needed -= self.sizes.item(cell)
            if entries_needed <= 0:
                break
        cell_indices, shard_offsets = expand_run_lengths(self.shards[visited])
        cells = np.array(visited, np.int32)[cell_indices]
        shards = self.first_shard[cells] + shard_offsets
        order = np.argsort(shards)
        run_offsets = find_run_offsets(shards[order])
        return shards[order][run_offsets[:-1]], pa.ListArray.from_arrays(
            pa.array(run_offsets, pa.int32()), cells[order]
        )


def _prune_duplicate_vectors(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the k + 1 lowest ids in each group of identical vectors.

    Identical vectors tie, so higher ids never reach the top k. The extra id covers a query that is itself in the group.
    """
    vectors = _to_scaled_matrix(batch)
    ids = batch["vec_id"].to_numpy()
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    pairs, pair_indices = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_inverse=True
    )
    _, ranks = expand_run_lengths(np.bincount(pairs[:, 0]))
    return batch.filter(ranks[pair_indices] <= k)


class _InMemoryIndex:
    """Top-``k`` nearest neighbour search over an in-memory batch of entries."""

    def __init__(self, entries: pa.RecordBatch, k: int):
        entries = _prune_duplicate_vectors(entries, k)
        self._k = k
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = _to_scaled_matrix(entries)
        self._norms = _norms(self._vectors)
        self._units = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._rounding = 4 * (self._units.shape[1] + 2) * np.finfo(np.float32).eps

    def _in_cells(self, cells: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(self._cells, [cells, cells + 1])
        cell_indices, offsets = expand_run_lengths(ends - starts)
        return starts[cell_indices] + offsets

    def _best(
        self, query: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top k candidates.

        A float32 pass only prunes candidates clearly outside the top k. The rest are scored row by row so that
        identical vectors tie exactly.
        """
        k, norm = self._k, _norms(query)
        if len(indices) > k:
            approx_scores = self._units[indices] @ (query / norm).astype(np.float32)
            indices = indices[
                approx_scores >= np.partition(approx_scores, -k)[-k] - self._rounding
            ]
        scores = (self._vectors[indices] * query).sum(axis=1) / (
            self._norms[indices] * norm
        )
        top_k = np.lexsort((self._ids[indices], -scores))[:k]
        return indices[top_k], scores[top_k]

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top candidates from its ``cells``, or from all entries if that column is absent.

        Searching by ``cells`` requires the entries to be sorted by cell.
        """
        ids, results = queries["vec_id"].to_numpy(), []
        for i, query in enumerate(_to_scaled_matrix(queries)):
            if "cells" in queries.schema.names:
                indices = self._in_cells(queries["cells"][i].values.to_numpy())
            else:
                indices = np.arange(len(self._ids))
            results.append(self._best(query, indices[self._ids[indices] != ids[i]]))
        indices, scores = map(np.concatenate, zip(*results))
        query_ids = np.repeat(ids, [len(top_k) for top_k, _ in results])
        columns = {
            "query_id": query_ids,
            "vec_id": self._ids[indices],
            "score": scores,
            "cell": self._cells[indices],
        }
        return pa.record_batch(columns)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rerank(k: int, batches: Batches) -> Batches:
    """Index each shard's entries in memory, then stream its queries against them. Entries must precede queries."""
    current_shard = index = None
    for (shard, is_query), group in iter_groups(batches, "shard", "is_query"):
        if not is_query:
            current_shard = shard
            index = _InMemoryIndex(pa.concat_batches(list(group)), k)
        elif shard == current_shard:
            yield from map(index.nearest, group)


class MultiIndex:
    """An index for ``k`` nearest neighbour search over a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows with a null id are skipped, as are vectors that are null or zero, contain a null or non-finite component, or
    do not have the most common dimension. Duplicate rows are indexed separately. After building, ``list_length`` is
    the number of candidates reranked per query, and ``recall`` is the recall measured on the probes at that length.
    """

    def __init__(self, vectors: DataFrame, k: int, config: IndexConfig = IndexConfig()):
        self.k = k
        self._tuning = config
        self._spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        self.dimension, self.size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        self.list_length, self.recall = k + 1, 1.0
        if self.size:
            valid_vectors = valid_vectors.filter(F.size("embedding") == self.dimension)
            sample = self._sample(valid_vectors)
            self._index(valid_vectors, sample)
            self._calibrate(sample.slice(0, config.probes))

    def _sample(self, vectors: DataFrame) -> pa.RecordBatch:
        sample_size = self._tuning.sample_rows
        id_hash = F.xxhash64("vec_id")
        sampled = vectors.sample(min(1.0, (2 * sample_size + 100) / self.size), seed=0)
        return (
            sampled.orderBy(id_hash, "vec_id")
            .limit(sample_size)
            .toArrow()
            .combine_chunks()
            .to_batches()[0]
        )

    def _index(self, vectors: DataFrame, sample: pa.RecordBatch) -> None:
        centroids = min(
            math.ceil(math.sqrt(self.size / self._tuning.cell_rows)),
            self._tuning.max_centroids,
        )
        codebooks = [
            _fit_kmeans(half, centroids, seed)
            for seed, half in enumerate(_normalize_and_split(_to_scaled_matrix(sample)))
        ]

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                first_codes, second_codes = map(
                    _nearest_centroids,
                    _normalize_and_split(_to_scaled_matrix(batch)),
                    codebooks,
                )
                yield batch.append_column(
                    "cell",
                    pa.array(
                        first_codes * len(codebooks[1]) + second_codes, pa.int32()
                    ),
                )

        self.entries = written(
            vectors.mapInArrow(
                assign_cells, "vec_id long, embedding array<double>, cell int"
            )
        )
        counts = self.entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        self._cells = _CellLayout(codebooks, sizes, self._tuning.shard_rows)
        self._shared_cells = WorkerSingleton(
            self._spark, _CellLayout, codebooks, sizes, self._tuning.shard_rows
        )

    def _calibrate(self, probes: pa.RecordBatch) -> None:
        """Find the probes' exact neighbours in one scan, then pick the shortest list that meets the target recall."""
        k, probes = self.k, probes.take(
            np.unique(probes["vec_id"].to_numpy(), return_index=True)[1]
        )
        candidates = self.entries.mapInArrow(
            lambda batches: (
                _InMemoryIndex(batch, k).nearest(probes) for batch in batches
            ),
            CANDIDATES_SCHEMA,
        )
        probe_vectors = dict(
            zip(probes["vec_id"].to_pylist(), _to_scaled_matrix(probes))
        )
        if ground_truth := _select_top_k(candidates, k).collect():
            required_lengths = np.array(
                [
                    self._cells.entries_before(probe_vectors[row.query_id], row.cell)
                    + 1
                    for row in ground_truth
                ]
            )
            self.list_length = max(
                k + 1,
                int(
                    np.quantile(required_lengths, self._tuning.recall, method="higher")
                ),
            )
            self.recall = float(np.mean(required_lengths <= self.list_length))

    def _sharded_entries(self) -> DataFrame:
        layout = self._cells
        nonempty_cells = np.flatnonzero(self._cells.sizes).astype(np.int32)
        shard_lookup = pa.table(
            {
                "cell": nonempty_cells,
                "first": layout.first_shard[nonempty_cells],
                "shards": layout.shards[nonempty_cells],
            }
        )
        return self.entries.join(
            F.broadcast(self._spark.createDataFrame(shard_lookup)), "cell"
        ).selectExpr(
            "vec_id",
            "embedding",
            "first + pmod(xxhash64(vec_id), shards) AS shard",
            "cell",
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        shared_layout = self._shared_cells
        list_length = self.list_length

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for i, vector in enumerate(_to_scaled_matrix(batch)):
                    shards, cells = shared_layout.get().visits(vector, list_length)
                    replicas = batch.take(np.full(len(shards), i))
                    yield replicas.append_column(
                        "shard", pa.array(shards)
                    ).append_column("cells", cells)

        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimension
        )
        partitioned = valid_queries.repartition(
            get_shuffle_partitions(self._spark), "vec_id"
        )
        unique_queries = partitioned.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        return unique_queries.mapInArrow(
            route_queries,
            "vec_id long, embedding array<double>, shard long, cells array<int>",
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and exact cosine ``score`` for each neighbour found.

        Queries follow the same schema and validation rules as entries, and are deduplicated by id. Entries with the
        query's own id are excluded, and ties are broken by lowest id.
        """
        if not self.size:
            return create_local_df(self._spark, [], NEIGHBOURS_SCHEMA)
        entries_and_queries = self._sharded_entries().unionByName(
            self._visits(queries), allowMissingColumns=True
        )
        num_shards = math.ceil(self.size / self._tuning.shard_rows)
        partitioned = repartition_by_shard(
            entries_and_queries.withColumn("is_query", F.isnull("cell")),
            num_shards,
            "is_query",
            "cell",
        )
        candidates = partitioned.mapInArrow(partial(_rerank, self.k), CANDIDATES_SCHEMA)
        return _select_top_k(candidates.drop("cell"), self.k).select(
            "query_id", "rank", "vec_id", "score"
        )
