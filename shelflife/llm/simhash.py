"""Near-duplicate detection using SimHash fingerprints, bucketed by blocks of bits.

By the pigeonhole principle, fingerprints within Hamming distance d match in at least one of d + 1 blocks, so only
those that share a block are compared; see Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). The
same holds for the bits that vary within a bucket, so oversized buckets are split recursively without missing a match.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    map_text_batches,
    find_run_offsets,
    expand_run_lengths,
    rebatch_by_group,
)
from shelflife.llm.components import to_star_edges, find_connected_components
from shelflife.llm.corpus import filter_documents, select_texts
from shelflife.llm.spread import materialize_and_count, salted_join
from shelflife.llm.words import split_words
from shelflife.sinks.tables import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Up to this size, comparing the fingerprints of a bucket costs less than splitting and shuffling it again.
MAX_BUCKET_ROWS = 8192
SHINGLES_PER_BATCH = 1 << 16
ROWS_PER_BATCH = 128

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), "<u8")
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(starts), SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + SHINGLES_PER_BATCH)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes[chunk] = [digest(data[start:end], HASH_SEED) for start, end in spans]
    return hashes


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, positions = expand_run_lengths(shingle_counts)
    starts = words.firsts[text_indices] + positions
    hashes = _hashes(
        words.data.tobytes(),
        words.bounds[starts] + 1,
        words.bounds[starts + widths[text_indices]],
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` of the bits set in more than half of the text's shingle hashes.

    A text with fewer than ``shingle_words`` words is treated as one shingle. A text with no words has fingerprint 0.
    """
    return map_text_batches(
        select_texts(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "fingerprint": _compute_simhashes(batch["text"], shingle_words),
        },
        "doc_id long, fingerprint long",
    )


def _build_block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Build one mask per block, assigning the varying bits round-robin. Each mask also includes the constant bits."""
    bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(varying_bits, bit) == 1
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % n_blocks == block)
        one = F.lit(1).cast("long")
        return F.aggregate(
            block_bits,
            F.bitwise_not(varying_bits),
            lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit)),
        )

    return F.array(*map(build_mask, range(n_blocks)))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints.select(
        "doc_id", "fingerprint", F.explode(masks).alias("mask")
    )
    return exploded_df.withColumn("block", F.expr("fingerprint & mask"))


def _iter_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each connected component of two or more fingerprints, linked within ``max_distance`` bits.

    A breadth-first search compares a component's members only with unvisited fingerprints. No list of pairs is
    built, and a bucket of near duplicates is cheaper to process than a bucket of unrelated texts.
    """

    def within_distance(indices: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(fingerprints[indices, None] ^ fingerprints[unvisited])
            <= max_distance
        )

    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        seeds = unvisited[:ROWS_PER_BATCH]
        unvisited = np.concatenate(
            [seeds[within_distance(seeds).sum(axis=1) > 1], unvisited[ROWS_PER_BATCH:]]
        )
        while len(unvisited) and unvisited[0] <= seeds[-1]:
            component, unvisited, head = unvisited[:1], unvisited[1:], 0
            while len(frontier := component[head : head + ROWS_PER_BATCH]):
                reached = within_distance(frontier).any(axis=0)
                component, unvisited, head = (
                    np.concatenate([component, unvisited[reached]]),
                    unvisited[~reached],
                    head + len(frontier),
                )
            yield component


def _build_verified_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a minimal set of edges spanning the connected components of all buckets in a batch."""
    ids = batch["doc_id"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    edges = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(
        find_run_offsets(batch["mask"].to_numpy(), batch["block"].to_numpy()).tolist()
    ):
        for component in _iter_connected_components(
            fingerprints[start:end], max_distance
        ):
            edges.append(ids[start + np.array([component[1:], component[:-1]])])
    nodes, roots = to_star_edges(*np.hstack(edges))
    return pa.record_batch({"node": nodes, "root": roots})


def _build_similarity_edges(
    fingerprints: DataFrame, n_rows: int, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Build edges between the ids of ``n_rows`` distinct fingerprints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.
    """

    def verify_buckets(batches: Batches) -> Batches:
        return (
            _build_verified_edges(batch, max_distance)
            for batch in rebatch_by_group(batches, *bucket_keys)
        )

    bucket_keys = ["mask", "block"]
    n_blocks = max_distance + 1
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    bucketed_df = _assign_buckets(
        fingerprints, F.lit(initial_masks.view(np.int64).tolist()).cast("array<long>")
    )
    n_rows, leaf_dfs = n_rows * n_blocks, []
    while True:
        bucket_stats = bucketed_df.groupBy(*bucket_keys).agg(
            F.count("*").alias("copies"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        oversized_buckets, n_oversized = materialize_and_count(
            bucket_stats.filter(
                (F.col("copies") > max_bucket_rows)
                & (F.bit_count("varying") >= n_blocks)
            ).select(
                *bucket_keys,
                "copies",
                _build_block_masks(F.col("varying"), n_blocks).alias("masks"),
            )
        )
        if not n_oversized:
            break
        joined_df = written(
            salted_join(bucketed_df, oversized_buckets, bucket_keys, n_rows, "left")
        )
        leaf_dfs.append(joined_df.filter("masks IS NULL").select(bucketed_df.columns))
        bucketed_df, n_rows = materialize_and_count(
            _assign_buckets(joined_df, F.col("masks")).distinct()
        )
    sorted_dfs = (
        df.repartition(*bucket_keys).sortWithinPartitions(*bucket_keys)
        for df in [*leaf_dfs, bucketed_df]
    )
    return written(
        reduce(
            DataFrame.union,
            (
                df.mapInArrow(verify_buckets, "node long, root long")
                for df in sorted_dfs
            ),
        )
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the row's connected component.

    Fingerprints are deduplicated before the search. ``max_bucket_rows`` affects performance only, not the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    fingerprints, n_rows = materialize_and_count(
        fingerprints.select("doc_id", "fingerprint").dropna()
    )
    distinct_df, n_distinct = materialize_and_count(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    roots = find_connected_components(
        _build_similarity_edges(distinct_df, n_distinct, max_distance, max_bucket_rows)
    )
    components = distinct_df.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr("fingerprint", "copies", "coalesce(root, doc_id) AS component_id")
    return salted_join(fingerprints, components, ["fingerprint"], n_rows).select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``. Texts with no words are clustered like any other."""
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns."""
    clustered_df = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents(
        docs, clustered_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )
