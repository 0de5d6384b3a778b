"""Train a vocabulary's piece probabilities by expectation maximisation (EM) over word segmentation lattices."""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    WorkerSingleton,
    lengths_to_offsets,
    find_run_offsets,
    expand_run_lengths,
    split_batches_by_size,
)
from shelflife.llm.vocabulary import Vocabulary

EM_ITERATIONS = 3
# Pseudocount added to every piece. Add-one smoothing would dominate the counts from a small corpus.
SMOOTHING = 0.01
# Longer words are split into consecutive spans of this many characters to bound the lattice depth.
MAX_SPAN_LENGTH = 64
SPANS_PER_BATCH = 4096
_CODE_BITS = 21


class PieceIndex:
    """A trie of pieces, stored as sorted arrays for vectorized traversal from every position in a text."""

    def __init__(self, pieces: dict[str, int]):
        nodes, edges = {"": 0}, []
        for prefix in sorted(
            {text[: end + 1] for text in pieces for end in range(len(text))}
        ):
            nodes[prefix] = len(nodes)
            edges.append(
                (
                    nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1]),
                    nodes[prefix],
                    pieces.get(prefix, -1),
                )
            )
        self._edges, self._nodes, self._pieces = np.array(
            sorted(edges), np.int64
        ).T.copy()

    def arcs(
        self, code_points: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, lengths and ids of matching pieces no longer than ``max_lengths[start]``.

        Unknown characters get id -1.
        """
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for length in count(1):
            edge_keys = nodes << _CODE_BITS | code_points[starts + length - 1]
            edge_indices = np.searchsorted(self._edges[:-1], edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            piece_ids = np.where(has_edge, self._pieces[edge_indices], -1)
            is_arc = (piece_ids >= 0) | (length == 1)
            yield starts[is_arc], np.full(is_arc.sum(), length), piece_ids[is_arc]
            can_extend = has_edge & (max_lengths[starts] > length)
            if not can_extend.any():
                return
            starts = starts[can_extend]
            nodes = self._nodes[edge_indices[can_extend]]


def forward_backward(
    index: PieceIndex, scores: np.ndarray, spans: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's log marginal likelihood and each piece's expected count.

    The last element of ``scores`` is the score for unknown characters.
    """
    span_lengths = np.array([len(span) for span in spans])
    span_indices, positions = expand_run_lengths(span_lengths)
    code_points = np.frombuffer("".join(spans).encode("utf-32-le"), "<u4")
    starts, lengths, piece_ids = map(
        np.concatenate,
        zip(*index.arcs(code_points, span_lengths[span_indices] - positions)),
    )
    order = np.argsort(positions[starts].astype(np.uint16), kind="stable")
    starts, lengths, piece_ids = starts[order], lengths[order], piece_ids[order]
    # A span of n characters has n + 1 lattice nodes. Arcs starting at the same position in their spans never share a target.
    node_offsets = lengths_to_offsets(span_lengths + 1)
    sources = starts + span_indices[starts]
    targets = sources + lengths
    weights = scores[piece_ids]
    layers = [
        slice(*bounds) for bounds in pairwise(find_run_offsets(positions[starts]))
    ]

    forward = np.full(node_offsets[-1], -np.inf)
    forward[node_offsets[:-1]] = 0
    for layer in layers:
        forward[targets[layer]] = np.logaddexp(
            forward[targets[layer]], forward[sources[layer]] + weights[layer]
        )

    arc_posteriors = np.exp(forward[sources] + weights - forward[targets])
    node_posteriors = np.zeros(node_offsets[-1])
    node_posteriors[node_offsets[1:] - 1] = 1
    for layer in reversed(layers):
        arc_posteriors[layer] *= node_posteriors[targets[layer]]
        np.add.at(node_posteriors, sources[layer], arc_posteriors[layer])
    return (
        forward[node_offsets[1:] - 1],
        np.bincount(piece_ids + 1, arc_posteriors, len(scores))[1:],
    )


def _compute_expected_counts(
    index: WorkerSingleton, scores: np.ndarray, batches: Batches
) -> Batches:
    """Compute the expected count (``uses``) of each ``piece`` over the words in a partition."""
    expected_counts = np.zeros(len(scores) - 1)
    for batch in split_batches_by_size(batches, "word"):
        words = (word.decode(errors="replace") for word in batch["word"].to_pylist())
        spans = [
            word[start : start + MAX_SPAN_LENGTH]
            for word in words
            for start in range(0, len(word), MAX_SPAN_LENGTH)
        ]
        for start in range(0, len(spans), SPANS_PER_BATCH):
            expected_counts += forward_backward(
                index.get(), scores, spans[start : start + SPANS_PER_BATCH]
            )[1]
    yield pa.record_batch(
        {
            "piece": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


def train_scores(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Estimate the natural-log probability of every piece from all rows of the binary ``word`` column.

    Training starts from the vocabulary's existing scores. Each iteration sums the expected piece counts over all
    words and applies additive smoothing to avoid zero probabilities. Only the aggregated counts are collected to
    the driver.
    """
    index = WorkerSingleton(words.sparkSession, PieceIndex, vocabulary.pieces)
    scores = vocabulary.scores
    for _ in range(EM_ITERATIONS):
        e_step = partial(
            _compute_expected_counts, index, np.append(scores, vocabulary.unknown_score)
        )
        partial_counts = words.select("word").mapInArrow(
            e_step, "piece long, uses double"
        )
        total_counts = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        smoothed_counts = SMOOTHING + np.bincount(
            total_counts["piece"].to_numpy(),
            total_counts["uses"].to_numpy(),
            len(scores),
        )
        scores = np.log(smoothed_counts / smoothed_counts.sum())
    return scores
