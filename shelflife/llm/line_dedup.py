"""Line deduplication by pairwise alignment: remove blocks of lines that also occur in an earlier document.

Each document is paired with the earliest document containing each of its lines and passages, so the number of pairs
is linear in the corpus line count rather than quadratic in the size of a duplicate cluster. A shared rare line or
passage confirms an overlap. A frequent line may be boilerplate such as a footer, which is kept, or come from a text
with thousands of near-duplicates. Such pairs are verified against all content the two documents share, including
the unchanged fragments of edited lines.

In each pair, the longer document is the host (build side) and the shorter is the guest (probe side). A host is
shuffled and indexed once for all its guests, so a book that is quoted by thousands of pages, or compiled from them,
costs no more to process than those pages do.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelflife.llm.batches import (
    Batches,
    map_text_batches,
    iter_rows,
    split_batches_by_size,
)
from shelflife.llm.corpus import select_texts
from shelflife.llm.patience import PositionIndex, find_copied_blocks
from shelflife.llm.spread import materialize_and_count, salted_join, add_salt_columns
from shelflife.session import materialize_with_metric
from shelflife.sinks.tables import written

# Per-line record used for alignment. Its hash is independent of the signatures used to pair documents.
LINE_DTYPE = np.dtype(
    [("hash", "<u8"), ("number", "<u4"), ("size", "<u4"), ("fragments", "<u4")]
)
# A substring of a line. Fragments are used to verify candidate pairs, but only whole lines are removed.
FRAGMENT_DTYPE = np.dtype([("hash", "<u4"), ("size", "<u4")])
# Multiplicative hash: about 1 in 32 four-byte windows hashes below the limit and marks a fragment boundary.
_CUT_FACTOR = np.uint32(0x9E3779B1)
_CUT_LIMIT = 1 << 27
ALIGNMENT_SEED, PAIRING_SEED = 1, 2
_COPIED_BLOCK_COLUMNS = ("doc_id", "version", "first_line", "last_line", "source_id")
BLOCKS_TYPE = "array<struct<first_line: int, last_line: int, source_id: long>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Duplicate detection thresholds. Sizes are in UTF-8 bytes, excluding each line's surrounding whitespace."""

    rare_documents: int = 20
    """Maximum document frequency at which a line alone confirms an overlap. More frequent lines need verification."""
    least_size: int = 32
    """Minimum size of a line used for pairing and of a block to remove. Shorter ones repeat by chance."""
    passage_size: int = 160
    """Shared text of this size, or lines covering most of the later document, confirms an overlap at any frequency."""


class _HashedDocument(NamedTuple):
    doc_id: int
    version: int
    lines: np.ndarray

    @property
    def hashes(self) -> list[int]:
        return self.lines["hash"].tolist()


class _Content:
    """A document's distinct lines and fragments, computed lazily when a pair needs verification."""

    def __init__(self, doc: _HashedDocument, fragments: bytes):
        self.doc = doc
        self._fragments = np.frombuffer(fragments, FRAGMENT_DTYPE)

    @cached_property
    def line_sizes(self) -> dict[int, int]:
        return dict(zip(self.doc.hashes, self.doc.lines["size"].tolist()))

    @cached_property
    def size(self) -> int:
        return sum(self.line_sizes.values())

    @cached_property
    def fragments(self) -> set[tuple[int, int]]:
        return set(self._fragments.tolist())

    def overlaps(self, host: "_Content", passage_size: int) -> bool:
        """Return whether the documents share ``passage_size`` bytes in any order, or lines covering most of the later one."""
        shared_line_bytes = sum(
            size
            for line_hash, size in self.line_sizes.items()
            if line_hash in host.line_sizes
        )
        is_unmatched = np.array(
            [line_hash not in host.line_sizes for line_hash in self.doc.hashes], bool
        )
        unmatched_line_fragments = set(
            self._fragments[is_unmatched.repeat(self.doc.lines["fragments"])].tolist()
        )
        shared_fragment_bytes = sum(
            size for _, size in unmatched_line_fragments & host.fragments
        )
        later = self if self.doc.doc_id > host.doc.doc_id else host
        return (
            shared_line_bytes + shared_fragment_bytes >= passage_size
            or 2 * shared_line_bytes > later.size
        )


def _compute_signature(text: bytes, is_passage: bool) -> int:
    """Return a 63-bit signature whose lowest bit is 1 for a passage and 0 for a line."""
    return xxh3_64_intdigest(text, PAIRING_SEED) >> 2 << 1 | is_passage


def _compute_signatures(lines: list[bytes], overlap: OverlapConfig) -> set[int]:
    """Return signatures for lines shorter than a passage and for the shortest passage starting at each line."""
    signatures = {
        _compute_signature(line, False)
        for line in lines
        if overlap.least_size <= len(line) < overlap.passage_size
    }
    min_window_size = max(
        overlap.least_size, min(overlap.passage_size, sum(map(len, lines))), 1
    )
    start = window_size = 0
    for end, line in enumerate(lines, 1):
        window_size += len(line)
        while window_size >= min_window_size:
            signatures.add(_compute_signature(b"\n".join(lines[start:end]), True))
            window_size -= len(lines[start])
            start += 1
    return signatures


def _fragments(lines: list[bytes], min_size: int) -> tuple[bytes, list[int]]:
    """Return the serialized fragments of all lines and the fragment count per line.

    Uses content-defined chunking, so an edit only affects nearby boundaries.
    """
    text = b"\n".join([b"", *lines, b""])
    windows = np.ndarray(len(text), "<u4", bytes(3) + text, strides=(1,))
    is_newline = np.frombuffer(text, np.uint8) == ord("\n")
    boundaries = np.flatnonzero(is_newline | (windows * _CUT_FACTOR < _CUT_LIMIT))
    is_long = np.diff(boundaries) > min_size
    chunks = (
        text[start + 1 : end]
        for start, end in zip(
            boundaries[:-1][is_long].tolist(), boundaries[1:][is_long].tolist()
        )
    )
    records = [(xxh3_64_intdigest(chunk) >> 32, len(chunk)) for chunk in chunks]
    line_indices = is_newline[boundaries[:-1]].cumsum()[is_long] - 1
    return (
        np.array(records, FRAGMENT_DTYPE).tobytes(),
        np.bincount(line_indices, minlength=len(lines)).tolist(),
    )


def _hash_documents(batch: pa.RecordBatch, overlap: OverlapConfig) -> dict:
    outlines, fragments, signatures = [], [], []
    for text in batch["text"].to_pylist():
        lines = {
            line_number: line
            for line_number, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        }
        packed_fragments, fragment_counts = _fragments(
            list(lines.values()), overlap.least_size
        )
        records = [
            (xxh3_64_intdigest(line, ALIGNMENT_SEED), line_number, len(line), count)
            for (line_number, line), count in zip(lines.items(), fragment_counts)
        ]
        outlines.append(np.array(records, LINE_DTYPE).tobytes())
        fragments.append(packed_fragments)
        signatures.append(list(_compute_signatures(list(lines.values()), overlap)))
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "outline": pa.array(outlines, pa.binary()),
        "fragments": pa.array(fragments, pa.binary()),
        "signatures": pa.array(signatures, pa.list_(pa.int64())),
    }


def _find_candidate_pairs(
    outlines: DataFrame, num_signatures: int, overlap: OverlapConfig
) -> DataFrame:
    """Pair each document with the earliest document containing each of its lines and passages.

    Returns ``host_id``, ``doc_id`` and ``is_proven``, which is true if the pair matched on a rare line or a passage.
    """
    size_expr = "length(outline) + length(fragments) AS size"
    doc_signatures = outlines.selectExpr(
        "doc_id", size_expr, "explode(signatures) AS signature"
    )
    shared_signatures = written(
        doc_signatures.groupBy("signature")
        .agg(
            *map(
                F.expr,
                [
                    "min(doc_id) AS source_id",
                    "min_by(size, doc_id) AS source_size",
                    "count(*) AS copies",
                ],
            )
        )
        .filter("copies > 1")
    )
    pairs = salted_join(
        doc_signatures, shared_signatures, ["signature"], num_signatures
    ).filter("source_id < doc_id")
    candidates = pairs.selectExpr(
        "if(size > source_size, doc_id, source_id) AS host_id",
        "if(size > source_size, source_id, doc_id) AS doc_id",
        f"copies <= {overlap.rare_documents} OR signature % 2 = 1 AS is_proven",
    )
    return candidates.groupBy("host_id", "doc_id").agg(
        F.expr("bool_or(is_proven) AS is_proven")
    )


def _meetings(outlines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Partition outlines by ``host_id`` and ``salt``, sorting each host before its guests."""
    pairs, num_pairs = materialize_and_count(pairs)
    pair_members = pairs.selectExpr(
        "stack(2, host_id, true, doc_id, false) AS (doc_id, is_host)"
    )
    role_counts = pair_members.groupBy("doc_id").agg(
        F.expr("count_if(is_host) AS guests"), F.expr("count_if(NOT is_host) AS hosts")
    )
    columns = ["doc_id", "version", "outline", "fragments"]
    paired_docs = written(
        outlines.select(columns).join(role_counts, "doc_id").distinct()
    )
    guests = paired_docs.filter("hosts > 0").selectExpr(*columns, "hosts AS copies")
    hosts = paired_docs.filter("guests > 0").selectExpr(
        *columns, "guests AS copies", "doc_id AS host_id", "true AS is_proven"
    )
    guest_pairs = salted_join(pairs, guests, ["doc_id"], num_pairs, spread_by="host_id")
    guest_pairs, hosts = add_salt_columns(guest_pairs, hosts, ["host_id"], num_pairs)
    partitioned = (
        hosts.unionByName(guest_pairs).drop("copies").repartition("host_id", "salt")
    )
    return partitioned.sortWithinPartitions(
        "host_id", "salt", F.col("doc_id") != F.col("host_id")
    )


def _iter_pair_blocks(
    left: _HashedDocument, right: _HashedDocument, min_size: int
) -> Iterator[tuple]:
    earlier, later = (left, right) if left.doc_id < right.doc_id else (right, left)
    line_numbers = later.lines["number"].tolist()
    sizes = later.lines["size"].tolist()
    for block in find_copied_blocks(earlier.hashes, later.hashes, sizes, min_size):
        yield later.doc_id, later.version, line_numbers[block[0]], line_numbers[
            block[-1]
        ], earlier.doc_id


def _align_candidate_pairs(overlap: OverlapConfig, batches: Batches) -> Batches:
    """Align streamed guests against their buffered host. A group has multiple hosts only if rows share an id."""
    columns = (
        "host_id",
        "salt",
        "doc_id",
        "version",
        "outline",
        "fragments",
        "is_proven",
    )
    current_key, hosts = None, []
    for batch in split_batches_by_size(batches, "outline"):
        blocks = []
        for *key, doc_id, version, outline, fragments, is_proven in iter_rows(
            [batch], *columns
        ):
            if key != current_key:
                current_key, hosts = key, []
            doc = _HashedDocument(doc_id, version, np.frombuffer(outline, LINE_DTYPE))
            content = _Content(doc, fragments)
            if doc_id == current_key[0]:
                hosts.append((doc, content, PositionIndex(doc.hashes)))
                continue
            for host, host_content, position_index in hosts:
                if is_proven or content.overlaps(host_content, overlap.passage_size):
                    excerpt = host._replace(
                        lines=host.lines[position_index.excerpt(doc.hashes)]
                    )
                    blocks += _iter_pair_blocks(excerpt, doc, overlap.least_size)
        yield pa.record_batch(
            list(np.array(blocks, np.int64).reshape(-1, len(_COPIED_BLOCK_COLUMNS)).T),
            names=_COPIED_BLOCK_COLUMNS,
        )


def _find_blocks_to_remove(docs: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the ``blocks`` to remove per ``doc_id`` and ``version``. Shuffles only line hashes, not text."""
    schema = "doc_id long, version long, outline binary, fragments binary, signatures array<long>"
    hashed_docs = map_text_batches(
        docs, lambda batch: _hash_documents(batch, overlap), schema
    )
    outlines, num_signatures = materialize_with_metric(
        hashed_docs, "coalesce(sum(size(signatures)), 0)", written
    )
    block = F.expr(
        "struct(int(first_line) AS first_line, int(last_line) AS last_line, source_id)"
    )
    return (
        _meetings(outlines, _find_candidate_pairs(outlines, num_signatures, overlap))
        .mapInArrow(
            partial(_align_candidate_pairs, overlap),
            ", ".join(f"{name} long" for name in _COPIED_BLOCK_COLUMNS),
        )
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set(block)).alias("blocks"))
    )


def _remove_blocks(batch: pa.RecordBatch) -> dict:
    cleaned_texts, removed_counts = [], []
    for text, blocks in iter_rows([batch], "text", "blocks"):
        lines_to_remove = {
            line_number
            for block in blocks
            for line_number in range(block["first_line"], block["last_line"] + 1)
        }
        if lines_to_remove:
            text = b"\n".join(
                line
                for line_number, line in enumerate(text.split(b"\n"))
                if line_number not in lines_to_remove
            )
        cleaned_texts.append(text)
        removed_counts.append(len(lines_to_remove))
    return {
        "doc_id": batch["doc_id"],
        "text": cleaned_texts,
        "lines_removed": removed_counts,
        "blocks": batch["blocks"],
    }


def deduplicate_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove from each document's ``text`` the blocks that patience diff aligns with a lower-id document.

    Also returns ``lines_removed`` and ``blocks``, which holds each block's first and last line (0-based) and the
    ``source_id`` of the document it matched. Lines are split on line feeds and compared with surrounding whitespace
    stripped; blank lines are removed only inside a block. Alignment uses the original texts, so the first occurrence
    of every line is kept. Moved blocks and every repetition of a block are also removed. Full duplicates and null
    texts become empty strings. Rows with the same id are never deduplicated against each other.
    """
    versioned_docs = select_texts(docs).withColumn("version", F.xxhash64("text"))
    docs_with_blocks = versioned_docs.join(
        _find_blocks_to_remove(versioned_docs, overlap), ["doc_id", "version"], "left"
    )
    cleaned = map_text_batches(
        docs_with_blocks.select(
            "doc_id", "text", F.coalesce("blocks", F.array()).alias("blocks")
        ),
        _remove_blocks,
        f"doc_id long, text binary, lines_removed long, blocks {BLOCKS_TYPE}",
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
