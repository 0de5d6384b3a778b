"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.llm.batches import (
    Batches,
    lengths_to_offsets,
    build_binary_array,
    map_text_batches,
    expand_run_lengths,
    iter_groups,
)
from shelflife.llm.bpe import broadcast_encoder
from shelflife.llm.corpus import select_texts
from shelflife.llm.spread import repartition_by_shard

# Shards are packed independently. At this size, the overhead is only a few extra sequences per shard.
DOCUMENTS_PER_SHARD = 100_000


class OpenBins:
    """Open bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def _tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``. Callers must check at the root that one exists."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits, or in a new bin. Return the bin id and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._largest[1] >= length:
            remaining = self._tightest(length)
            bin_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those that exceed ``capacity`` into pieces.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and the token ``ids``
    as little-endian 32-bit integers. Only a document's first piece can be shorter than ``capacity``. A null or empty
    text yields one piece containing only the EOS token. Duplicate rows yield duplicate pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = encoder.get().encode(batch["text"], eos_id)
        extra_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_indices, piece_indices = expand_run_lengths(extra_pieces + 1)
        lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
        piece_offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "ids": build_binary_array(
                token_ids.view(np.uint8), piece_offsets * token_ids.itemsize
            ),
        }

    return map_text_batches(
        select_texts(docs),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def compute_shard_count(docs: DataFrame) -> int:
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing, preserving its other columns.

    Pieces are sharded by a hash of ``doc_id`` and ``piece`` to avoid skew by source or length. Spark sorts each shard
    by descending ``length``, breaking ties by id, so a task keeps only its open bins in memory, at most one per
    document. Empty pieces are dropped, and any existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset").filter("length > 0")
    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_partition(batches: Batches) -> Batches:
        for (shard,), group in iter_groups(batches, "shard"):
            bins = OpenBins(capacity)
            for batch in group:
                rows = pa.RecordBatch.from_struct_array(batch["row"])
                bin_ids, offsets = np.array(
                    [bins.place(length) for length in rows["length"].to_pylist()]
                ).T
                yield pa.record_batch(
                    [*rows.columns, bin_ids * shards + shard, offsets],
                    names=output_schema.names,
                )

    sharded = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece"), shards).alias("shard"),
        F.struct("*").alias("row"),
    )
    return repartition_by_shard(
        sharded, shards, F.desc("row.length"), "row.doc_id", "row.piece"
    ).mapInArrow(pack_partition, output_schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Split documents with :func:`tokenize_and_split` and assign the pieces to sequences with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_id),
        capacity,
        compute_shard_count(docs),
    )


def plan_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Like :func:`pack_pieces`, but replace ``ids`` with an ``ids_crc32`` checksum to avoid shuffling tokens."""
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity, shards
    )


def attach_token_ids(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join token ``ids`` back onto the output of :func:`plan_pieces`, dropping pieces that are not in the plan.

    Fails if a planned piece is missing or has different ids because its text or the vocabulary has changed.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    piece_tokens = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .select(*join_keys, "ids")
        .repartition(*join_keys)
        .distinct()
    )
    stale_plan_error = F.raise_error(
        F.format_string(
            "piece %d of document %d is not as it was planned", "piece", "doc_id"
        )
    )
    return (
        plan.drop("ids")
        .join(piece_tokens, join_keys, "left")
        .withColumn("ids", F.coalesce("ids", stale_plan_error))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
