"""Exact deduplication using a persistent index of cuckoo filters.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. They are
partitioned by SHA-256 digest into shards, and then into buckets. Each shard has a cuckoo filter of its live digests.
A filter miss means the text is new; a hit may be a false positive, so it is verified against the bucket's content.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    SLICE_BYTES,
    Batches,
    iter_rows,
    split_batches_by_size,
    iter_groups,
)
from shelflife.llm.corpus import filter_documents, select_texts
from shelflife.llm.cuckoo import CuckooFilter
from shelflife.llm.spread import (
    repartition_by_shard,
    salted_join,
    get_shuffle_partitions,
)
from shelflife.session import new_temp_dir_uri, create_local_df, materialize_with_metric
from shelflife.sinks.tables import written

# A task keeps a whole shard's digests in memory, but only one bucket's content.
DOCUMENTS_PER_SHARD = 100_000
BUCKETS_PER_SHARD = 4096
# Matches whitespace runs other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Each shard's filter is stored in a row that sorts before its buckets, with keys in `digest` and slots in `content`.
FILTER_BUCKET = -1
STORED, INSERT, DELETE = range(3)

ENTRY_SCHEMA = "digest binary, content binary, keep_id long, copies long"
INDEX_SCHEMA = f"shard long, bucket long, {ENTRY_SCHEMA}"
_ENTRY_TYPES = {
    "digest": pa.binary(),
    "content": pa.binary(),
    "keep_id": pa.int64(),
    "copies": pa.int64(),
}
_INDEX_TYPES = {"shard": pa.int64(), "bucket": pa.int64()} | _ENTRY_TYPES


@dataclass
class _Entry:
    digest: bytes
    content: bytes
    keep_id: int
    copies: int

    def absorb(self, other: "_Entry") -> None:
        if other.content != self.content:
            raise ValueError(
                f"documents {self.keep_id} and {other.keep_id} differ but have the same digest"
            )
        self.keep_id = min(self.keep_id, other.keep_id)
        self.copies += other.copies


def _normalize_and_hash(docs: DataFrame) -> DataFrame:
    content = F.regexp_replace(
        F.col("text").cast("string"), IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    # Make the digest non-nullable so the optimizer doesn't recompute it for a join's null check.
    digest = F.coalesce(F.unhex(F.sha2("content", 256)), F.lit(b""))
    return (
        select_texts(docs)
        .select("doc_id", content.alias("content"))
        .withColumn("digest", digest)
    )


def _rows_to_batches(rows: Iterable[dict], column_types: dict) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["digest"]) + len(row["content"])
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, pa.schema(column_types))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, pa.schema(column_types))


def _preaggregate_duplicates(batches: Batches) -> Iterator[dict]:
    """Combine recently seen duplicates map-side, so that a very frequent text is shuffled once per task."""
    current_entries: dict[bytes, _Entry] = {}
    for batch in split_batches_by_size(batches, "content"):
        previous_entries = current_entries
        current_entries = {}
        for digest, content, doc_id in iter_rows(
            [batch], "digest", "content", "doc_id"
        ):
            entry = _Entry(digest, content, doc_id, 1)
            if existing := current_entries.get(digest) or previous_entries.pop(
                digest, None
            ):
                entry.absorb(existing)
            current_entries[digest] = entry
        yield from map(vars, previous_entries.values())
    yield from map(vars, current_entries.values())


def _update_bucket(
    cuckoo_filter: CuckooFilter, changes: Iterable[tuple[int, _Entry]]
) -> list[_Entry]:
    entries: list[_Entry] = []
    for action, entry in changes:
        match = None
        if action != STORED and entry.digest in cuckoo_filter:
            match = next(
                (existing for existing in entries if existing.digest == entry.digest),
                None,
            )
        if action == DELETE:
            if match:
                entries.remove(match)
                cuckoo_filter.remove(match.digest)
        elif match:
            match.absorb(entry)
        else:
            entries.append(entry)
            if action == INSERT:
                cuckoo_filter.add(entry.digest)
    return entries


def _update_shards(batches: Batches) -> Iterator[dict]:
    for (shard,), shard_batches in iter_groups(batches, "shard"):
        cuckoo_filter = CuckooFilter()
        rows = iter_rows(
            split_batches_by_size(shard_batches, "content"),
            "bucket",
            "action",
            *_ENTRY_TYPES,
        )
        for bucket, bucket_rows in groupby(rows, itemgetter(0)):
            changes = ((action, _Entry(*fields)) for _, action, *fields in bucket_rows)
            if bucket == FILTER_BUCKET:
                _, filter_entry = next(changes)
                cuckoo_filter = CuckooFilter(
                    slots=filter_entry.content, keys=filter_entry.digest
                )
            else:
                yield from (
                    vars(entry) | {"shard": shard, "bucket": bucket}
                    for entry in _update_bucket(cuckoo_filter, changes)
                )
        yield {
            "shard": shard,
            "bucket": FILTER_BUCKET,
            "digest": b"".join(cuckoo_filter.keys),
            "content": cuckoo_filter.slots,
        }


def _probe_cuckoo_filters(batches: Batches) -> Batches:
    for _, shard_batches in iter_groups(batches, "shard"):
        cuckoo_filter = CuckooFilter()
        for batch in shard_batches:
            if batch["bucket"][0].as_py() == FILTER_BUCKET:
                cuckoo_filter, batch = CuckooFilter(
                    slots=batch["content"][0].as_py()
                ), batch.slice(1)
            is_hit = pa.array(
                [digest in cuckoo_filter for digest in batch["digest"].to_pylist()],
                pa.bool_(),
            )
            yield batch.select(["digest", "copies"]).filter(is_hit)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index version. Each update writes to a new path, by default in the shared temp directory."""

    rows: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> "DigestIndex":
        """Create an empty index. The shard count is fixed at creation; each shard's filter grows as needed."""
        num_shards = max(
            get_shuffle_partitions(spark),
            math.ceil(expected_documents / DOCUMENTS_PER_SHARD),
        )
        return cls(create_local_df(spark, [], INDEX_SCHEMA), num_shards)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DigestIndex":
        index_df = spark.read.schema(f"{INDEX_SCHEMA}, shards int").parquet(path)
        first_row = index_df.select("shards").first()
        return (
            cls(index_df.drop("shards"), first_row.shards)
            if first_row
            else cls.empty(spark, 0)
        )

    @property
    def entries(self) -> DataFrame:
        """One row per live ``digest``, with its ``content``, minimum id (``keep_id``) and count (``copies``)."""
        return self.rows.filter(F.col("bucket") != FILTER_BUCKET).select(*_ENTRY_TYPES)

    def _placed(self, df: DataFrame) -> DataFrame:
        digest_prefix = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
        shard_hash = F.call_function("div", digest_prefix, F.lit(BUCKETS_PER_SHARD))
        return df.withColumns(
            {
                "shard": shard_hash % self.shards,
                "bucket": digest_prefix % BUCKETS_PER_SHARD,
            }
        )

    def _updated(
        self, changes: DataFrame, action: int, path: str | None
    ) -> "DigestIndex":
        spark = changes.sparkSession
        path = path or new_temp_dir_uri(spark, "digest-index")
        combined = self.rows.withColumn("action", F.lit(STORED)).unionByName(
            self._placed(changes).withColumn("action", F.lit(action)),
            allowMissingColumns=True,
        )
        updated = repartition_by_shard(
            combined, self.shards, "bucket", "action", "keep_id"
        ).mapInArrow(
            lambda batches: _rows_to_batches(_update_shards(batches), _INDEX_TYPES),
            INDEX_SCHEMA,
        )
        updated.withColumn("shards", F.lit(self.shards)).write.parquet(
            path, compression="zstd"
        )
        return DigestIndex(spark.read.schema(INDEX_SCHEMA).parquet(path), self.shards)

    def insert(self, docs: DataFrame, path: str | None = None) -> "DigestIndex":
        """Add documents to the index. Fails on a hash collision rather than merging different texts."""
        new_entries = _normalize_and_hash(docs).mapInArrow(
            lambda batches: _rows_to_batches(
                _preaggregate_duplicates(batches), _ENTRY_TYPES
            ),
            ENTRY_SCHEMA,
        )
        return self._updated(new_entries, INSERT, path)

    def delete(self, digests: DataFrame, path: str | None = None) -> "DigestIndex":
        """Delete entries by ``text_sha256``, so their texts count as new again. Unknown digests are ignored."""
        delete_keys = (
            digests.select(F.unhex("text_sha256").alias("digest"))
            .filter("length(digest) = 32")
            .distinct()
        )
        return self._updated(delete_keys, DELETE, path)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for documents whose text is in the index, without modifying it.

        Filters are probed once per distinct digest, and copies of a very frequent text are verified in parallel.
        """
        hashed_docs = _normalize_and_hash(docs)
        digest_counts = hashed_docs.groupBy("digest").agg(F.count("*").alias("copies"))
        filters = self.rows.filter(F.col("bucket") == FILTER_BUCKET).select(
            "shard", "bucket", "content"
        )
        probe_input = repartition_by_shard(
            filters.unionByName(self._placed(digest_counts), allowMissingColumns=True),
            self.shards,
            "bucket",
        )
        hits, hit_count = materialize_with_metric(
            probe_input.mapInArrow(_probe_cuckoo_filters, "digest binary, copies long"),
            "sum(copies)",
            written,
        )
        candidates = self.entries.selectExpr(
            "digest", "content AS stored", "keep_id"
        ).join(hits, "digest")
        verified = salted_join(
            hashed_docs, candidates, ["digest"], hit_count or 0
        ).filter("content = stored")
        return verified.select("doc_id", "keep_id")


def find_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Return each document's ``keep_id`` (its group's minimum id), ``group_size``, ``kept`` and ``text_sha256``.

    Null and empty texts are equal; leading and trailing whitespace is not trimmed. Each duplicate input row counts
    towards its group's size and produces an output row. The index is saved to ``index_path`` for later inserts and
    deletes.
    """
    doc_count = docs.count()
    groups = (
        DigestIndex.empty(docs.sparkSession, doc_count)
        .insert(docs, index_path)
        .entries.drop("content")
    )
    return salted_join(
        _normalize_and_hash(docs).drop("content"), groups, ["digest"], doc_count
    ).selectExpr(
        "doc_id",
        "keep_id",
        "copies AS group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs))
