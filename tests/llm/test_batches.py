"""Tests for the batching, word splitting, salted join and document filtering helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflife.llm.batches import split_batches_by_size, iter_groups, rebatch_by_group
from shelflife.llm.chunks import ChunkEncoder
from shelflife.llm.corpus import filter_documents
from shelflife.llm.spread import salted_join
from shelflife.llm.words import split_words
from tests.llm.corpora import make_documents, collect_sorted, words_of

KEYS = [[1, 1], [], [1, 2, 2], [2], [3, 4]]


def make_key_batches():
    return (pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in KEYS)


@given(st.lists(st.text("aZÉ \t\n\v\x1c 😀", max_size=12), min_size=1))
def test_split_words_matches_reference_implementation(texts):
    words = split_words(pa.array(["skipped", *texts]).cast(pa.binary())[1:])
    word_ids, distinct_words = words.numbered()
    actual = [word.decode()[1:] for word in distinct_words.take(word_ids).to_pylist()]
    assert [
        actual[start:end] for start, end in zip(words.firsts, words.firsts[1:])
    ] == list(map(words_of, texts))


def test_split_batches_preserves_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr("shelflife.llm.batches.SLICE_BYTES", 4)
    texts = [b"ab", b"", b"cd", b"far too long", b"e"]
    assert [
        batch["text"].to_pylist()
        for batch in split_batches_by_size([pa.record_batch({"text": texts})])
    ] == [
        [b"ab", b"", b"cd"],
        [b"far too long"],
        [b"e"],
    ]


def test_groups_span_batch_boundaries():
    group_sizes = [
        (key, sum(map(len, group)))
        for (key,), group in iter_groups(make_key_batches(), "key")
    ]
    assert group_sizes == [(1, 3), (2, 3), (3, 1), (4, 1)]
    assert [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(make_key_batches(), "key")
    ] == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_undersized_cache_does_not_change_token_ids():
    encoder = ChunkEncoder(
        lambda chunks: (list(chunk.encode()) for chunk in chunks), capacity=8
    )
    rng = np.random.default_rng(0)
    for size in [*[9] * 60, 0, 4000, 9]:
        data = rng.integers(97, 101, size, np.uint8)
        token_ids, offsets = encoder.encode(
            data, np.array([0, size // 2, size]), data[:-1] == 97
        )
        assert token_ids.tolist() == data.tolist() and offsets.tolist() == [
            0,
            size // 2,
            size,
        ]


@pytest.mark.usefixtures("no_broadcasts")
def test_filters_documents_without_broadcast_join(spark):
    docs_df = make_documents(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "goes"), (3, "goes"), (None, "nameless")],
    )
    filtered_df = filter_documents(
        docs_df,
        docs_df.dropna(subset="doc_id").selectExpr("doc_id", "doc_id < 3 AS kept"),
    )
    assert collect_sorted(filtered_df) == [(1, "a"), (2, None)]


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_key_and_preserves_row_count(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 3000, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("copies")),
        ["key"],
        4000,
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2500
