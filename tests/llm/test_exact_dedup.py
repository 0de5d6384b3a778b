"""Tests for exact deduplication: the cuckoo filter, the persisted digest index and the resulting duplicate groups."""

import hashlib
import re
from collections import Counter

from shelflife.llm import queries
from shelflife.llm.cuckoo import CuckooFilter
from shelflife.llm.definitions import EXACT_DUPLICATES_SQL
from shelflife.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shelflife.session import create_local_df
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    collect_sorted,
)


def digest(value: object) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


def test_filter_resizes_with_no_false_negatives_and_few_false_positives():
    cuckoo_filter = CuckooFilter()
    for i in range(20_000):
        cuckoo_filter.add(digest(i))
    assert len(CuckooFilter().slots) < len(cuckoo_filter.slots) <= 4 * 20_000
    assert all(digest(i) in cuckoo_filter for i in range(20_000))
    assert sum(digest(-i) in cuckoo_filter for i in range(1, 50_000)) < 20


def test_restored_filter_preserves_removals_after_resize():
    original_filter = CuckooFilter()
    for i in range(200):
        original_filter.add(digest(i))
    restored_filter = CuckooFilter(
        original_filter.slots, b"".join(original_filter.keys)
    )
    for i in range(100):
        restored_filter.remove(digest(i))
    for i in [0, *range(200, 900)]:
        restored_filter.add(digest(i))
    assert [i for i in range(900) if digest(i) in restored_filter] == [
        0,
        *range(100, 900),
    ]
    assert len(restored_filter.keys) == 801


def test_remove_preserves_other_digest_with_same_fingerprint():
    colliding_digests = [prefix + digest("twin")[1:] for prefix in (b"a", b"b")]
    cuckoo_filter = CuckooFilter()
    for key in colliding_digests:
        cuckoo_filter.add(key)
    cuckoo_filter.remove(colliding_digests[0])
    assert colliding_digests[1] in cuckoo_filter


def test_finds_and_drops_duplicates_in_edge_case_rows(spark):
    normalized_rows = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    groups = [
        (
            doc_id,
            text,
            [
                other_id
                for other_id, other_text in normalized_rows
                if other_text == text
            ],
        )
        for doc_id, text in normalized_rows
    ]
    expected = [
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest(text).hex())
        for doc_id, text, ids in groups
    ]
    assert collect_sorted(
        find_exact_duplicates(make_edge_case_documents(spark))
    ) == sorted(expected)

    deduplicated_df = drop_exact_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sorted(
        {(keep_id, dict(EDGE_CASE_ROWS)[keep_id]) for _, keep_id, *_ in expected}
    )


def test_empty_input_has_no_duplicate_groups(spark):
    assert not find_exact_duplicates(make_documents(spark, [])).collect()


def test_duplicate_groups_match_reference_sql_on_sample(spark, sample_snapshot):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_snapshot),
        EXACT_DUPLICATES_SQL,
        sample_snapshot,
    )


def test_filter_false_positives_do_not_merge_texts_and_hot_key_is_counted(spark):
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    entries_df = (
        DigestIndex(DigestIndex.empty(spark, 0).rows, shards=1).insert(docs_df).entries
    )
    assert collect_sorted(entries_df.groupBy("copies").count()) == [
        (1, 60_000),
        (30_000, 1),
    ]


def test_hot_key_lookups_are_distributed_across_tasks(spark, no_broadcasts):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    index = DigestIndex.empty(spark, 0).insert(make_documents(spark, [(-1, "hot")]))
    matches = (
        index.find(docs_df).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert sorted(row[:2] for row in matches) == [
        (doc_id, -1) for doc_id in range(0, 6_000, 3)
    ]
    assert max(Counter(row.task for row in matches).values()) < 0.7 * len(matches)
    assert index.find(docs_df.filter("text != 'hot'")).isEmpty()


def test_persisted_index_supports_inserts_and_deletes(spark, tmp_path):
    initial_docs_df = make_documents(spark, [(5, "a b"), (6, "a\nb"), (7, "gone")])
    DigestIndex.empty(spark, 3).insert(initial_docs_df, str(tmp_path / "first"))
    digests_to_delete = [
        (digest("gone").hex(),),
        (digest("unknown").hex(),),
        ("no digest",),
        (None,),
    ]
    index = DigestIndex.open(spark, str(tmp_path / "first")).delete(
        create_local_df(spark, digests_to_delete, "text_sha256 string")
    )
    new_docs_df = make_documents(spark, [(8, "a  b"), (9, "gone"), (10, "new")])
    assert collect_sorted(index.find(new_docs_df)) == [(8, 5)]
    entries_df = index.insert(new_docs_df).entries.selectExpr(
        "string(content)", "keep_id", "copies"
    )
    assert collect_sorted(entries_df) == [("a b", 5, 3), ("gone", 9, 1), ("new", 10, 1)]
