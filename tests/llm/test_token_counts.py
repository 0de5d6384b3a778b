"""Tests for separator-based token counting on files with known document boundaries."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from shelflife.llm.token_counts import count_tokens, list_token_files
from shelflife.session import create_local_df
from tests.llm.corpora import collect_sorted

SEPARATOR = 0x0101
FILES_SCHEMA = "path string, length long"


def write(
    path, doc_lengths: list[int], tail: int = 0, id_type: str = "<u2"
) -> list[tuple]:
    """Write documents in which the separator's byte pattern spans adjacent token IDs, and return the expected rows."""
    ids, expected = [], []
    for ordinal, length in enumerate([*doc_lengths, tail] if tail else doc_lengths):
        expected.append(
            (path.name, ordinal, len(ids), length, ordinal < len(doc_lengths))
        )
        ids += ([0x0100, 0x0001] * length)[:length] + [SEPARATOR] * (
            ordinal < len(doc_lengths)
        )
    np.array(ids, id_type).tofile(path)
    return expected


def collect_token_counts(files_df, **options) -> list[tuple]:
    return [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted(count_tokens(files_df, SEPARATOR, **options))
    ]


@pytest.mark.parametrize(
    ("block_tokens", "id_type"), [(1, "<u2"), (7, ">u4"), (1 << 20, "<u2")]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_tokens, id_type
):
    monkeypatch.setattr("shelflife.llm.token_counts.BLOCKS_PER_STRETCH", 3)
    expected = [
        *write(tmp_path / "a %41 é.bin", [0, 0, 6, 7, 200, 1, 0], id_type=id_type),
        *write(tmp_path / "cut off.bin", [3], tail=30, id_type=id_type),
        *write(tmp_path / "empty.bin", [], id_type=id_type),
        *write(tmp_path / "no separator.bin", [], tail=14, id_type=id_type),
    ]
    assert (
        collect_token_counts(
            list_token_files(spark, str(tmp_path)),
            id_type=id_type,
            block_tokens=block_tokens,
        )
        == expected
    )


def test_handles_edge_case_file_listings(spark, tmp_path):
    expected = write(tmp_path / "a.bin", [2, 2])
    path = str(tmp_path / "a.bin")
    files_df = create_local_df(
        spark, [(path, 12), (path, 12), (None, 12), ("/nowhere", None)], FILES_SCHEMA
    )
    assert (
        collect_token_counts(
            files_df.selectExpr("*", "'x' AS block", "'x' AS ends", "'x' AS tokens")
        )
        == expected
    )
    assert collect_token_counts(files_df.limit(0)) == []


def test_raises_on_file_truncated_mid_token(spark):
    with pytest.raises(PySparkException, match="whole number"):
        collect_token_counts(create_local_df(spark, [("/a.bin", 3)], FILES_SCHEMA))
