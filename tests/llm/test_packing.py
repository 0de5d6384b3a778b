"""Tests comparing token IDs with the reference tokenizer, and packing with naive best-fit decreasing."""

import json
import random
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shelflife.llm import queries
from shelflife.llm.bpe import DocumentEncoder
from shelflife.llm.corpus import read_table
from shelflife.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from shelflife.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    collect_sorted,
)

FRAGMENTS = [
    "a",
    "Word",
    "é",
    "7",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    ".",
    "'",
    "s",
    "ll",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module",
    params=[None, {"type": "Strip", "strip_left": True, "strip_right": True}],
)
def encoders(request, byte_model) -> tuple[DocumentEncoder, Tokenizer]:
    """Build both encoders, optionally with a normaliser, where chunk boundaries would change the token IDs."""
    spec = json.dumps(
        json.loads(Path(byte_model).read_text(encoding="utf-8"))
        | {"normalizer": request.param}
    )
    return DocumentEncoder(spec), Tokenizer.from_str(spec)


def expected_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining_capacities = []
    for length in lengths:
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)


def expected_pieces(rows: list[tuple], byte_model: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(byte_model)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return sorted(pieces)


def sequence_sizes(rows: list) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    sizes = []
    for _, pieces in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sizes.append(0)
        for piece in pieces:
            assert piece.offset == sizes[-1]
            sizes[-1] += piece.length
    return sizes


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()), 2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_segment_tree_finds_best_fit_bin(lengths, capacity):
    bins, remaining_by_bin = OpenBins(capacity), {}
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert remaining_by_bin.get(bin_id, capacity) == capacity - offset
        remaining_by_bin[bin_id] = capacity - offset - length
    assert sorted(remaining_by_bin.values()) == expected_remaining_capacities(
        lengths, capacity
    )


def test_splits_packs_and_assembles_edge_case_rows(spark, byte_model):
    packed_df = pack_documents(make_edge_case_documents(spark), byte_model, 64, 2)
    rows = packed_df.collect()
    assert sorted(tuple(row)[:5] for row in rows) == expected_pieces(
        EDGE_CASE_ROWS, byte_model, 64
    )
    lengths_desc = sorted((row.length for row in rows), reverse=True)
    assert sorted(
        64 - size for size in sequence_sizes(rows)
    ) == expected_remaining_capacities(lengths_desc, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids) and (
            row.doc_id,
            row.offset,
        ) in zip(*sequence[2:])


def test_sharded_packing_has_disjoint_sequences_and_little_padding(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(3000)]
    pieces = [
        (doc_id, 0, length, "x", "x")
        for doc_id, length in enumerate([*lengths, 0, None])
    ]
    pieces_df = create_local_df(
        spark,
        pieces,
        "doc_id long, piece int, length long, shard string, offset string",
    )
    sizes = sequence_sizes(pack_pieces(pieces_df, 100, shards=3).collect())
    assert (
        max(sizes) == 100
        and sum(sizes) == sum(lengths)
        and len(sizes) <= sum(lengths) / 100 + 3
    )


def test_empty_input_returns_no_pieces(spark, byte_model):
    assert not pack_documents(make_documents(spark, []), byte_model, 64, 2).collect()


def test_packs_sample_with_little_padding(spark, sample_snapshot, byte_model):
    docs = collect_sorted(
        read_table(spark, sample_snapshot, "documents"), "doc_id", "text"
    )
    pieces = expected_pieces(docs, byte_model, 1024)
    rows = queries.packed_sequences(spark, sample_snapshot).collect()
    assert sorted(tuple(row)[:5] for row in rows) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    ]
    sizes = sequence_sizes(rows)
    assert max(sizes) == 1024 and len(sizes) < 1.01 * sum(sizes) / 1024


def test_sequences_built_from_plan_match_direct_packing(spark, byte_model):
    docs_df = make_edge_case_documents(spark)
    expected_df = assemble_sequences(
        pack_documents(
            docs_df, byte_model, queries.SEQUENCE_LENGTH, queries.EOS_TOKEN_ID
        )
    )
    assert collect_sorted(
        queries.build_sequences_from_plan(docs_df, queries.build_packing_plan(docs_df))
    ) == collect_sorted(expected_df)


def test_building_from_plan_raises_if_text_changed(spark):
    plan_df = queries.build_packing_plan(make_documents(spark, [(7, "as planned")]))
    with pytest.raises(
        PySparkException, match="piece 0 of document 7 is not as it was planned"
    ):
        queries.build_sequences_from_plan(
            make_documents(spark, [(7, "as changed")]), plan_df
        ).collect()
