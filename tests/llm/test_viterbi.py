"""Tests for the streaming Viterbi encoder: parity with SentencePiece and encode/decode round trips."""

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelflife.llm import queries
from shelflife.llm.viterbi import (
    PieceCodec,
    decode_documents,
    encode_documents,
    iter_token_ids,
)
from shelflife.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
)


def encode_values(model, texts: list[str]) -> list[list[int]]:
    return (
        PieceCodec(model.SerializeToString())
        .encode(pa.array(texts).cast(pa.binary()))
        .to_pylist()
    )


@pytest.mark.parametrize("tidies_spaces", [False, True])
def test_path_likelihood_matches_sentencepiece_unigram_encoder(
    unigram_model, vocabulary, tidies_spaces
):
    unigram_model.normalizer_spec.remove_extra_whitespaces = tidies_spaces
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if text and len(text) < 2000 and "▁" not in text
    ]
    texts += ["漢字 😀 \x00", *(generate_text(seed, 40) for seed in range(50))]
    processor = SentencePieceProcessor(model_proto=unigram_model.SerializeToString())
    actual = encode_values(unigram_model, texts)
    expected = processor.encode(texts)
    assert processor.decode(actual) == processor.decode(expected)
    actual_scores, expected_scores = (
        [vocabulary.scores[ids].sum() for ids in batch] for batch in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores)
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.95
    )


def test_chunked_search_matches_full_text_search(unigram_model, vocabulary):
    text = generate_text(7, 2000)
    assert encode_values(unigram_model, [text]) == [
        list(iter_token_ids(vocabulary, f" {text}"))
    ]


def test_streams_token_ids_with_bounded_lookahead(vocabulary):
    text = generate_text(8, 500).replace(" ", "").replace("\n", "")
    consumed = []
    emitted = b""
    for token_id in iter_token_ids(
        vocabulary, (consumed.append(char) or char for char in text)
    ):
        emitted += vocabulary.spellings[token_id].as_py()
        assert len(consumed) - len(emitted.decode()) <= 2 * max(
            map(len, vocabulary.pieces)
        )
    assert emitted.decode() == text


def test_edge_case_rows_round_trip_exactly(spark, piece_model):
    encoded_df = encode_documents(make_edge_case_documents(spark), piece_model)
    expected = sorted((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    processor = SentencePieceProcessor(model_file=piece_model)
    assert [
        (doc_id, processor.decode(ids))
        for doc_id, ids, round_trip in collect_sorted(encoded_df)
        if round_trip
    ] == expected
    assert collect_sorted(decode_documents(encoded_df, piece_model)) == expected


def test_decoding_handles_null_special_and_invalid_token_ids(spark, piece_model):
    hello_id, lead_byte_id = SentencePieceProcessor(model_file=piece_model).piece_to_id(
        ["▁Hello", "<0xC3>"]
    )
    rows = [
        *enumerate(
            [None, [], [1, hello_id, 2], [hello_id, None, -1, 99_999], [lead_byte_id]]
        ),
        (None, [hello_id]),
    ]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), piece_model
    )
    assert collect_sorted(decoded_df) == list(
        enumerate(["", "", "Hello", "Hello" + 3 * " ⁇ ", "�"])
    )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert not decode_documents(
        encode_documents(make_documents(spark, []), piece_model), piece_model
    ).collect()


def test_sample_round_trips_exactly(spark, sample_snapshot):
    assert collect_sorted(
        queries.piece_ids(spark, sample_snapshot).select("round_trip").distinct()
    ) == [(True,)]
