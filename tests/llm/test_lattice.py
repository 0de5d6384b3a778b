"""Tests comparing the forward algorithm with brute-force enumeration, and corpus scores with a count-based reference."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.llm import queries
from shelflife.llm.corpus import read_table
from shelflife.llm.lattice import DISCOUNT, log_marginal, score_documents
from shelflife.llm.piece_training import EM_ITERATIONS, SMOOTHING, MAX_SPAN_LENGTH
from shelflife.llm.viterbi import iter_token_ids
from shelflife.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    assign_fold,
    make_edge_case_documents,
    collect_sorted,
    words_of,
)


def probability(vocabulary, text: str) -> float:
    """Compute the marginal probability of ``text`` by recursively summing over all segmentations."""
    if not text:
        return 1.0
    prefix_scores = {1: vocabulary.fallback(text[0]).score}
    for end in range(1, len(text) + 1):
        if text[:end] in vocabulary.pieces:
            prefix_scores[end] = vocabulary.scores[vocabulary.pieces[text[:end]]]
    return sum(
        math.exp(score) * probability(vocabulary, text[end:])
        for end, score in prefix_scores.items()
    )


def expected_word_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokens_by_doc = {doc_id: [*words_of(text), None] for doc_id, text in rows}
    counts = Counter(
        token
        for doc_id, _ in rows
        if not is_held_out(doc_id)
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                ),
                1e-9,
            ),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
    ]


def train_reference_vocabulary(words, model: bytes) -> Vocabulary:
    """Train piece scores with naive expectation maximisation, accumulating counts one piece occurrence at a time."""
    span_counts = Counter(
        f" {word}"[start : start + MAX_SPAN_LENGTH]
        for word in words
        for start in range(0, len(word) + 1, MAX_SPAN_LENGTH)
    )
    vocabulary = Vocabulary(model)
    for _ in range(EM_ITERATIONS):
        expected_counts = np.full(len(vocabulary.scores), SMOOTHING)
        for span, count in span_counts.items():
            log_forward = [
                log_marginal(vocabulary, span[:position])
                for position in range(len(span) + 1)
            ]
            for end in range(1, len(span) + 1):
                log_backward = log_marginal(vocabulary, span[end:])
                for start in range(end):
                    if (piece_id := vocabulary.pieces.get(span[start:end])) is not None:
                        expected_counts[piece_id] += count * math.exp(
                            log_forward[start]
                            + vocabulary.scores[piece_id]
                            + log_backward
                            - log_forward[-1]
                        )
        vocabulary = Vocabulary(model, np.log(expected_counts / expected_counts.sum()))
    return vocabulary


@pytest.mark.parametrize(
    "text", ["", " a", " interesting", " the cat", "é😀\n𝒳ing", "   aaaaaaa"]
)
def test_log_marginal_sums_over_all_segmentations(vocabulary, text):
    assert log_marginal(vocabulary, text) == pytest.approx(
        math.log(probability(vocabulary, text))
    )


def test_log_marginal_exceeds_viterbi_score_and_does_not_underflow(vocabulary):
    text = " understanding" * 2000
    assert (
        vocabulary.scores[list(iter_token_ids(vocabulary, text))].sum()
        < log_marginal(vocabulary, text)
        < -1000
    )


@pytest.mark.parametrize("broadcast_words", [0, 40, 100_000])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, piece_model, broadcast_words
):
    actual = collect_sorted(
        score_documents(
            make_edge_case_documents(spark),
            piece_model,
            F.expr("doc_id % 3 = 0"),
            broadcast_words,
        )
    )
    assert [row[:-1] for row in actual] == expected_word_scores(
        EDGE_CASE_ROWS, lambda doc_id: doc_id % 3 == 0
    )
    eos_prob = (sum(doc_id % 3 != 0 for doc_id, _ in EDGE_CASE_ROWS) + 1) / (
        actual[0][4] + 2
    )
    counts = Counter(
        word
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id % 3 != 0
        for word in words_of(text)
    )
    trained_vocabulary = train_reference_vocabulary(
        counts, Path(piece_model).read_bytes()
    )

    def log_probability(word: str) -> float:
        log_backoff = log_marginal(trained_vocabulary, f" {word}") + math.log(
            DISCOUNT * len(counts) + 1
        )
        log_smoothed_count = (
            math.log(counts[word] - DISCOUNT + math.exp(log_backoff))
            if word in counts
            else log_backoff
        )
        return log_smoothed_count - math.log(counts.total() + 1)

    for doc_id, *_, score in actual:
        words = words_of(dict(EDGE_CASE_ROWS)[doc_id])
        total_log_prob = sum(map(log_probability, words))
        assert score == pytest.approx(
            (total_log_prob + len(words) * math.log(1 - eos_prob) + math.log(eos_prob))
            / math.log(10)
        )


def test_held_out_scores_are_comparable_to_word_model_baseline(spark, piece_model):
    # Use a synthetic language that the SentencePiece model was not trained on.
    rng = random.Random(3)
    syllables = ["th", "an", "ble", "tion", "ou", "sh", "er", "ly"]
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(4000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = [
        (doc_id, " ".join(rng.choices(words, weights, k=80))) for doc_id in range(200)
    ]
    held_out_df = score_documents(
        make_documents(spark, rows), piece_model, F.expr("doc_id % 5 = 0")
    ).filter("held_out")
    score, base_score, n_known, n_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_known", "n_tokens").first()
    )
    assert n_known < 0.97 * n_tokens
    assert 1.1 * base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark, piece_model):
    scores_df = score_documents(
        make_documents(spark, [(1, None)]), piece_model, F.lit(True)
    )
    assert collect_sorted(scores_df) == [(1, True, 1, 0, 0, 0.0, math.log10(0.5))]
    assert not score_documents(make_documents(spark, []), piece_model).collect()


def test_word_scores_match_reference_on_sample(spark, sample_snapshot):
    rows = collect_sorted(
        read_table(spark, sample_snapshot, "documents"), "doc_id", "text"
    )
    actual = collect_sorted(queries.lattice_scores(spark, sample_snapshot))
    assert [row[:-1] for row in actual] == expected_word_scores(
        rows, lambda doc_id: assign_fold(doc_id, 7) == 2
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)
