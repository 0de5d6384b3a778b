"""Tests for the positive-unlabelled quality classifier against held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelflife.llm import quality, queries
from shelflife.llm.corpus import read_table
from shelflife.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_document_features,
    score_features,
)
from shelflife.llm.text_measures import TEXT_FEATURES, extract_text_features
from shelflife.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    assign_fold,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
)

# Transformations that turn synthetic text into low-quality examples.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(text.split()[:5] * 30),
    lambda text: " ".join(
        str(len(word) * 7919 + i) for i, word in enumerate(text.split())
    ),
]


def ids(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def trained(spark):
    """Fit a model on 1,000 documents: the first 300 are low quality and a third of the rest are trusted."""
    texts = [
        generate_text(seed, random.Random(seed).randint(60, 300))
        for seed in range(1000)
    ]
    rows = [
        (doc_id, CORRUPTIONS[doc_id % 4](text) if doc_id < 300 else text)
        for doc_id, text in enumerate(texts)
    ]
    features_df = extract_document_features(
        make_documents(spark, rows), ids(spark, [*range(300, 1000, 3), 300, None, -5])
    )
    return make_documents(spark, rows), features_df, fit_quality_model(features_df)


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            TEXT_FEATURES,
            extract_text_features(pa.array([b"", b"A bb a BB #1234."]))[1],
        )
    )
    expected = {
        "capitals": 3 / 12,
        "digits": 4 / 12,
        "symbols": 1 / 12,
        "stops": 1 / 12,
        "one_byte_words": 2 / 5,
    }
    expected |= {
        "short_words": 2 / 5,
        "repeated_words": 2 / 5,
        "top_word": 1 / 5,
        "repeated_pairs": 1 / 5,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(trained):
    docs_df, features_df, model = trained
    assert model.prior == pytest.approx(0.7, abs=0.04)
    accepted = collect_sorted(
        score_features(features_df, model).filter("predicted = 1"), "doc_id"
    )
    assert len({doc_id for (doc_id,) in accepted} ^ set(range(300, 1000))) <= 5
    assert collect_sorted(drop_low_quality(docs_df, model), "doc_id") == accepted


def test_weights_are_local_minimum_of_non_negative_risk(trained):
    _, features_df, model = trained
    rows = np.array(features_df.select("trusted", *TEXT_FEATURES).collect())
    inputs = model.inputs(rows[:, 1:])
    is_trusted = rows[:, 0] == 1

    def compute_risk(weights: np.ndarray) -> float:
        negative_loss = np.logaddexp(0, inputs @ weights)
        positive_loss = np.logaddexp(0, -inputs @ weights)
        negative_risk = max(
            0, negative_loss.mean() - model.prior * negative_loss[is_trusted].mean()
        )
        penalty = quality.L2_PENALTY / is_trusted.sum() * (weights @ weights) / 2
        return model.prior * positive_loss[is_trusted].mean() + negative_risk + penalty

    perturbed_weights = model.weights + 0.3 * np.vstack(
        [np.eye(len(model.weights)), -np.eye(len(model.weights))]
    )
    assert (
        compute_risk(model.weights)
        <= min(map(compute_risk, perturbed_weights)) + quality.TOLERANCE
    )


def test_overestimated_prior_does_not_make_risk_negative(trained):
    _, features_df, _ = trained
    model = fit_quality_model(features_df, prior=0.8)
    assert np.abs(model.weights).max() < 10
    assert (
        score_features(features_df, model)
        .filter("predicted != int(doc_id >= 300)")
        .count()
        <= 20
    )


def test_edge_case_scores_depend_only_on_text(spark, trained):
    *_, model = trained
    scored = collect_sorted(
        score_features(
            extract_document_features(make_edge_case_documents(spark), ids(spark, [])),
            model,
        )
    )
    assert [doc_id for doc_id, *_ in scored] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    text_score_pairs = {
        (dict(EDGE_CASE_ROWS)[doc_id] or "", score) for doc_id, score, _ in scored
    }
    assert len(text_score_pairs) == len(dict(text_score_pairs))
    filtered_df = drop_low_quality(make_edge_case_documents(spark), model)
    assert filtered_df.columns == make_edge_case_documents(spark).columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scored if predicted
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "text")]], ids=["empty", "untrusted"]
)
def test_accepts_all_documents_when_none_are_trusted(spark, rows):
    features_df = extract_document_features(
        make_documents(spark, rows), ids(spark, [9])
    )
    assert collect_sorted(
        score_features(features_df, fit_quality_model(features_df))
    ) == [(doc_id, 0.5, 1) for doc_id, _ in rows]


def test_accepts_clean_documents_when_only_one_is_trusted(spark, trained):
    docs_df, *_ = trained
    features_df = extract_document_features(docs_df, ids(spark, [500]))
    assert (
        score_features(features_df, fit_quality_model(features_df))
        .filter("doc_id >= 300 AND predicted = 0")
        .isEmpty()
    )


def test_held_out_accuracy_on_sample(spark, sample_snapshot):
    labels = dict(
        collect_sorted(
            read_table(spark, sample_snapshot, "labels"), "doc_id", "quality"
        )
    )
    scored = queries.quality_scores(spark, sample_snapshot).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in scored)
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_trusts_only_positive_labels_outside_held_out_fold(spark):
    labels = [(doc_id, [1, 1, 0, None][doc_id % 4]) for doc_id in range(40)]
    docs_df = make_documents(spark, [(doc_id, "text") for doc_id in range(50)])
    features_df = queries.build_quality_features(
        docs_df, create_local_df(spark, labels, "doc_id long, quality int")
    )
    expected = [
        (doc_id,)
        for doc_id, label in labels
        if label == 1 and assign_fold(doc_id, 3) != 1
    ]
    assert collect_sorted(features_df.filter("trusted"), "doc_id") == expected
