"""Positive-unlabelled (PU) document quality classifier, trained on trusted documents without negative examples.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). With class prior p, and mean losses over the trusted (T) and all (U) documents, the risk is

    p * T(predicted bad) + max(0, U(predicted good) - p * T(predicted good)).

For a logistic model this is the maximum of two convex functions, so Newton's method converges in a few iterations.
Each iteration is one pass over a narrow feature table. Risk and prior are computed on all documents, without sampling.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import Batches, map_text_batches, split_batches_by_size
from shelflife.llm.corpus import select_texts
from shelflife.llm.text_measures import TEXT_FEATURES, extract_text_features
from shelflife.sinks.tables import written

# Features are standardised against the trusted documents, then encoded as piecewise-linear ramps between these
# z-scores, on both sides of the mean. MIN_SCALE is the floor on the standard deviation of near-constant features.
KNOTS = np.array([3.0, 5.0, 9.0])
MIN_SCALE = 0.01
NUM_WEIGHTS = 1 + 2 * len(TEXT_FEATURES) * (len(KNOTS) - 1)
# The regularisation strength is this value divided by the number of trusted documents.
L2_PENALTY = 2.0
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
THRESHOLD = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class QualityModel:
    """Logistic model of document quality.

    ``centre`` and ``spread`` are the feature means and scales of the trusted documents. ``prior`` is the estimated
    fraction of good documents.
    """

    centre: np.ndarray
    spread: np.ndarray
    prior: float
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.centre) / self.spread
        ramps = (np.hstack([z_scores, -z_scores])[:, :, None] - KNOTS[:-1]) / np.diff(
            KNOTS
        )
        return np.column_stack(
            [np.ones(len(features)), ramps.clip(0, 1).reshape(len(features), -1)]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


class _QuadraticApproximation(NamedTuple):
    """Value, gradient (``slope``) and Hessian (``curvature``) of a function at the given weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray


def extract_document_features(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Materialize a table of ``doc_id``, text features and a ``trusted`` flag for documents in ``trusted_ids``."""
    features_df = map_text_batches(
        select_texts(docs),
        lambda batch: {"doc_id": batch["doc_id"]}
        | dict(zip(TEXT_FEATURES, extract_text_features(batch["text"]).T)),
        "doc_id long, " + ", ".join(f"{name} float" for name in TEXT_FEATURES),
    )
    trusted_flags = trusted_ids.select(
        "doc_id", F.lit(True).alias("trusted")
    ).distinct()
    return written(
        features_df.join(trusted_flags, "doc_id", "left").fillna({"trusted": False})
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in TEXT_FEATURES])


def _estimate_prior(
    features_df: DataFrame, means: np.ndarray, scales: np.ndarray
) -> float:
    """Estimate the fraction of good documents from the inliers, whose features all lie within the first knot.

    Bad documents are rarely inliers, so the prior is the ratio of the overall inlier rate to the trusted one; see
    Scott, "A Rate of Convergence for Mixture Proportion Estimation" (2015). Overestimating it gives good documents a
    negative risk that offsets the cost of accepting bad ones, so the estimate is lowered by two standard errors.
    """
    feature_stats = zip(TEXT_FEATURES, means.tolist(), scales.tolist())
    max_z_score = F.greatest(
        *(F.abs(F.col(name) - mean) / scale for name, mean, scale in feature_stats)
    )
    is_inlier = (max_z_score <= float(KNOTS[0])).cast("int")
    overall_rate, trusted_rate, n_trusted = features_df.agg(
        F.avg(is_inlier),
        F.avg(F.when(F.col("trusted"), is_inlier)),
        F.count_if("trusted"),
    ).first()
    # The inlier region was fitted to the trusted documents. Even if it contains all n, it may miss an unseen one.
    upper_bound = min(
        trusted_rate + 2 * math.sqrt(trusted_rate * (1 - trusted_rate) / n_trusted),
        n_trusted / (n_trusted + 1),
    )
    return overall_rate / upper_bound if overall_rate < upper_bound else 1.0


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the vectors returned by ``batch_fn`` element-wise, first within each partition and then across them."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_fn, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    sums = (
        df.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def _compute_risks(
    features_df: DataFrame, model: QualityModel, n_docs: int, n_trusted: int
) -> list[_QuadraticApproximation]:
    """Compute the regularised risk without and with the negative-class term. The larger is the non-negative risk."""

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        inputs = model.inputs(_to_feature_matrix(batch))
        margins = inputs @ model.weights
        probs = _sigmoid(margins)
        positive_weight = (
            batch["trusted"].to_numpy(zero_copy_only=False) * model.prior / n_trusted
        )
        terms = []
        for sample_weight in (positive_weight, 1 / n_docs):
            loss = (
                sample_weight * np.logaddexp(0, margins) - positive_weight * margins
            ).sum()
            scaled = inputs * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            terms += [
                [loss],
                (sample_weight * probs - positive_weight) @ inputs,
                (scaled.T @ scaled).ravel(),
            ]
        return np.concatenate(terms)

    ridge = L2_PENALTY / n_trusted
    weights = model.weights
    return [
        _QuadraticApproximation(
            sums[0] + ridge * (weights @ weights) / 2,
            sums[1 : 1 + NUM_WEIGHTS] + ridge * weights,
            sums[1 + NUM_WEIGHTS :].reshape(NUM_WEIGHTS, NUM_WEIGHTS)
            + ridge * np.eye(NUM_WEIGHTS),
        )
        for sums in _sum_over_batches(
            features_df.select("trusted", *TEXT_FEATURES), compute_terms
        ).reshape(2, -1)
    ]


def _newton_step(
    first: _QuadraticApproximation, second: _QuadraticApproximation
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratics, and the value at that minimum.

    This is the Newton step of a convex combination of the two, whose coefficient is found by bisection.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        alpha = (low + high) / 2
        _, gradient, hessian = (
            (1 - alpha) * a + alpha * b for a, b in zip(first, second)
        )
        step = -np.linalg.solve(hessian, gradient)
        predicted_risks = [
            risk.value + step @ (risk.slope + risk.curvature @ step / 2)
            for risk in (first, second)
        ]
        low, high = (
            (alpha, high) if predicted_risks[1] > predicted_risks[0] else (low, alpha)
        )
    return step, max(predicted_risks)


def fit_quality_model(features_df: DataFrame, prior: float = 1.0) -> QualityModel:
    """Fit the model on the output of :func:`extract_document_features`.

    The class prior is estimated as the largest value consistent with the data, so ``prior`` can only lower it.
    If there are no trusted documents, the model scores every text 0.5 and rejects none.
    """
    agg_templates = (
        "avg({}) FILTER (WHERE trusted)",
        "var_pop({}) FILTER (WHERE trusted)",
        "var_pop({})",
    )
    moments = [
        F.expr(template.format(name))
        for template in agg_templates
        for name in TEXT_FEATURES
    ]
    n_docs, n_trusted, *stats = features_df.agg(
        F.count("*"), F.count_if("trusted"), *moments
    ).first()
    if not n_trusted:
        return QualityModel(
            np.zeros(len(TEXT_FEATURES)),
            np.ones(len(TEXT_FEATURES)),
            0.5,
            np.zeros(NUM_WEIGHTS),
        )
    means, variance, corpus_variance = np.reshape(stats, (len(agg_templates), -1))
    # Add the corpus variance as one pseudo-observation, so a small trusted set does not make all others outliers.
    scales = np.maximum(
        np.sqrt((n_trusted * variance + corpus_variance) / (n_trusted + 1)), MIN_SCALE
    )
    prior = min(prior, _estimate_prior(features_df, means, scales))
    model = QualityModel(means, scales, prior, np.zeros(NUM_WEIGHTS))
    best_risk = math.inf
    step = np.zeros(NUM_WEIGHTS)
    for _ in range(MAX_ITERATIONS):
        candidate = replace(model, weights=model.weights + step)
        risks = _compute_risks(features_df, candidate, n_docs, n_trusted)
        if (risk := max(risk.value for risk in risks)) >= best_risk:
            step = step / 2
            continue
        model, best_risk = candidate, risk
        step, predicted_risk = _newton_step(*risks)
        if best_risk - predicted_risk < TOLERANCE:
            break
    return model


def score_features(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the probability that the document is good (``score``) and its label (``predicted``).

    Scores depend only on the text, so identical texts score the same. Null and empty texts are scored like any other.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.scores(_to_feature_matrix(batch)),
                }
            )

    scored_df = features_df.select("doc_id", *TEXT_FEATURES).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Compute the same score as :func:`score_features` directly from a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.scores(extract_text_features(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    return score(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that score at least ``THRESHOLD``, preserving all columns. No text is shuffled."""
    return docs.filter("doc_id IS NOT NULL").filter(
        quality_score(F.col("text"), model) >= THRESHOLD
    )
