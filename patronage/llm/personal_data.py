"""Detect personal data (PII) with a weakly supervised span classifier that needs no manual labels.

Regex, gazetteer and context labelers vote on every candidate in the corpus, and Spark counts how
often each combination of votes and features occurs. The number of possible combinations is fixed,
under a thousand per PII kind, so the aggregate stays small even though it covers all documents.
Expectation-maximisation estimates each labeler's accuracy from these counts, and the resulting
probabilistic labels are used to train a logistic regression. A second scan applies the model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import make_batch_udf
from patronage.llm.columns import text_or_empty
from patronage.llm.labelers import (
    PII_KINDS,
    LABELER_PRIORS,
    find_base_spans,
    label_candidates,
)
from patronage.llm.spans import Span, add_uncovered_spans, with_spans
from patronage.session import ship_to_executors

ship_to_executors(__name__)

_KIND_NAMES = [kind.name for kind in PII_KINDS]
_NUM_SHAPE_FEATURES = 3
_NUM_FEATURES = len(LABELER_PRIORS) + len(PII_KINDS) + _NUM_SHAPE_FEATURES
_PRIOR_ACCURACIES = np.array(list(LABELER_PRIORS.values()))
# Pseudo-count of votes given to the priors, which stabilises the estimates on a small corpus.
_PRIOR_VOTE_COUNT = 50
_RIDGE_PENALTY = 1.0
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """A trained model holding the estimated labeler ``accuracies`` and the logistic regression ``weights``."""

    accuracies: dict[str, float]
    weights: np.ndarray
    least_probability: float = 0.6

    def spans(self, text: str) -> list[Span]:
        """Return the base spans and accepted candidates, sorted by kind and then by start offset."""
        scored = [
            (self.probability(_extract_features(text, *candidate)), candidate[0])
            for candidate in label_candidates(text)
        ]
        accepted = [
            span
            for score, span in sorted(scored, reverse=True)
            if score >= self.least_probability
        ]
        spans = add_uncovered_spans(find_base_spans(text), accepted, len(text))
        return sorted(
            spans, key=lambda span: (_KIND_NAMES.index(span.kind), span.start)
        )

    def probability(self, features: list[int]) -> float:
        return float(_sigmoid(self.weights @ features))


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Scan each full ``text`` and add its PII ``spans`` and the ``redacted`` text.

    If no ``classifier`` is given, one is trained on these documents. Rule-based spans are always kept.
    Null or empty texts have no spans and are unchanged. Rows are scanned independently, so duplicate
    rows get the same spans and ids may be null. Empty input returns no rows.
    """
    return with_spans(documents, (classifier or train_span_classifier(documents)).spans)


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Train on every candidate span in the documents, falling back to the prior accuracies if there are none."""

    def extract_candidate_features(text: str) -> list[list[int]]:
        return [
            _extract_features(text, *candidate) for candidate in label_candidates(text)
        ]

    features_udf = make_batch_udf(
        documents.sparkSession, extract_candidate_features, "array<array<byte>>"
    )
    candidates = documents.select(
        F.explode(features_udf(text_or_empty("text"))).alias("features")
    )
    combinations = sorted(candidates.groupBy("features").count().collect())
    features = np.array([row.features for row in combinations], float).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.array([row["count"] for row in combinations], float)

    votes = features[:, : len(LABELER_PRIORS)]
    accuracies = estimate_accuracies(votes, counts)
    vote_weights = np.pad(_logit(accuracies), (0, _NUM_FEATURES - len(LABELER_PRIORS)))
    weights = _fit_logistic_regression(
        features, _sigmoid(features @ vote_weights), counts, vote_weights
    )
    return SpanClassifier(dict(zip(LABELER_PRIORS, accuracies.tolist())), weights)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Assumes independent labeler errors and a uniform class prior. The E-step combines the weighted
    votes into a posterior probability, and the M-step scores each labeler against it. Accuracies are
    floored at 0.5, so no labeler is rated worse than chance.
    """
    accuracies = _PRIOR_ACCURACIES
    for _ in range(_MAX_ITERATIONS):
        posterior = _sigmoid(votes @ _logit(accuracies))[:, None]
        n_correct = (
            counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
            + _PRIOR_VOTE_COUNT * _PRIOR_ACCURACIES
        )
        previous = accuracies
        accuracies = np.maximum(
            n_correct / (counts @ np.abs(votes) + _PRIOR_VOTE_COUNT), 0.5
        )
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def _extract_features(text: str, span: Span, votes: tuple[int, ...]) -> list[int]:
    """Return the votes, the one-hot kind, and flags for separators, a preceding colon and few distinct characters."""
    value = text[span.start : span.end]
    prefix = text[max(0, span.start - 2) : span.start]
    shape_features = not value.isalnum(), ":" in prefix, len(set(value)) < 4
    return [
        *votes,
        *(int(span.kind == name) for name in _KIND_NAMES),
        *map(int, shape_features),
    ]


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
):
    """Fit soft labels by Newton's method. A ridge penalty keeps weights with no evidence at ``prior_weights``."""
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability):
    return np.log(probability / (1 - probability))
