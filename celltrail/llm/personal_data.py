"""Detect and mask personal data (PII) using weak supervision, with no labelled examples.

The first pass counts each evidence pattern across all candidate spans; there are only a few
thousand patterns regardless of corpus size. Expectation-maximisation estimates each labeler's
accuracy from the labelers' agreement, and a logistic span classifier is trained on the resulting
probabilistic labels (Ratner et al., 2016). A second pass applies the classifier.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from celltrail.llm import identifiers, labelers
from celltrail.llm.identifiers import Span
from celltrail.llm.network import sigmoid
from celltrail.llm.tasks import apply_text_udf, sum_over_texts

#: Spans are sorted by kind in this order, then by start offset.
PII_TYPES = (*identifiers.KINDS, *labelers.KINDS)

_N_KINDS = len(labelers.KINDS)
_N_VOTES = len(labelers.LABELERS)
#: Shape of an array indexed by evidence pattern. A vote of -1 indexes the last of three slots.
_PATTERN_DIMS = (_N_KINDS, *[3] * _N_VOTES, *[2] * len(labelers.SHAPE_FEATURES))
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

#: Priors for labeler accuracy and each kind's positive rate, and their weight as a pseudo-count.
_PRIOR_ACCURACY = 0.85
_PRIOR_SHARE = 0.1
_PRIOR_EXAMPLES = 50
#: Agreement alone cannot rule out that most labelers are wrong, so the estimates are clipped.
#: Within these bounds, two unopposed votes always decide the label.
_ACCURACY_BOUNDS = (0.8, 0.99)
_SHARE_BOUNDS = (0.07, 0.25)
#: Runs of capitalised words are so common that a single vote must not classify one as a name.
_NAME_PRIOR_BOUNDS = (0.07, 0.13)
_EM_STEPS, _NEWTON_STEPS = 200, 25


def _enumerate_patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the one-hot kind, votes and shape features of every pattern, in flattened order.

    A labeler's positive and negative votes get separate columns, as their accuracies may differ.
    """
    indices = np.indices(_PATTERN_DIMS).reshape(len(_PATTERN_DIMS), -1).T
    kind, votes, shape_features = np.split(indices, [1, 1 + _N_VOTES], axis=1)
    return (
        np.eye(_N_KINDS)[kind[:, 0]],
        np.hstack([1 * (votes == 1), -1 * (votes == 2)]),
        shape_features,
    )


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_labeler_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_bounds: tuple[float, float] = (0.01, 0.99),
) -> tuple[np.ndarray, np.ndarray]:
    """Use EM to estimate each labeler's accuracy and each `votes` row's positive-class posterior."""
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    class_prior = _PRIOR_SHARE
    for _ in range(_EM_STEPS):
        posterior = sigmoid(_log_odds(class_prior) + votes @ _log_odds(accuracy))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        n_correct += _PRIOR_ACCURACY * _PRIOR_EXAMPLES
        accuracy = np.clip(
            n_correct / (counts @ (votes != 0) + _PRIOR_EXAMPLES), *_ACCURACY_BOUNDS
        )
        n_positive = counts @ posterior + _PRIOR_SHARE * _PRIOR_EXAMPLES
        class_prior = np.clip(
            n_positive / (counts.sum() + _PRIOR_EXAMPLES), *prior_bounds
        )
    return accuracy, posterior


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    l2_penalty = 1e-3 + 1e-9 * counts.sum()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier that decides which candidate spans are PII."""

    #: Estimated accuracy of positive and negative votes, by kind and labeler.
    reliabilities: dict[str, dict[str, list[float]]]
    #: Predicted probability for every evidence pattern.
    probabilities: np.ndarray
    #: Minimum probability for accepting a candidate.
    threshold: float = 0.5

    def spans(self, text: str) -> list[Span]:
        """Return all formatted identifiers, plus accepted candidates not already fully covered."""
        spans = identifiers.find_formatted_identifiers(text)
        accepted = [
            span
            for span, evidence in labelers.find_candidates(text)
            if self.probabilities[evidence] >= self.threshold
        ]
        if accepted:
            is_covered = np.zeros(len(text), bool)
            for _, start, end in spans:
                is_covered[start:end] = True
            for span in accepted:
                if not is_covered[span.start : span.end].all():
                    is_covered[span.start : span.end] = True
                    spans.append(span)
        return sorted(spans, key=lambda span: (PII_TYPES.index(span.kind), span.start))

    def masked(self, text: str) -> str:
        """Replace each span with `[KIND]`. Overlapping spans share the first span's placeholder."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span.start):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def _update_pattern_counts(counts: np.ndarray, texts: pa.Array) -> None:
    for text in texts.to_pylist():
        for _, evidence in labelers.find_candidates(text):
            counts[evidence] += 1


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Train on the candidate spans in all documents, falling back to the priors if there are none."""
    counts = sum_over_texts(
        documents, _update_pattern_counts, _PATTERN_DIMS, np.int64
    ).reshape(-1)
    kinds, votes, shape_features = _enumerate_patterns()
    reliabilities = {}
    soft_labels = np.zeros(len(counts))
    for kind, kind_mask in zip(labelers.KINDS, kinds.T > 0):
        bounds = _NAME_PRIOR_BOUNDS if kind == "name" else _SHARE_BOUNDS
        accuracy, soft_labels[kind_mask] = estimate_labeler_accuracies(
            votes[kind_mask], counts[kind_mask], bounds
        )
        reliabilities[kind] = dict(
            zip(labelers.LABELERS, accuracy.reshape(2, -1).T.tolist())
        )

    votes_by_kind = (kinds[:, :, None] * votes[:, None, :]).reshape(len(counts), -1)
    features = np.hstack([kinds, votes_by_kind, shape_features])
    # Smooth the counts so that patterns unseen in the corpus also get sensible predictions.
    weights = _fit_logistic(features, soft_labels, counts + 0.1)
    return SpanClassifier(
        reliabilities, sigmoid(features @ weights).reshape(_PATTERN_DIMS)
    )


def with_pii_spans(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace `spans` with the `kind`, `start` and `end` of each PII span in `text`.

    Offsets are in code points. Null or empty text has no spans. Each row is processed
    independently, regardless of its other columns.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(classifier.spans, texts.to_pylist()), pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind:string,start:long,end:long>>"
    return documents.withColumn(
        "spans", apply_text_udf(documents.sparkSession, detect_spans, return_type)
    )


def mask_pii(spark: SparkSession, classifier: SpanClassifier) -> Column:
    """Return `text` with PII replaced by placeholders such as `[EMAIL]`, or null if it has none."""

    def mask_texts(texts: pa.Array) -> pa.Array:
        pairs = ((text, classifier.masked(text)) for text in texts.to_pylist())
        return pa.array(
            (None if masked == original else masked for original, masked in pairs),
            pa.string(),
        )

    return apply_text_udf(spark, mask_texts, "string")
