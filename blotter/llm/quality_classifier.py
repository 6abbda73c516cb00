"""A document quality classifier: a linear SVM on naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality documents
(Wang and Manning, "Baselines and bigrams", 2012). A linear model with hinge loss is fitted to these
features by dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margin into
a probability. The model has a fixed size, so scoring is a single scan with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.texts import (
    TERM_MASK,
    TERM_AND_PUNCTUATION_CLASSES,
    Ragged,
    Texts,
    distinct_per_row,
    hash_spans,
    mix,
    map_text_column,
    windows,
)
from blotter.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
)

HASH_BITS = 21
# N-grams that appear in fewer training documents than this are ignored as uninformative.
_MIN_DOC_FREQ = 3
# Ratios of smaller magnitude are zeroed so that a long text's many weak features do not outweigh
# its few informative ones.
_MIN_RATIO = 1.0
_CALIBRATION_FOLDS = 2
_MAX_EPOCHS, _TOLERANCE = 20, 0.1
_BYTE_SHAPE_CLASSES = np.array(
    [chr(x).isupper() + 2 * chr(x).isdigit() if x < 128 else 0 for x in range(256)]
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and SVM ``weights`` per hashed n-gram, with Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: Ragged) -> np.ndarray:
        scaled = self.ratios[features.values]
        dot_products = features.sums(scaled * self.weights[features.values])
        return dot_products / _row_norms(features, scaled) + self.bias

    def probabilities(self, texts: Texts) -> np.ndarray:
        return sigmoid(
            self.slope * self.margins(extract_ngram_features(texts)) + self.intercept
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    bound: SampleLimits = SampleLimits(text_bytes=16 << 20),
) -> QualityModel:
    """Train a model on a sample of the labelled documents. ``cost`` weights the hinge loss.

    If all labels belong to one class, the model predicts that class for every text. If there are no
    labels, it scores every text as 0.5.
    """
    feature_lists, sample_labels = collect_labelled_sample(
        docs,
        labels,
        label,
        bound,
        lambda texts: extract_ngram_features(texts).to_lists(),
        "array<int>",
    )
    return fit_quality_model(Ragged.of_lists(feature_lists), sample_labels, cost)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on each row's full text.

    A null text is scored as an empty string.
    """
    score = map_text_column(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score)


def extract_ngram_features(texts: Texts) -> Ragged:
    """Return each text's distinct hashed n-grams: token 1- and 2-grams, and shape 2- and 4-grams.

    Tokens are terms and runs of punctuation. A term's shape encodes whether its first and last
    characters are uppercase letters or digits, and whether it repeats either of the previous two
    tokens. Shapes generalize to unseen words.
    """
    starts, ends = texts.tokens(TERM_AND_PUNCTUATION_CLASSES)
    data = np.frombuffer(texts.data, np.uint8)
    hashes = hash_spans(texts.data.lower(), starts.values, ends)
    positions = np.arange(len(hashes)) - np.repeat(starts.bounds[:-1], starts.sizes)
    is_repeat = np.any(
        [(hashes == np.roll(hashes, n)) & (positions >= n) for n in (1, 2)], axis=0
    )
    shape_codes = (
        _BYTE_SHAPE_CLASSES[data[starts.values]]
        + 3 * _BYTE_SHAPE_CLASSES[data[ends - 1]]
        + 9 * is_repeat
    )
    is_term = np.frombuffer(TERM_MASK, bool)[data[starts.values]]
    shapes = Ragged(
        mix(np.where(is_term, shape_codes.astype(np.uint64) + 1, hashes)), starts.bounds
    )
    tokens = Ragged(hashes, starts.bounds)
    ngrams = [tokens, windows(tokens, 2), windows(shapes, 2), windows(shapes, 4)]
    return distinct_per_row(
        *(Ragged(x.values >> (64 - HASH_BITS), x.bounds) for x in ngrams)
    )


def fit_quality_model(
    features: Ragged, labels: np.ndarray, cost: float = 1.0
) -> QualityModel:
    """Fit the SVM on all rows, and calibrate it on out-of-fold margins."""
    folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        fold_model = _fit_linear_svm(features, labels, folds != fold, cost)
        margins[folds == fold] = fold_model.margins(features)[folds == fold]
    slope, intercept = _fit_platt_scaling(margins, labels)
    model = _fit_linear_svm(features, labels, folds >= 0, cost)
    return replace(model, slope=slope, intercept=intercept)


def log_count_ratios(
    features: Ragged, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in positive vs. negative rows."""
    pos_counts, neg_counts = counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for class_counts, class_mask in zip(counts, (is_positive, is_negative)):
        np.add.at(
            class_counts,
            features.values[np.repeat(class_mask, features.sizes)],
            np.int32(1),
        )
    ratios = np.zeros(1 << HASH_BITS, np.float32)
    frequent = np.flatnonzero(pos_counts + neg_counts >= _MIN_DOC_FREQ)
    # Smooth each class in proportion to its size, so that the ratios of rare n-grams stay near 0.
    pos_total = pos_counts.sum() + 1.0
    neg_total = neg_counts.sum() + 1.0
    smoothing = 1 / min(pos_total, neg_total)
    ratios[frequent] = np.log(
        (pos_counts[frequent] / pos_total + smoothing)
        / (neg_counts[frequent] / neg_total + smoothing)
    )
    ratios[np.abs(ratios) < _MIN_RATIO] = 0
    return ratios


def _fit_linear_svm(
    features: Ragged, labels: np.ndarray, is_training: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent on the scaled, L2-normalized indicators.

    Each step sets one row's dual variable to its optimum within ``[0, cost]``. The bias is the
    weight of an extra constant feature equal to 1.
    """
    ratios = log_count_ratios(
        features, is_training & (labels == 1), is_training & (labels == 0)
    )
    weights = np.zeros_like(ratios)
    bias = 0.0
    alphas = np.zeros(len(labels))
    norms = _row_norms(features, ratios[features.values])
    rng = np.random.default_rng(0)
    active = all_rows = np.flatnonzero(is_training)
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active):
            columns = features.values[features.bounds[row] : features.bounds[row + 1]]
            values = ratios[columns] / norms[row]
            sign = 2 * labels[row] - 1
            gradient = sign * (weights[columns] @ values + bias) - 1
            curvature = values @ values + 1
            delta = min(max(alphas[row] - gradient / curvature, 0), cost) - alphas[row]
            if delta:
                alphas[row] += delta
                weights[columns] += delta * sign * values
                bias += delta * sign
                max_violation = max(max_violation, abs(delta) * curvature)
            if alphas[row] > 0 or gradient < 2 * _TOLERANCE:
                next_active.append(row)
        if max_violation < _TOLERANCE and len(active) == len(all_rows):
            break
        # Shrinking heuristic: skip rows well outside the margin until the active set converges.
        active = all_rows if max_violation < _TOLERANCE else next_active
    return QualityModel(ratios, weights, float(bias))


def _row_norms(features: Ragged, scaled: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(features.sums(scaled * scaled)), 1)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method with a bounded step size."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    if not n_pos or not n_neg:
        return 0.0, prior_logit(labels)
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(labels))])
    # Weak L2 regularization towards a default increasing sigmoid stabilizes the fit with few labels.
    params = prior = np.array([3.0, 0.0])
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + 0.5 * (params - prior)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 0.5 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])
