"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

In addition to a linear weight, a term can have a short latent factor vector. Each pair of terms in
a text adds the dot product of their vectors to the logit, so the model can learn interactions that
a linear model cannot, such as an insult co-occurring with the name of a group. The model has a
fixed size, so scoring is a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.texts import (
    TERM_MASK,
    Ragged,
    Texts,
    distinct_per_row,
    map_text_column,
)
from blotter.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
)

HASH_BITS = 24
# Terms that appear in fewer training documents than this get no parameters.
_MIN_DOC_FREQ = 2


@dataclass(frozen=True)
class FactorizationMachineParams:
    """Hyperparameters for training a factorization machine.

    Attributes:
        n_factors: Length of a term's factor vector. With 0 the model is linear.
        paired_terms: Number of terms that get a factor vector from each of two rankings: those most
            associated with the label, and the most frequent, which may matter only in interactions.
        sparsity: L1 penalty on the linear weights, which leaves most of them at 0. As in the
            adaptive lasso, it decreases as a term's association with the label increases.
        shrinkage: L2 penalty on the factors.
        dropout: Fraction of terms dropped in each step, so that a predictive term gets a weight
            even when other terms in the text already predict the label.
    """

    n_factors: int = 8
    paired_terms: int = 128
    sparsity: float = 0.3
    shrinkage: float = 4.0
    dropout: float = 0.5
    steps: int = 150
    learning_rate: float = 0.2


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with ``weights`` for ``terms`` and ``factors`` for ``paired`` terms.

    Both ``terms`` and ``paired`` hold term hashes in ascending order.
    """

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    paired: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        features = extract_term_features(texts)
        linear = _index_features(features, self.terms)
        paired = _index_features(features, self.paired)
        logits = self.bias + linear.sums(self.weights[linear.values])
        for factor in self.factors[paired.values].T.astype(np.float64):
            logits += (paired.sums(factor) ** 2 - paired.sums(factor**2)) / 2
        return sigmoid(logits)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    fitting: FactorizationMachineParams = FactorizationMachineParams(),
    bound: SampleLimits = SampleLimits(),
) -> FactorizationMachine:
    """Fit a model on a sample of the labelled documents.

    If the labels contain only one class, the model predicts that class for every text. With no
    labels it predicts 0.5.
    """
    feature_lists, targets = collect_labelled_sample(
        docs,
        labels,
        label,
        bound,
        lambda texts: extract_term_features(texts).to_lists(),
        "array<int>",
    )
    return fit_factorization_machine(Ragged.of_lists(feature_lists), targets, fitting)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` column: the probability of label 1, based only on the row's full text.

    A null or empty text has no terms, so it is scored from the model's bias alone.
    """
    score = map_text_column(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score)


def extract_term_features(texts: Texts) -> Ragged:
    """Return each text's distinct term hashes. A term is a lowercased alphanumeric run."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    terms = Texts.of(pa.array(lowercased, pa.large_binary())).hashed(TERM_MASK)
    return distinct_per_row(Ragged(terms.values >> (64 - HASH_BITS), terms.bounds))


def fit_factorization_machine(
    features: Ragged,
    targets: np.ndarray,
    fitting: FactorizationMachineParams = FactorizationMachineParams(),
) -> FactorizationMachine:
    """Minimise the regularised log-loss with Adam, using a proximal step for the L1 penalty."""
    terms, doc_freq = np.unique(features.values, return_counts=True)
    terms, doc_freq = (x[doc_freq >= _MIN_DOC_FREQ] for x in (terms, doc_freq))
    doc_terms = _index_features(features, terms)
    n_positive = np.bincount(
        doc_terms.values, np.repeat(targets, doc_terms.sizes), len(terms)
    )
    association = _association_scores(n_positive, doc_freq, targets)

    rankings = (np.argsort(-x, kind="stable") for x in (association, doc_freq))
    paired = np.union1d(
        *(terms[ranking[: fitting.paired_terms]] for ranking in rankings)
    )
    doc_paired = _index_features(features, paired)
    indicators = np.zeros((len(targets), len(paired)), np.float32)
    coords = (doc_paired.rows, doc_paired.values)
    # Terms whose association with the label is no stronger than chance get no linear weight.
    terms, association = (x[association > 2] for x in (terms, association))
    doc_terms = _index_features(features, terms)
    penalties = fitting.sparsity * (4 / association) ** 4

    bias, weights = np.array([prior_logit(targets)]), np.zeros(len(terms))
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.02, (len(paired), fitting.n_factors)).astype(np.float32)
    optimisers = [_Adam(x) for x in (bias, weights, factors)]

    def sample_dropout_mask(rows: Ragged) -> np.ndarray:
        keep_mask = rng.random(len(rows.values), np.float32) >= fitting.dropout
        return keep_mask / np.float32(1 - fitting.dropout)

    for step in range(fitting.steps):
        linear_mask, indicators[coords] = sample_dropout_mask(
            doc_terms
        ), sample_dropout_mask(doc_paired)
        factor_sums = indicators @ factors
        squares = indicators**2
        pairwise = (
            (factor_sums**2).sum(axis=1) - squares @ (factors**2).sum(axis=1)
        ) / 2
        errors = (
            sigmoid(
                bias
                + doc_terms.sums(linear_mask * weights[doc_terms.values])
                + pairwise
            )
            - targets
        )
        logit_grads = errors.astype(np.float32)[:, None]
        gradients = (
            errors.sum(keepdims=True),
            np.bincount(
                doc_terms.values,
                linear_mask * np.repeat(errors, doc_terms.sizes),
                len(terms),
            ),
            indicators.T @ (logit_grads * factor_sums)
            + (fitting.shrinkage - squares.T @ logit_grads) * factors,
        )
        lr = fitting.learning_rate * min(1, 3 * (1 - step / fitting.steps))
        learning_rates = (lr, lr, lr / 4)
        _, step_sizes, _ = (
            opt.step(*args) for opt, *args in zip(optimisers, gradients, learning_rates)
        )
        weights -= np.clip(weights, -step_sizes * penalties, step_sizes * penalties)
    nonzero = weights != 0
    return FactorizationMachine(
        float(bias[0]), terms[nonzero], weights[nonzero], paired, factors
    )


class _Adam:
    """Adam optimiser that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.n_steps = parameters, 0
        self.mean, self.square = np.zeros((2, *parameters.shape))

    def step(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        """Apply one update and return the per-parameter step sizes."""
        self.n_steps += 1
        self.mean += 0.2 * (gradient - self.mean)
        self.square += 0.1 * (gradient**2 - self.square)
        step_sizes = learning_rate / (
            np.sqrt(self.square / (1 - 0.9**self.n_steps)) + 0.1
        )
        self.parameters -= step_sizes * self.mean / (1 - 0.8**self.n_steps)
        return step_sizes


def _association_scores(
    n_positive: np.ndarray, doc_freq: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the square root of each term's G statistic, which approximates an absolute z-score."""

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        class_counts = (positives, total - positives)
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1)) for n in class_counts
        )

    split_ll = log_likelihood(n_positive, doc_freq) + log_likelihood(
        targets.sum() - n_positive, len(targets) - doc_freq
    )
    return np.sqrt(
        np.maximum(2 * (split_ll - log_likelihood(targets.sum(), len(targets))), 0)
    )


def _index_features(features: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Map each row's features to indices in the sorted vocabulary, dropping unknown features."""
    in_vocabulary = np.isin(features.values, vocabulary, kind="table")
    indices = np.searchsorted(vocabulary, features.values[in_vocabulary])
    return Ragged.of_sizes(indices, features.sums(in_vocabulary))
