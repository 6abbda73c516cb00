"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Each history seen in training is a state, and each n-gram is an arc weighted by its smoothed
log-probability. If a state has no arc for the next word, a failure arc leads to the next shorter
history and applies a backoff weight (Allauzen, Mohri and Roark, "Generalized algorithms for
constructing statistical language models", 2003).

N-grams are counted over the whole corpus without pruning, so the model is too large for a single
machine. Each block of texts gets only the states and arcs it can reach, and is scored left to right.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.corpus_counts import (
    CountSpec,
    CorpusCounts,
    map_with_counts,
    factorize_keys,
    sort_keys,
)
from blotter.llm.texts import Ragged, Texts, combine_hashes, ranges, text_bytes
from blotter.storage.scratch import materialize, working_tables

_START, _END = np.uint64(1), np.uint64(2)
_ROOT_STATE = 0
_LANE_TOKENS = 128
_SCORE_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class DirichletSmoothing:
    """Interpolated smoothing with a Dirichlet prior: ``P(w|h) = (c(hw) + m * P(w|h')) / (c(h) + m)``.

    ``h'`` is ``h`` without its oldest word, and unigrams use add-one smoothing. The prior mass
    ``m = strength * c(h) ** growth`` grows like the number of distinct words that follow a history.
    """

    strength: float = 6.0
    growth: float = 0.75

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight: the probability mass left to the next lower order."""
        prior_mass = self.strength * np.maximum(history_counts, 1) ** self.growth
        return prior_mass / (history_counts + prior_mass)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
) -> DataFrame:
    """Train a model on the documents where ``is_training`` is true, and score all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text has only the end token. Rows are not deduplicated by id: each input row is counted
    and produces one output row with ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens
    seen in training), the total ``train_tokens``, and the text's log10 probability under the
    add-one unigram model (``base_score``) and the full model (``score``). Both scores are 0 if
    there are no training texts.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    trained_on = F.coalesce(is_training, F.lit(False)).alias("trained_on")
    input_df = docs.select(
        F.col("doc_id").cast("long"), trained_on, text_bytes().alias("text")
    )
    count_specs = [
        CountSpec(partial(_count, n), 8 if n == 1 else 6) for n in range(1, order + 1)
    ]
    with working_tables(docs.sparkSession, "ngrams") as materializer:
        scores = map_with_counts(
            input_df,
            count_specs,
            partial(_score_block, smoothing),
            _SCORE_SCHEMA,
            materializer,
        )
        return materialize(scores, "text_scores")


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with arcs sorted by ``word * n_states + state`` and one failure arc per state.

    The root state is the empty history. Its failure arc consumes an out-of-vocabulary word.
    """

    order: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(
        self, word_ids: np.ndarray, start_word_id: int, start_state: int
    ) -> np.ndarray:
        """Return the log10 probability of each word. ``start_word_id`` starts a new text and scores 0.

        To vectorize the traversal, the words are split into lanes that advance in lockstep. A state
        depends only on the last ``order - 1`` words, so a lane that warms up on that many preceding
        words reaches the state in which the previous lane ends.
        """
        n_warmup = self.order - 1
        n_lanes = -(-len(word_ids) // _LANE_TOKENS)
        padded = np.full(n_warmup + n_lanes * _LANE_TOKENS, start_word_id, np.int64)
        padded[n_warmup : n_warmup + len(word_ids)] = word_ids
        weights = np.empty((n_warmup + _LANE_TOKENS, n_lanes))
        states = np.full(n_lanes, _ROOT_STATE)
        for position in range(len(weights)):
            current_words = padded[position::_LANE_TOKENS][:n_lanes]
            states, weights[position] = self.step(states, current_words)
            is_start = current_words == start_word_id
            states[is_start], weights[position, is_start] = start_state, 0
        return weights[n_warmup:].T.ravel()[: len(word_ids)]

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs until an arc matches."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.argsort(word_ids)
        while len(pending):
            sources = states[pending]
            keys = word_ids[pending] * len(self.failure_targets) + sources
            arcs = np.searchsorted(self.arc_keys, keys)
            found = self.arc_keys[arcs] == keys
            weights[pending] += np.where(
                found, self.arc_weights[arcs], self.failure_weights[sources]
            )
            states[pending] = np.where(
                found, self.arc_targets[arcs], self.failure_targets[sources]
            )
            pending = pending[~found & (sources != _ROOT_STATE)]
        return states, weights


def _tokenize(block: pa.RecordBatch) -> Ragged:
    """Return the word hashes of each text, wrapped in start and end tokens."""
    words = Texts.of(block["text"]).lower().hashed()
    tokens = Ragged.of_sizes(
        np.full(len(words.values) + 2 * len(words), _END), words.sizes + 2
    )
    tokens.values[tokens.bounds[:-1]] = _START
    tokens.values[ranges(tokens.bounds[:-1] + 1, words.sizes)] = words.values
    return tokens


def _lag_tokens(values: np.ndarray, tokens: Ragged) -> np.ndarray:
    """Lag per-token values by one, treating each text as left-padded with start tokens."""
    lagged = np.roll(values, 1)
    lagged[tokens.bounds[:-1]] = values[tokens.bounds[:-1]]
    return lagged


def _iter_ngram_hashes(tokens: Ragged) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2, and so on."""
    hashes = tokens.values
    while True:
        yield hashes
        hashes = combine_hashes(_lag_tokens(hashes, tokens), tokens.values)


def _count(n: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = _tokenize(block)
    hashes = next(islice(_iter_ngram_hashes(tokens), n - 1, None))
    positions, ngram_ids = factorize_keys(hashes)
    is_training = np.repeat(
        block["trained_on"].to_numpy(zero_copy_only=False), tokens.sizes
    )
    return hashes[positions], np.bincount(
        ngram_ids[is_training], minlength=len(positions)
    )


def _score_block(
    smoothing: DirichletSmoothing, block: pa.RecordBatch, totals: list[CorpusCounts]
) -> pa.RecordBatch:
    tokens, unigrams = _tokenize(block), totals[0]
    _, word_ids = factorize_keys(tokens.values)
    # The start token is counted once per training text, but only as a history. It is never predicted.
    n_texts = unigrams.counts[word_ids[0]]
    train_tokens = unigrams.n_occurrences - n_texts
    oov_prob = 1 / (train_tokens + unigrams.n_distinct - (n_texts > 0) + 1)

    automaton, start_state = _build_automaton(
        tokens, word_ids, totals, oov_prob, smoothing
    )
    counts = unigrams.counts[word_ids]
    is_predicted = word_ids != word_ids[0]
    scores = {
        "doc_id": block["doc_id"],
        "trained_on": block["trained_on"],
        "n_tokens": tokens.sizes - 1,
        "n_known": tokens.sums(is_predicted & (counts > 0)),
        "train_tokens": np.full(len(tokens), train_tokens),
        "base_score": tokens.sums(is_predicted * np.log10((counts + 1) * oov_prob)),
        "score": tokens.sums(automaton.traverse(word_ids, word_ids[0], start_state)),
    }
    return pa.record_batch(scores)


def _build_automaton(
    tokens: Ragged,
    word_ids: np.ndarray,
    totals: list[CorpusCounts],
    oov_prob: float,
    smoothing: DirichletSmoothing,
) -> tuple[BackoffAutomaton, int]:
    """Build the part of the automaton that these tokens can reach, and return it with its start state."""
    n_states = 1 + sum(len(level.counts) for level in totals[:-1])
    failure_weights = [np.log10([oov_prob])]
    failure_targets = [[_ROOT_STATE]]
    # A sentinel arc that sorts last and matches no word keeps every binary search in bounds.
    keys = [[np.iinfo(np.int64).max]]
    weights = [[0.0]]
    targets = [np.zeros(1, np.int32)]

    # These describe the order below the one being built. Order 0 contains only the empty history.
    lower_ids = np.zeros(len(word_ids), np.int32)
    state_offset = _ROOT_STATE
    backoff = None
    prob_per_count = None
    for n, (level, hashes) in enumerate(zip(totals, _iter_ngram_hashes(tokens)), 1):
        positions, ngram_ids = factorize_keys(hashes)
        history_ids = _lag_tokens(lower_ids, tokens)[positions]
        suffix_ids = lower_ids[positions]
        if n == 1:
            probs = (level.counts + 1) * oov_prob
        else:
            probs = (
                level.counts * prob_per_count[history_ids]
                + backoff[history_ids] * probs[suffix_ids]
            )
        source_states = state_offset + history_ids
        target_states = state_offset + suffix_ids
        if n < len(totals):
            backoff = smoothing.backoff(level.counts)
            prob_per_count = (1 - backoff) / np.maximum(level.counts, 1)
            lower_ids = ngram_ids
            state_offset = sum(map(len, failure_targets))
            failure_weights.append(np.log10(backoff))
            failure_targets.append(target_states)
            target_states = state_offset + np.arange(len(positions), dtype=np.int32)
        seen = level.counts > 0
        keys.append(
            word_ids[positions[seen]].astype(np.int64) * n_states + source_states[seen]
        )
        weights.append(np.log10(probs[seen]))
        targets.append(target_states[seen])

    sort_order, arc_keys = sort_keys(np.concatenate(keys))
    arcs = (
        arc_keys,
        *(np.concatenate(column)[sort_order] for column in (weights, targets)),
    )
    failure_arcs = map(np.concatenate, (failure_weights, failure_targets))
    return (
        BackoffAutomaton(len(totals), *arcs, *failure_arcs),
        state_offset + lower_ids[0],
    )
