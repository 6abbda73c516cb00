"""Quality filtering on document statistics: two fixed rules plus gradient-boosted trees.

The trees use monotone constraints, so more symbols, repetition or uppercase letters can never
raise a document's score, even with noisy labels. Scoring is a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_boosted_trees
from blotter.llm.corpus_counts import factorize_keys
from blotter.llm.texts import (
    TERM_MASK,
    WORD_MASK,
    Ragged,
    Texts,
    combine_hashes,
    map_text_column,
    ranges,
    windows,
    with_struct_fields,
)
from blotter.llm.training import SampleLimits, collect_labelled_sample

# Effect of each feature on the score: non-decreasing (1), non-increasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "n_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "marks_per_word": -1,
    "capital_share": -1,
    "digit_share": 0,
    "repeat_share": -1,
    "dup_line_share": -1,
    "words_per_line": 0,
}

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_PUNCTUATION_MASK = bytes(word and not term for word, term in zip(WORD_MASK, TERM_MASK))
_UPPERCASE_MASK = bytes(bytes([byte]).isupper() for byte in range(256))
_DIGIT_MASK = bytes(bytes([byte]).isdigit() for byte in range(256))
_WORD_CHAR_MASK = bytes(WORD_MASK[byte] and byte >> 6 != 2 for byte in range(256))
_REPORTED_STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds: the minimum word count and the maximum percentage of repeated words."""

    min_words: int = 50
    max_repeat_percent: int = 50


def train_rule_forest(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    boosting: BoostingParams = BoostingParams(),
    bound: SampleLimits = SampleLimits(),
) -> TreeEnsemble:
    """Fit the trees on a sample of labelled documents. With no labels, they accept everything."""

    def extract_features(texts: Texts) -> pa.Array:
        features = _build_feature_matrix(compute_text_stats(texts))
        return Ragged(
            features.ravel(), np.arange(len(texts) + 1) * len(MONOTONE_CONSTRAINTS)
        ).to_lists()

    feature_lists, targets = collect_labelled_sample(
        docs, labels, label, bound, extract_features, "array<double>"
    )
    features = feature_lists.flatten().to_numpy().reshape(-1, len(MONOTONE_CONSTRAINTS))
    return fit_boosted_trees(
        features, targets, np.array([*MONOTONE_CONSTRAINTS.values()]), boosting
    )


def judge_documents(
    docs: DataFrame, forest: TreeEnsemble, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Add full-text statistics, a quality score and a keep flag to every row.

    Words are split on ASCII whitespace. The added columns are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words in a repeated trigram), ``base_failed``,
    the model's ``score``, and ``kept`` (no base rule failed and the score is at least 0.5).

    Null text is treated as empty, so it fails the minimum word count.
    """

    def score_texts(texts: Texts) -> pa.Array:
        stats = compute_text_stats(texts)
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
        failed = (n_words < rules.min_words) | is_repetitive
        scores = forest.probabilities(_build_feature_matrix(stats))
        quality_columns = {
            "base_failed": failed,
            "kept": ~failed & (scores >= 0.5),
            "score": scores,
        }
        reported_stats = {name: stats[name] for name in _REPORTED_STATS}
        return pa.record_batch(reported_stats | quality_columns).to_struct_array()

    fields = [
        *(f"{name} long" for name in _REPORTED_STATS),
        "base_failed boolean",
        "kept boolean",
    ]
    return with_struct_fields(
        docs, map_text_column(score_texts, ", ".join([*fields, "score double"]))
    )


def compute_text_stats(texts: Texts) -> dict[str, np.ndarray]:
    """Return word, character and line counts for each text."""
    words = texts.hashed()
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.array([len(text_lines) for text_lines in lines])
    return {
        "n_words": words.sizes,
        "word_chars": texts.count(_WORD_CHAR_MASK),
        "n_symbols": texts.count(_SYMBOL_MASK),
        "n_marks": texts.count(_PUNCTUATION_MASK),
        "n_capitals": texts.count(_UPPERCASE_MASK),
        "n_digits": texts.count(_DIGIT_MASK),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.array([len(set(text_lines)) for text_lines in lines]),
        "n_repeat_words": _count_repeat_words(words),
    }


def _count_repeat_words(words: Ragged, ngram_size: int = 3) -> np.ndarray:
    ngrams = windows(words, ngram_size)
    _, ngram_ids = factorize_keys(
        combine_hashes(ngrams.values, ngrams.rows.view(np.uint64))
    )
    repeat_starts = ranges(words.bounds[:-1], ngrams.sizes)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        is_repeated[repeat_starts + offset] = True
    return words.sums(is_repeated)


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    n_words, n_chars, n_lines = (
        np.maximum(stats[x], 1) for x in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "n_words": stats["n_words"],
        "word_length": stats["word_chars"] / n_words,
        "symbols_per_word": stats["n_symbols"] / n_words,
        "marks_per_word": stats["n_marks"] / n_words,
        "capital_share": stats["n_capitals"] / n_chars,
        "digit_share": stats["n_digits"] / n_chars,
        "repeat_share": stats["n_repeat_words"] / n_words,
        "dup_line_share": stats["n_dup_lines"] / n_lines,
        "words_per_line": stats["n_words"] / n_lines,
    }
    return np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])
