"""Tests for the backoff automaton against a direct implementation of the smoothing formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm.language_model import DirichletSmoothing, score_texts
from blotter.llm.plans import language_model_scores
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[n:] for n in range(order))
                self.histories.update(ngram[n:-1] for n in range(order))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [" start"] * (self.order - 1) + split_words(text, lower=True) + [" end"]
        )
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.vocabulary) + 1)
        prior_mass = (
            DirichletSmoothing.strength
            * max(history_count, 1) ** DirichletSmoothing.growth
        )
        return (self.counts[ngram] + prior_mass * self.chance(ngram[1:])) / (
            history_count + prior_mass
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (sum(math.log10(self.chance(x[n:])) for x in ngrams) for n in (-1, 0))
        return len(ngrams), n_known, self.histories[()], *scores


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, small_blocks, order):
    rows = [
        (n, generate_text(n % 40, 20 + 7 * n)) for n in range(60)
    ] + make_edge_case_rows()
    model = ReferenceModel([text for n, text in rows if n is not None and n % 4], order)
    actual = score_texts(
        documents(spark, rows), F.col("doc_id") % 4 > 0, order
    ).collect()
    expected = [
        (n, n is not None and n % 4 > 0, *model.figures(text)) for n, text in rows
    ]
    actual, expected = (
        sorted((str(x[:5]), x[5:]) for x in results) for results in (actual, expected)
    )
    assert actual == [
        (counts, pytest.approx(scores, rel=1e-9)) for counts, scores in expected
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n, 200) for n in range(5)], 3)
    for history in [
        (" start", " start"),
        model.ngrams(generate_text(0, 200))[9][:2],
        ("new", "ka"),
    ]:
        probabilities = [
            model.chance((*history, word)) for word in [*model.vocabulary, " unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "a b")])
    assert score_texts(docs, F.lit(False), 2).collect() == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(docs.limit(0), F.lit(True), 2).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    rows = language_model_scores(spark, sample_data).collect()
    assert all(
        x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 7 == 2) for x in rows
    )
    beats_baseline = [x.score > x.base_score for x in rows if x.held_out]
    assert sum(beats_baseline) > 0.85 * len(beats_baseline)
