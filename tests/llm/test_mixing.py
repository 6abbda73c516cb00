"""Tests for raked sampling rates against targets and reference iterative proportional fitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm.mixing import Marginal, count_words, sample_mixture, infer_topic
from blotter.llm.plans import source_mix
from blotter.llm.stages import sample_to_target_mix
from blotter.storage.parquet import table_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset, make_df

CORPUS_SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"


def test_rates_match_reference_fit_and_sample_matches_target_shares(spark):
    rng, rows = random.Random(0), []
    for n in range(6000):
        source = rng.choice("aaabcd")
        lang = rng.choice(["en", "de", None] + ["en"] * 3 * (source == "a"))
        rows.append((n, source, lang, rng.choice("xyy"), rng.randint(1, 99)))
    shares = {"a": 2, "b": 1, "c": 1, "unheard of": 9}
    marginals = [
        Marginal("source", shares),
        Marginal("lang", exponent=0),
        Marginal("topic"),
    ]
    mixed = sample_mixture(
        documents(spark, rows, CORPUS_SCHEMA),
        marginals,
        F.col("tokens"),
        tolerance=1e-6,
    )
    mixed = mixed.toPandas().fillna({"lang": "none"})
    assert mixed[mixed.source == "d"].rate.max() == 0 and set(mixed.copies) == {0, 1}

    mixed = mixed[mixed.source != "d"]
    targets = {
        "source": mixed.source.map(shares) / 4,
        "lang": 1 / 3,
        "topic": mixed.groupby("topic").tokens.transform("sum") / mixed.tokens.sum(),
    }
    weights = mixed.tokens.astype(float)
    for column, target in [*targets.items()] * 50:
        weights *= target / weights.groupby(mixed[column]).transform("sum")
    rates = weights / mixed.tokens
    assert np.allclose(mixed.rate, rates / rates.max(), rtol=1e-4)
    sampled_tokens = (mixed.copies * mixed.tokens).groupby(mixed.source).sum()
    assert np.allclose(
        sampled_tokens / sampled_tokens.sum(), [0.5, 0.25, 0.25], atol=0.03
    )


def test_token_budget_upsamples_documents_and_handles_edge_cases(spark):
    rows = [(1, "a", None, None, 10)] * 2
    rows += [(None, None, None, None, 5), (2, "b", None, None, None)]
    docs = documents(spark, rows, CORPUS_SCHEMA)
    uniform_marginals = [Marginal("source", exponent=0)]
    mixed = sample_mixture(docs, uniform_marginals, F.col("tokens"), token_budget=80)
    expected = [(1, 2.0, 2), (1, 2.0, 2), (None, 8.0, 8), (2, 0.0, 0)]
    assert to_multiset(mixed.select("doc_id", "rate", "copies")) == to_multiset(
        expected
    )
    assert (
        sample_mixture(docs.limit(0), uniform_marginals, F.col("tokens")).collect()
        == []
    )


def test_last_marginal_takes_precedence_on_conflict(spark):
    docs = documents(
        spark, [(1, "a", "en", "x", 10), (2, "b", "de", "x", 10)], CORPUS_SCHEMA
    )
    marginals = [Marginal("source", exponent=0), Marginal("lang", {"en": 4, "de": 1})]
    rates = dict(
        sample_mixture(docs, marginals, F.col("tokens"))
        .select("doc_id", "rate")
        .collect()
    )
    assert rates == pytest.approx({1: 1, 2: 0.25})


def test_sample_size_is_robust_to_single_outlier(spark, large_sample_data):
    docs = spark.read.parquet(table_path(large_sample_data, "documents"))
    docs = docs.select("doc_id", "text", "lang", "source")
    # Synthetic document with a null source.
    outlier = make_df(spark, [(-1, generate_text(0, 100), "en", None)], docs.schema)
    baseline_ids, ids_with_outlier = (
        {
            n
            for (n,) in sample_to_target_mix(spark, df, large_sample_data)
            .select("doc_id")
            .collect()
        }
        for df in (docs, docs.union(outlier))
    )
    assert len(ids_with_outlier) == pytest.approx(len(baseline_ids), rel=0.01)
    assert -1 in ids_with_outlier and len(baseline_ids) > docs.count() / 2


def test_scarce_strata_are_fully_sampled_and_shortfall_is_filled_from_same_source(
    spark,
):
    docs = documents(
        spark, [(1, "a", "en", "x", 990), (2, "a", "de", "x", 10)], CORPUS_SCHEMA
    )
    marginals = [Marginal("lang", exponent=0), Marginal("source")]
    mixed = sample_mixture(docs, marginals, F.col("tokens"), scarce_share=0.0125)
    expected_tokens = (10 * 20 + 2.5 * 1980) / 12.5
    rates = dict(mixed.select("doc_id", "rate").collect())
    assert rates == pytest.approx({1: (expected_tokens - 10) / 990, 2: 1})


def test_word_count_and_topic_inference_handle_edge_cases(spark):
    rows = [*make_edge_case_rows(), (1, "see the license at https://example.org")]
    text_col = F.col("text")
    actual = documents(spark, rows).select(
        "doc_id", count_words(text_col), infer_topic(text_col)
    )
    expected = [
        (n, len(split_words(text)), "legal" if n == 1 else "general")
        for n, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_plan_applies_temperature_sampling_without_python_udfs(
    spark, sample_data, capsys
):
    mixed = source_mix(spark, sample_data)
    mixed.explain()
    assert "Python" not in capsys.readouterr().out
    totals = mixed.groupBy("source").agg(
        F.sum("n_tokens"), F.expr("sum(n_tokens * probability)")
    )
    _, available, expected = map(np.array, zip(*totals.collect()))
    assert np.allclose(
        expected / expected.sum(), available**0.5 / (available**0.5).sum()
    )
