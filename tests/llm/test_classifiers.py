"""Tests for the three classifiers: held-out accuracy, edge cases and model-specific behavior."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import plans
from blotter.llm.boosted_trees import fit_boosted_trees
from blotter.llm.quality_classifier import score_quality, train_quality_model
from blotter.llm.quality_rules import judge_documents, train_rule_forest
from blotter.llm.texts import Texts
from blotter.llm.toxicity import (
    FactorizationMachineParams,
    fit_factorization_machine,
    score_toxicity,
    extract_term_features,
    train_toxicity_model,
)
from blotter.llm.training import SampleLimits, collect_labelled_sample
from blotter.schema import columns
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, make_df, read_rows, write_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
FILTERS = {
    "quality": (train_quality_model, score_quality),
    "toxicity": (train_toxicity_model, score_toxicity),
    "rules": (train_rule_forest, judge_documents),
}


# Toxicity recall is lower: about 5% of the sample's toxic documents are junk with no toxic words.
@pytest.mark.parametrize(
    ("plan", "label", "recall"),
    [(plans.quality_scores, "quality", 0.98), (plans.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, large_sample_data, plan, label, recall
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_rows(large_sample_data, "labels")
    }
    rows = plan(spark, large_sample_data).collect()
    assert all(
        x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 5 == 0) for x in rows
    )
    for cls in (0, 1):
        is_correct = [
            x.predicted == cls
            for x in rows
            if x.held_out and true_labels.get(x.doc_id) == cls
        ]
        assert np.mean(is_correct) > recall


def test_rules_keep_good_documents_and_drop_bad_ones(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_data, "labels")
    }
    verdicts = plans.quality_rule_verdicts(spark, sample_data)
    assert_matches_sql(
        verdicts.drop("kept", "score"), sample_data, plans.DOCUMENT_STATISTICS_SQL
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()
    held_out = verdicts.filter(
        "NOT base_failed AND crc32(string(doc_id)) % 5 = 0"
    ).collect()
    assert (
        np.mean(
            [
                x.kept == true_labels[x.doc_id]
                for x in held_out
                if x.doc_id in true_labels
            ]
        )
        > 0.95
    )


def test_edge_case_statistics_match_reference_sql(spark, tmp_path):
    texts = [text for _, text in make_edge_case_rows()] + [
        "a a a a",
        "x\n \nx\n \nx\r\n#|<",
        "a b c\na b c d",
    ]
    schema = columns(doc_id="long", text="string")
    write_rows(tmp_path / "documents.parquet", list(enumerate(texts)), schema)
    write_rows(tmp_path / "labels.parquet", [], columns(doc_id="long", quality="long"))
    verdicts = plans.quality_rule_verdicts(spark, str(tmp_path)).drop("kept", "score")
    assert_matches_sql(verdicts, str(tmp_path), plans.DOCUMENT_STATISTICS_SQL)


@pytest.mark.parametrize("name", FILTERS)
def test_scores_every_edge_case_row(spark, name):
    train, score = FILTERS[name]
    docs = documents(spark, make_edge_case_rows())
    label_rows = [(n, n % 2, n % 2) for n in range(900, 910)] + [
        (None, 1, 1),
        (908, None, 7),
    ] * 2
    scored = score(
        docs, train(docs, make_df(spark, label_rows, LABEL_SCHEMA))
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= x.score <= 1 for x in scored
    )
    assert len({x.score for x in scored if not x.text}) == 1
    assert {x.node for x in scored} == {"extra"}

    untrained_model = train(docs.limit(0), make_df(spark, [], LABEL_SCHEMA))
    assert {x.score for x in score(docs, untrained_model).collect()} == {0.5}
    assert score(docs.limit(0), untrained_model).collect() == []


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(200)])
    labels = make_df(spark, [(n, n % 2, 0) for n in range(400)], LABEL_SCHEMA)

    def get_byte_lengths(texts: Texts) -> pa.Array:
        return pa.array(np.diff(texts.bounds))

    for limits, n_rows in [
        (SampleLimits(30, 10**6), 30),
        (SampleLimits(999, 1250), 12),
    ]:
        lengths, _ = collect_labelled_sample(
            docs, labels, "quality", limits, get_byte_lengths, "long"
        )
        assert lengths.to_pylist() == [100] * n_rows


def test_factorization_machine_learns_interactions_that_linear_model_cannot():
    # Synthetic data: each placeholder slur is toxic only when paired with its target group.
    rng = random.Random(3)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(800)]
    texts = [
        f"{generate_text(n, 12)} {'gz'[a]}lorp {'pv'[b]}ixies"
        for n, (a, b) in enumerate(pairs)
    ]
    labels = np.array([float(a == b) for a, b in pairs])
    train_texts, test_texts = (
        Texts.of(pa.array(split)) for split in (texts[:600], texts[600:])
    )

    def compute_accuracy(params: FactorizationMachineParams) -> float:
        model = fit_factorization_machine(
            extract_term_features(train_texts), labels[:600], params
        )
        return np.mean((model.probabilities(test_texts) >= 0.5) == labels[600:])

    assert compute_accuracy(FactorizationMachineParams()) > 0.97
    assert compute_accuracy(FactorizationMachineParams(n_factors=0)) < 0.65


def test_boosted_trees_enforce_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    oscillation = 0.3 * np.sin(12 * features).sum(axis=1)
    labels = (features[:, 0] - features[:, 1] + oscillation > 0).astype(float)
    forest = fit_boosted_trees(features, labels, np.array([1, -1, 0]))
    baseline = forest.probabilities(features)
    increasing, decreasing, unconstrained = (
        forest.probabilities(features + x) - baseline for x in np.eye(3) / 10
    )
    assert (
        increasing.min() >= 0
        and decreasing.max() <= 0
        and unconstrained.min() < 0 < unconstrained.max()
    )
    assert np.mean((baseline > 0.5) == labels) > 0.8
