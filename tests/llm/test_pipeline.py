"""End-to-end pipeline tests on sample documents with injected test cases and edge-case rows."""

import shutil

import pytest

import corpus_pipeline
from blotter.llm import stages
from blotter.schema import columns
from blotter.storage.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import read_rows, write_rows

SCHEMA = columns(
    doc_id="long", text="string", lang="string", source="string", n_chars="long"
)


def test_stages_handle_injected_cases_and_preserve_clean_document(spark, sample_data):
    sample = [tuple(row.values()) for row in read_rows(sample_data, "documents")]
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_data, "labels") if row["quality"]
    }
    words = " ".join(text for n, text, *_ in sample if n in high_quality_ids).split()[
        ::-7
    ]
    clean, duplicated, passage, left, right = (
        " ".join(words[n * 200 :][:200]) for n in range(5)
    )
    passage = " ".join(passage.split()[:51])
    injected = {
        5000: clean,
        5001: clean.upper().replace(" ", "!! "),
        5002: duplicated,
        5003: duplicated + " and",
        5004: f"{left} {passage}",
        5005: f"{passage} {right}",
    }
    extra_rows = [
        *injected.items(),
        *((n and n + 10_000, text) for n, text in make_edge_case_rows()),
    ]
    docs = documents(
        spark, sample + [(n, text, None, None, None) for n, text in extra_rows], SCHEMA
    )

    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, sample_data), name)
        outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert injected.keys() - outputs["quality_classifier"].keys() == {5001}
    assert injected.keys() - outputs["near_duplicates"].keys() == {5001, 5003}
    deduplicated = [outputs["repeated_passages"][n] for n in (5000, 5002, 5004, 5005)]
    assert [row.text.strip() for row in deduplicated] == [
        clean,
        duplicated,
        left,
        right,
    ]
    assert all(row.n_chars == len(row.text) for row in deduplicated)
    assert set() < outputs["source_mix"].keys() < outputs["repeated_passages"].keys()
    assert outputs["sentence_pieces"].keys() == outputs["source_mix"].keys()
    assert all(row.round_trip for row in outputs["sentence_pieces"].values())


def test_empty_input(spark, sample_data, tmp_path):
    write_rows(tmp_path / "documents.parquet", [], SCHEMA)
    shutil.copy(f"{sample_data}/labels.parquet", tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*SCHEMA.names, "token_ids", "n_tokens", "round_trip"]
    assert result.collect() == []


@pytest.mark.parametrize("own_limit", [None, "1000"])
def test_stages_set_arrow_batch_limit_unless_already_configured(
    spark, sample_data, own_limit
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_limit:
        session.conf.set(config_key, own_limit)
    stages.tokenize(session, documents(session, []), sample_data)
    assert session.conf.get(config_key) == (own_limit or str(stages.ARROW_BATCH_BYTES))
