"""Tests for encoding (against SentencePiece and brute force) and round-trip decoding."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from blotter.llm import pieces
from blotter.llm.pieces import Encoder, Vocabulary, decode_texts, encode_texts
from blotter.llm.plans import sentence_pieces
from blotter.llm.stages import TOKENIZER_MODEL_FILE
from blotter.llm.texts import Texts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df, read_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder with the tokenizer models")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(Texts.of(pa.array(texts))).to_lists().to_pylist()


def test_plan_matches_sentencepiece(spark, sample_data, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    ids_by_doc = {
        x["doc_id"]: reference.encode(x["text"])
        for x in read_rows(sample_data, "documents")
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert to_multiset(sentence_pieces(spark, sample_data)) == to_multiset(expected)


def test_encoder_matches_sentencepiece_on_random_texts(model_path, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 1000)
    encoder = Encoder(Vocabulary.load(model_path))
    rng = random.Random(0)
    fragments = [
        *encoder.vocabulary.ids,
        *[" ", "\n", "\t", "😀", "<s>", "\0", "-", "e"] * 2000,
    ]
    reference = SentencePieceProcessor(model_file=model_path)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        assert encoded(encoder, texts) == reference.encode(texts)


def test_encoder_matches_sentencepiece_with_cache_hits_and_misses(model_path):
    encoder = Encoder(Vocabulary.load(model_path))
    reference = SentencePieceProcessor(model_file=model_path)
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    for texts in ([first], [first], [""], [second, "", first], [f"{second} {first}"]):
        assert encoded(encoder, texts) == reference.encode(texts)


def test_unigram_encoder_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    tokens = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    }
    scores = {token: -5 * rng.random() for token in sorted(tokens)}
    vocab_entries = {
        token: (256 + n, score) for n, (token, score) in enumerate(scores.items())
    }

    def list_segmentations(text: str) -> list[list[str]]:
        prefixes = [token for token in scores if text.startswith(token)]
        return [
            [x, *rest] for x in prefixes for rest in list_segmentations(text[len(x) :])
        ] or [[]]

    texts = ["".join(rng.choices("ab", k=11)) for _ in range(50)]
    encoder = Encoder(Vocabulary(vocab_entries, range(256), leading_space=False))
    for text, ids in zip(texts, encoded(encoder, texts)):
        segmentation = [list(scores)[token_id - 256] for token_id in ids]
        best_score = max(
            sum(map(scores.get, candidate)) for candidate in list_segmentations(text)
        )
        assert "".join(segmentation) == text and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score)
    assert encoded(encoder, ["é"]) == [[0xC3, 0xA9]]


def test_edge_case_texts_round_trip(spark, model_path):
    vocabulary = Vocabulary.load(model_path)
    docs = documents(spark, make_edge_case_rows())
    decoded = decode_texts(encode_texts(docs, vocabulary).drop("text"), vocabulary)
    expected = [(doc_id, text or "", True) for doc_id, text in make_edge_case_rows()]
    assert to_multiset(decoded.select("doc_id", "text", "round_trip")) == to_multiset(
        expected
    )
    assert encode_texts(docs.limit(0), vocabulary).collect() == []
    assert encode_texts(docs.filter("doc_id = 900"), vocabulary).first().token_ids == []


def test_decode_handles_null_control_and_invalid_token_ids(spark, model_path):
    rows = [(None,), ([1, None, -5, 10**6, 2],), ([3 + 0xFF],)]
    df = make_df(spark, rows, "token_ids array<int>")
    decoded = decode_texts(df, Vocabulary.load(model_path))
    assert [row.text for row in decoded.collect()] == ["", "", "�"]
