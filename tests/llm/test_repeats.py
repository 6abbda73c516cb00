"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from blotter.llm import repeats
from blotter.llm.plans import repeated_passages
from blotter.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import to_multiset, executed_plans, read_rows


def reference_repeat_removal(rows: list[tuple], size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(text[n : n + size]) for n in range(len(text) - size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_hashes in hashes for window in doc_hashes)
    result = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes):
        removed_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_hashes) if counts[window] > 1
        ):
            removed_mask[start : start + size] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        retained_digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~removed_mask]
        ).hexdigest()
        result.append(
            (doc_id, len(text), int(removed_mask.sum()), n_spans, retained_digest)
        )
    return result


def reference_repeated_spans(
    rows: list[tuple], size: int
) -> list[list[tuple[int, int]]]:
    """Return each row's maximal word spans covered by repeated windows of ``size`` words."""
    texts = [split_words(text) for _, text in rows]
    hashes = [
        [hash(tuple(x[n : n + size])) for n in range(len(x) - size + 1)] for x in texts
    ]
    counts = Counter(window for doc_hashes in hashes for window in doc_hashes)
    result = []
    for words, doc_hashes in zip(texts, hashes):
        is_repeated = np.zeros(len(words), bool)
        for start in (
            start for start, window in enumerate(doc_hashes) if counts[window] > 1
        ):
            is_repeated[start : start + size] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        result.append(list(zip(boundaries[::2], boundaries[1::2])))
    return result


def run_repeat_removal(spark, rows: list[tuple], size: int) -> Counter:
    deduplicated = repeats.remove_duplicate_substrings(documents(spark, rows), size)
    return to_multiset(
        deduplicated.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"
        )
    )


def make_overlapping_texts(size: int) -> list[tuple]:
    """Return rows with periodic text and shared substrings just shorter or longer than ``size``."""
    rng = random.Random(size)
    source = generate_text(0, 4 * size)

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        length = rng.randint(size // 2, 2 * size)
        period = rng.choice(["a", "ab", "De ", generate_text(start, 8)])
        return rng.choice(
            [source[start:], generate_text(start, size), period * 2 * size]
        )[:length]

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]
    texts += ["q" * size, "r" * (size + 1), "s" * (size - 1), "s" * (size - 1)]
    return list(enumerate(texts))


@pytest.mark.parametrize("shallow_depth", [7, 49])
def test_sort_suffixes_returns_sorted_order_and_lcp_array(shallow_depth):
    rng = np.random.default_rng(shallow_depth)
    data = (
        rng.choice([97, 98, 0, 255], 600, p=[0.97, 0.01, 0.01, 0.01])
        .astype("u1")
        .tobytes()
    )
    starts = np.arange(601)
    for ends in (
        np.full(601, 600),
        np.minimum(starts + rng.integers(0, 120, 601), 600),
    ):
        order, lcp = sort_suffixes(data, starts, ends, shallow_depth)
        suffixes = [data[starts[n] : ends[n]] for n in order]
        assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
        assert list(lcp) == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
        ]


@pytest.mark.parametrize("size", [9, 400])
def test_removed_bytes_match_reference(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 20_000 // size)
    rows = make_overlapping_texts(size) + make_edge_case_rows()
    assert run_repeat_removal(spark, rows, size) == to_multiset(
        reference_repeat_removal(rows, size)
    )


def test_splitting_hot_keys_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CORE_SEGMENTS", 12)
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 30)
    passage = generate_text(5, 30)
    texts = [
        generate_text(n % 70, 6) + passage[: 45 + n % 2 * 60] + generate_text(n, 9)
        for n in range(100, 220)
    ]
    skewed_rows = list(enumerate(texts, 100))
    rows = (
        make_overlapping_texts(60)
        + skewed_rows
        + [(n, passage) for n in range(300, 450)]
    )
    assert run_repeat_removal(spark, rows, 60) == to_multiset(
        reference_repeat_removal(rows, 60)
    )


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = "0123456789" * 2
    rows = [
        (1, f"aä{shared}éb"),
        (2, f"cŤ{shared}èd"),
        (3, f" {shared}"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = repeats.drop_repeated_passages(docs, 20)
    assert deduplicated.columns == docs.columns
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    assert to_multiset(deduplicated.select("doc_id", "text", "kept")) == to_multiset(
        [(*x, "extra") for x in expected]
    )


def test_empty_input(spark):
    assert not run_repeat_removal(spark, [], 400)


def test_plan_matches_reference(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    n_words = [
        sum(end - start for start, end in spans)
        for spans in reference_repeated_spans(rows, 51)
    ]
    expected = [
        (*stats, n) for stats, n in zip(reference_repeat_removal(rows, 400), n_words)
    ]
    assert to_multiset(repeated_passages(spark, sample_data)) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows",
    [make_overlapping_texts(400) + make_edge_case_rows(), []],
    ids=["odd", "none"],
)
def test_plan_shuffles_full_texts_only_once(spark, monkeypatch, tmp_path, rows):
    monkeypatch.setattr(repeats, "CORE_SEGMENTS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents(session, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tables_before = session.catalog.listTables()
    with executed_plans(session) as plans:
        actual = to_multiset(repeated_passages(session, str(tmp_path)))
    n_words = [
        sum(end - start for start, end in spans)
        for spans in reference_repeated_spans(rows, 51)
    ]
    assert actual == to_multiset(
        [(*stats, n) for stats, n in zip(reference_repeat_removal(rows, 400), n_words)]
    )
    shuffle_pattern = r"Exchange\nInput .*\b(text|row)#.*\nArguments: hashpartitioning\(doc#\d+, \d+\)"
    assert sum(bool(re.search(shuffle_pattern, plan)) for plan in plans) == 1
    assert session.catalog.listTables() == tables_before


def test_plan_reports_repeats_over_50_words_below_removal_threshold(spark, tmp_path):
    short_passage = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    rows = [
        (1, f"one {short_passage} two"),
        (None, short_passage.replace(" ", "\n")),
        (3, None),
    ]
    rows += [
        (4, f"three {fifty_words} four"),
        (5, f"five {fifty_words} six"),
        *[(6, short_passage[::-1])] * 2,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = repeated_passages(spark, str(tmp_path))
    expected = [
        (1, 0, 51),
        (None, 0, 51),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
        (6, 0, 51),
        (6, 0, 51),
    ]
    assert to_multiset(
        actual.select("doc_id", "n_removed", "n_repeated_words")
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [3, 51])
def test_repeated_word_spans_match_reference(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "CORE_SEGMENTS", 100)
    skewed_rows = [
        (n, f"{generate_text(n, 5)} {generate_text(7, size)} {generate_text(n + 1, 5)}")
        for n in range(100, 400)
    ]
    rows = make_overlapping_texts(8 * size) + skewed_rows + make_edge_case_rows()
    actual = repeats.find_repeated_words(documents(spark, rows), size)
    spans_by_row = dict(zip(rows, reference_repeated_spans(rows, size)))
    expected = [
        (doc_id, *span) for (doc_id, _), spans in spans_by_row.items() for span in spans
    ]
    assert to_multiset(actual.select("doc.doc_id", "start", "end")) == to_multiset(
        expected
    )
