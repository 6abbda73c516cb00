"""Tests for the shingle similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from blotter.llm import jaccard
from blotter.llm.plans import SHINGLE_GROUPS_SQL, shingle_groups
from tests.llm.corpus import (
    documents,
    min_id_per_component,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [
            rng.choice(["ka", f"new{rng.random()}"])
        ]
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple[int | None, str | None]]:
    """Return clusters and a chain of near-duplicates on both sides of the similarity thresholds."""
    rng = random.Random(9)
    texts = [
        apply_random_edits(generate_text(n % 3, 120), rng.randint(0, 5), rng)
        for n in range(240)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng.randint(1, 2), rng))
    texts += [" ".join(map(str, range(size))) for size in (12, 11, 10, 2, 2)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[n : n + width]) for n in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int
) -> set[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    sizes = [len(shingle_set) for shingle_set in sets]
    return {
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (sizes[a] + sizes[b] - n)
    }


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_groups_match_brute_force(spark, small_blocks, width, percent):
    ids, texts = zip(*make_near_duplicate_rows())
    sets = [shingles(text, width) for text in texts]
    expected = zip(
        ids,
        map(len, sets),
        min_id_per_component(ids, brute_force_similar_pairs(sets, percent)),
    )
    actual = jaccard.similarity_groups(
        documents(spark, make_near_duplicate_rows()), width, percent / 100
    )
    assert to_multiset(actual.drop("kept")) == to_multiset(list(expected))


def test_similar_pairs_of_representatives_match_brute_force(spark, small_blocks):
    rows = make_near_duplicate_rows()[:285]
    sets = [shingles(text, 3) for _, text in rows]
    pairs, members = jaccard.similar_pairs(documents(spark, rows), 3, 0.9)
    representatives = [sets.index(shingle_set) for shingle_set in sets]
    assert to_multiset(members) == to_multiset(list(enumerate(representatives)))
    expected = {
        (a, b)
        for a, b in brute_force_similar_pairs(sets, 90)
        if (representatives[a], representatives[b]) == (a, b)
    }
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in expected
    ]
    assert to_multiset(
        [(*sorted(pair[:2]), pair[2]) for pair in pairs.collect()]
    ) == to_multiset(similarities)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verify = jaccard._SetJoin.verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._SetJoin, "verify", verify_spy)
    rows = [
        (n, apply_random_edits(generate_text(7, 200), n % 3, rng)) for n in range(900)
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert sum(pair_counts) < 5 * len(rows)
    assert deduplicated.columns == docs.columns
    expected = [rows[0], *set(make_edge_case_rows()) - {(904, "one")}]
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input(spark):
    assert jaccard.similarity_groups(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        shingle_groups(spark, sample_data), sample_data, SHINGLE_GROUPS_SQL
    )
