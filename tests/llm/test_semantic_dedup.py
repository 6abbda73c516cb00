"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np

from blotter.llm.plans import embedding_near_duplicates
from blotter.llm.semantic_dedup import IvfIndexParams, group_near_duplicates
from tests.llm.corpus import documents, min_id_per_component
from tests.support import to_multiset, read_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels == labels[:, None])
    component_ids = min_id_per_component(ids.tolist(), set(zip(*np.nonzero(adjacency))))
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids,
            ids == component_ids,
        )
    )


def test_tiling_a_skewed_cell_counts_each_link_once(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))[[*range(60)] * 4 + [0] * 160]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.25], (400, 1)
    )
    rows = [(n, vector.tolist(), n % 7 // 5) for n, vector in enumerate(vectors)]
    index_params = IvfIndexParams(block_rows=25)
    actual = group_near_duplicates(
        documents(spark, rows, EMBEDDING_SCHEMA), 0.93, index_params
    )
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows))


def test_recall_just_above_threshold_with_many_cells(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q.transpose(2, 0, 1)
    cosines = np.resize([0.9301, 0.9299], (2000, 1))
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    actual = group_near_duplicates(
        documents(spark, rows, EMBEDDING_SCHEMA), index=IvfIndexParams(cell_rows=40)
    )
    linked_ids = {row.vec_id for row in actual.where("n_links > 0").collect()}
    expected_ids = {
        vec_id for vec_id, n_links, *_ in brute_force_dedup(rows) if n_links
    }
    assert (
        linked_ids <= expected_ids
        and len(linked_ids) >= 0.95 * len(expected_ids) == 1900
    )


def test_finds_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + 0.14 * rng.normal(size=(10_000, 64))
    vectors = np.concatenate([cluster, rng.normal(size=(2000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.concatenate(
        [(x @ vectors.T >= 0.93).sum(1) - 1 for x in np.split(vectors, 12)]
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    actual = (
        group_near_duplicates(documents(spark, rows, EMBEDDING_SCHEMA))
        .orderBy("vec_id")
        .toPandas()
    )
    assert int(actual.n_links.sum()) == int(expected.sum())
    assert actual.n_links.tolist() == expected.tolist()
    assert actual.component_id.tolist() == [0] * 10_000 + [*range(10_000, 12_000)]


def test_finds_links_across_cell_boundaries_for_mixed_dimensions(spark):
    rng, rows, expected = np.random.default_rng(3), [], []
    for dim, n_rows in [(8, 1500), (3, 200), (10, 1000)]:
        vectors = rng.normal(size=(n_rows, dim))
        dim_rows = [
            (n, vector.tolist(), 0) for n, vector in enumerate(vectors, len(rows))
        ]
        rows, expected = rows + dim_rows, expected + brute_force_dedup(dim_rows)
    index_params = IvfIndexParams(cell_rows=20, block_rows=100)
    actual = group_near_duplicates(
        documents(spark, rows, EMBEDDING_SCHEMA), 0.93, index_params
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(23, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    linked = [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), *[(32, [1.0, 0.1], 1)] * 2]
    embeddings = documents(spark, singletons + linked, EMBEDDING_SCHEMA)
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in linked
    ]
    assert to_multiset(group_near_duplicates(embeddings)) == to_multiset(expected)
    assert group_near_duplicates(embeddings.limit(0)).collect() == []


def test_plan_matches_brute_force(spark, sample_data):
    rows = [tuple(row.values()) for row in read_rows(sample_data, "embeddings")]
    assert to_multiset(embedding_near_duplicates(spark, sample_data)) == to_multiset(
        brute_force_dedup(rows)
    )
