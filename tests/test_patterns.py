"""Tests for connected components, hotspots and frequent label sets.

Components are compared with a reference graph search on topologies that break naive implementations.
"""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable

import pytest

from blotter.operators import components
from blotter.operators.components import (
    connected_components_by_key,
    connected_components,
)
from blotter.operators.patterns import (
    frequent_label_sets,
    find_hotspots,
    group_linked_incidents,
)
from blotter.plans.patterns import link_incidents_by_source
from tests.support import to_multiset, make_df, read_rows


def reference_connected_components(
    memberships: Iterable[tuple[int, Hashable]],
) -> set[frozenset[int]]:
    keys_by_node = defaultdict(set)
    nodes_by_key = defaultdict(set)
    for node, key in memberships:
        keys_by_node[node].add(key)
        nodes_by_key[key].add(node)
    nodes_by_key.pop(None, None)
    result = set()
    while keys_by_node:
        component = set()
        stack = [next(iter(keys_by_node))]
        while stack:
            component.add(node := stack.pop())
            for key in keys_by_node.pop(node, ()):
                stack += nodes_by_key.pop(key, ())
        result.add(frozenset(component))
    return result


def make_edge_case_graph() -> list[tuple[int, int | None]]:
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**12), 10**12), 1500)
    chain = [
        (node, n + offset) for n, node in enumerate(nodes[:500]) for offset in (0, 1)
    ]
    hot_key = [(node, -1) for node in nodes[500:1000]]
    hot_node = [(nodes[1000], 1000 + n) for n in range(500)]
    random_keys = [(node, rng.randrange(1400, 3000)) for node in nodes[1001:1450] * 2]
    null_keys = [(node, None) for node in nodes[1440:]]
    memberships = chain + hot_key + hot_node + random_keys + null_keys
    rng.shuffle(memberships)
    return memberships


@pytest.fixture
def small_chunks(monkeypatch, many_partitions):
    """Simulate a large dataset by limiting each task to a small fraction of the graph."""
    monkeypatch.setattr(components, "CHUNK_ROWS", 100)


def test_connected_components_match_reference(spark, small_chunks):
    memberships = make_edge_case_graph()
    df = make_df(spark, memberships, "node long, key long").repartition(7)
    nodes_by_label = defaultdict(list)
    for node, label in connected_components_by_key(df).collect():
        nodes_by_label[label].append(node)
    assert sum(map(len, nodes_by_label.values())) == 1500
    assert set(
        map(frozenset, nodes_by_label.values())
    ) == reference_connected_components(memberships)


def test_self_loops_and_duplicate_edges_are_ignored(spark):
    edges_df = make_df(
        spark, [(1, 2), (2, 1), (2, 3), (4, 4), (5, 6)], "a long, b long"
    )
    labels = dict(connected_components(edges_df).collect())
    assert labels.keys() == {1, 2, 3, 5, 6}
    assert labels[1] == labels[2] == labels[3] != labels[5] == labels[6]


def test_incidents_are_linked_transitively_and_by_hot_key(spark, small_chunks):
    chain = [(n, f"link-{n}||link-{n + 1}") for n in range(300)]
    hot_key = [(n, "front-page") for n in range(1000, 1200)]
    records_df = make_df(
        spark, chain + hot_key, "incident_id long, sources string"
    ).repartition(7)
    expected = [(n, 0, 300) for n, _ in chain] + [(n, 1000, 200) for n, _ in hot_key]
    assert to_multiset(group_linked_incidents(records_df)) == to_multiset(expected)


def test_hotspot_spans_long_cell_chain_with_skewed_cell(spark, small_chunks):
    chain = [(10.5, longitude + 0.5) for longitude in range(-150, 150)]
    coordinates = chain + [(10.5, 0.5)] * 150 + [(40.5, 0.5)]
    records_df = make_df(
        spark, coordinates, "latitude double, longitude double"
    ).repartition(7)
    hotspots_df = find_hotspots(records_df, 1, min_records=1).select(
        "area_x", "area_cells", "area_records"
    )
    assert to_multiset(hotspots_df) == to_multiset(
        [(-150, 300, 450)] * 300 + [(0, 1, 1)]
    )


@pytest.mark.parametrize("folder", ["sample_data", "odd_data"])
def test_linked_incidents_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    memberships = [
        (row["incident_id"], link.strip(" ") or None)
        for row in read_rows(data_dir, "incidents")
        if row["incident_id"] is not None
        for link in (row["sources"] or "").split("||")
    ]
    expected = [
        (x, min(group), len(group))
        for group in reference_connected_components(memberships)
        for x in group
    ]
    assert to_multiset(link_incidents_by_source(spark, data_dir)) == to_multiset(
        expected
    )


def test_hotspots_connect_diagonally_but_not_across_antimeridian(spark):
    coordinates = [(0.5, 0.5), (-0.5, 1.5), (0.5, 3.5), (9.5, 179.5), (9.5, -179.5)]
    hotspots_df = find_hotspots(
        make_df(spark, coordinates, "latitude double, longitude double"),
        1,
        min_records=1,
    )
    expected = [(0, -1, 1), (1, -1, 1), (3, 0, 3), (179, 9, 179), (-180, 9, -180)]
    assert to_multiset(hotspots_df.select("cell_x", "area_y", "area_x")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("others", "is_frequent"), [(693, True), (694, False)])
def test_min_support_threshold_is_inclusive(spark, others, is_frequent):
    rows = [("b||a",)] * 7 + [("c",)] * others + [(None,), ("|",)]
    actual_df = frequent_label_sets(
        make_df(spark, rows, "text string"), "text", one_in=100
    )
    borderline_sets = [("a", 7), ("b", 7), ("a||b", 7)] if is_frequent else []
    assert to_multiset(actual_df.select("labels", "count")) == to_multiset(
        [("c", others), *borderline_sets]
    )
