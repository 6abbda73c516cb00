"""Connected components of a graph of any diameter.

Uses randomized contraction until no edges remain (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each iteration removes a constant fraction of the nodes, so
the number of iterations is logarithmic even for one long chain.

Before every shuffle, each task computes the components of its local rows. A key or node then has
one row per input chunk, even if it appeared in a third of all rows, and no pairs are generated
within a key. Every iteration is materialized to shared storage to truncate lineage and tolerate
executor loss.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.schema import columns
from blotter.storage.parquet import create_empty_df
from blotter.storage.scratch import Materializer, materialize, working_tables

# Maximum number of rows a task processes at a time, which bounds its memory usage.
CHUNK_ROWS = 1_000_000


def connected_components_by_key(memberships: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    ``memberships`` has a BIGINT ``node`` and a string or integer ``key``. Nodes that share a key
    are connected; null keys create no connections.
    """
    with working_tables(memberships.sparkSession, "contraction") as checkpoint:
        local_labels = checkpoint(_label_chunks(memberships, seed=-1))
        min_label = F.min("label").over(Window.partitionBy("node", "key"))
        merged_labels = _contract_graph(
            local_labels.select(F.col("label").alias("a"), min_label.alias("b")),
            checkpoint,
        )
        nodes = (
            local_labels.dropna(subset="node")
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        return materialize(
            _relabel_nodes(nodes, "label", merged_labels).select("node", "label"),
            "labels",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an edge list with BIGINT endpoints ``a`` and ``b``.

    Each label is a node of its component. Nodes with no edge to another node are omitted.
    """
    with working_tables(edges.sparkSession, "contraction") as checkpoint:
        return materialize(
            _contract_graph(edges, checkpoint).select("node", "label"), "labels"
        )


def local_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node ``0..size-1``, computed in memory."""
    parents = np.arange(size)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def _contract_graph(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    label_mappings = []
    while not (edges := checkpoint(_canonicalize_edges(edges))).isEmpty():
        label_mappings.append(
            checkpoint(_label_by_random_neighbour(edges, seed=len(label_mappings)))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
    labels = create_empty_df(edges.sparkSession, columns(node="long", label="long"))
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    return labels


def _label_by_random_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of minimum random priority reachable within any chunk."""
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key")
    )
    candidates = _label_chunks(endpoints, seed).dropna(subset="node")
    return candidates.groupBy("node").agg(
        F.min_by("label", _random_priority("label", seed)).alias("label")
    )


def _label_chunks(memberships: DataFrame, seed: int) -> DataFrame:
    """Per chunk, emit a row for each node and key, labelled with its minimum-priority reachable node."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while buffer.num_rows >= CHUNK_ROWS:
                yield from _label_chunk(buffer.slice(0, CHUNK_ROWS))
                buffer = buffer.slice(CHUNK_ROWS)
        if buffer:
            yield from _label_chunk(buffer)

    key_type = memberships.schema["key"].dataType
    schema = StructType().add("node", "long").add("key", key_type).add("label", "long")
    prioritized = memberships.select(
        "node", "key", _random_priority("node", seed).alias("lot")
    )
    return prioritized.mapInArrow(label_partition, schema)


def _label_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
    chunk = chunk.sort_by("lot")
    nodes, keys = (
        chunk[name].combine_chunks().dictionary_encode() for name in ("node", "key")
    )
    n_nodes = len(nodes.dictionary)
    n_keys = len(keys.dictionary)
    key_indices = keys.indices.fill_null(-1).to_numpy()
    src, dst = (
        x[key_indices >= 0] for x in (nodes.indices.to_numpy(), n_nodes + key_indices)
    )
    labels = nodes.dictionary.take(
        local_connected_components(n_nodes + n_keys, src, dst)
    )
    null_keys = pa.nulls(n_nodes, keys.dictionary.type)
    null_nodes = pa.nulls(n_keys, pa.int64())
    yield pa.record_batch(
        {"node": nodes.dictionary, "key": null_keys, "label": labels[:n_nodes]}
    )
    yield pa.record_batch(
        {"node": null_nodes, "key": keys.dictionary, "label": labels[n_nodes:]}
    )


def _random_priority(node: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged.

    ``labels`` has one row per node, so adaptive query execution can split a skewed partition.
    """
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("renamed"))
    joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()
