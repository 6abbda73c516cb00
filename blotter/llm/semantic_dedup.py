"""Near-duplicate detection for embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the unit sphere into cells. Each vector is assigned to its nearest
(*home*) cell and also probes every cell whose boundary is within half the match distance. If two
matching vectors lie on opposite sides of a boundary, at least one is that close to it, so no match
is missed. Large cells are split into blocks, and each block of home vectors is multiplied with
every block of the cell, one *tile* (pair of blocks) at a time. A tile returns a match count and a
component per vector rather than pairs, and identical vectors are deduplicated beforehand.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import Ragged
from blotter.operators.components import (
    local_connected_components,
    connected_components,
)
from blotter.storage.scratch import Materializer, materialize, working_tables

# Maximum number of similarities a task holds in memory while finding nearest centroids.
_MAX_DOT_PRODUCTS_PER_CHUNK = 1 << 21
# Margin added to cell boundaries to absorb floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IvfIndexParams:
    """Settings for partitioning vectors into cells.

    Every vector is indexed; sampling is only used to fit the centroids. These settings affect
    performance but never the result.

    Attributes:
        cell_rows: Target number of home vectors per cell for the largest label. The number of
            cells is capped at one per four sampled vectors.
        block_rows: Larger cells are split into blocks of about this many rows.
        sample_values: Size of the k-means training sample, in values (vectors times dimensions).
    """

    cell_rows: int = 500
    block_rows: int = 1000
    sample_values: int = 1 << 22
    iterations: int = 8


def group_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: IvfIndexParams = IvfIndexParams(),
) -> DataFrame:
    """Group vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    ``embeddings`` has a BIGINT ``vec_id``, an array ``embedding`` and a ``label``. Returns one row
    per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether that is its
    own ID). Similarity is computed in double precision, with no false positives or negatives. The
    cost is quadratic within a group of near-duplicates, and nearly so for a label without clusters.

    A row matches nothing if its ID or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never match. Duplicate
    rows match each other.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select("vec_id", "label", vector.alias("vector"))
    blocking_key = F.struct("label", F.size("vector").alias("width"))
    digest = F.array(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2)))
    rows = rows.withColumns(
        {"kind": blocking_key, "digest": F.when(_is_valid_embedding(), digest)}
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    with working_tables(embeddings.sparkSession, "cells") as materializer:
        by_vector = rows.filter("digest IS NOT NULL").groupBy(
            "kind", "digest", "vector"
        )
        points = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        points = materializer(
            points.withColumn("node", F.monotonically_increasing_id())
        )
        centroids = _deduplicate_centroids(_fit_centroids(points, index), threshold)
        cells = _cells_to_probe(centroids, threshold).alias("cells")
        assignments = materializer(
            points.select("node", "kind", "vector", "copies", cells)
        )
        tiles = _assign_tiles(assignments, index.block_rows, materializer).groupBy(
            "kind", "cell", "low", "high"
        )
        edges = materializer(tiles.applyInArrow(compare, "a long, b long, n long"))

        counts = edges.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
        nodes = points.join(counts, "node", "left").join(
            connected_components(edges), "node", "left"
        )
        node_exprs = ("copies - 1 + nvl(n, 0) AS n_links", "nvl(label, node) AS label")
        nodes = materializer(nodes.selectExpr("digest", "least_id", *node_exprs))
        min_ids = materializer(
            nodes.groupBy("label").agg(F.min("least_id").alias("first"))
        )
        components = nodes.join(min_ids, "label").drop("label")
        result = rows.join(components, "digest", "left").selectExpr(
            "vec_id", "nvl(n_links, 0) AS n_links", "nvl(first, vec_id) AS component_id"
        )
        result = result.withColumn("kept", F.expr("vec_id <=> component_id"))
        return materialize(result, "near_duplicates")


def spherical_kmeans(points: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Fit unit-length centroids by cosine similarity. ``points`` must be shuffled unit vectors."""
    centroids = points[:n_cells].copy()
    for _ in range(iterations):
        nearest = np.concatenate(
            [(x @ centroids.T).argmax(1) for x in _split_into_chunks(points, n_cells)]
        )
        sums = np.column_stack(
            [np.bincount(nearest, coordinates, n_cells) for coordinates in points.T]
        )
        is_used = sums.any(axis=1)
        centroids[is_used] = _l2_normalize(sums[is_used])
    return centroids


def _is_valid_embedding() -> Column:
    is_finite = F.forall("vector", lambda x: F.nvl(F.abs(x) < math.inf, F.lit(False)))
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_id_and_label & is_finite & F.exists("vector", lambda x: x != 0)


def _fit_centroids(points: DataFrame, index: IvfIndexParams) -> np.ndarray:
    group_counts = points.groupBy("kind").count()
    largest, total = group_counts.agg(
        F.max(F.struct("count", "kind.width")), F.sum("count")
    ).first()
    if not total:
        return np.ones((1, 1))
    n_rows = max(index.sample_values // largest.width, 1)
    sample_hash = F.col("digest")[0]
    sampled = points.filter(
        (F.col("kind.width") == largest.width) & (F.pmod(sample_hash, total) < n_rows)
    )
    vectors = (
        sampled.orderBy(sample_hash).limit(n_rows).select("vector").toArrow()["vector"]
    )
    if not len(vectors):
        return np.ones((1, largest.width))
    n_cells = math.ceil(min(largest["count"] / index.cell_rows, len(vectors) / 4))
    sample = _normalize_and_resize(vectors.combine_chunks(), largest.width).astype(
        np.float32
    )
    return _l2_normalize(
        spherical_kmeans(sample, n_cells, index.iterations).astype(np.float64)
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Keep the first of any near-duplicate centroids, as their vectors would all probe both cells."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _cells_to_probe(centroids: np.ndarray, threshold: float) -> Column:
    """Return an array column with each vector's home cell, followed by the other cells it probes."""
    probe_radius = math.sqrt(2 - 2 * threshold) / 2

    def find_cells(points: np.ndarray) -> pa.Array:
        cosines = points @ centroids.T
        home_cells = cosines.argmax(axis=1)
        # The distance to a boundary is the cosine gap divided by the distance between the centroids.
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        probe_mask = gaps <= probe_radius * centroid_distances + _ROUNDING_TOLERANCE
        probe_mask[np.arange(len(points)), home_cells] = False
        n_probes = probe_mask.sum(axis=1)
        cells = np.insert(
            np.nonzero(probe_mask)[1], np.cumsum(n_probes) - n_probes, home_cells
        )
        return Ragged.of_sizes(cells.astype(np.int32), n_probes + 1).to_lists()

    @F.arrow_udf("array<int>")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            points = _normalize_and_resize(vectors, centroids.shape[1])
            yield pa.concat_arrays(
                [
                    find_cells(chunk)
                    for chunk in _split_into_chunks(points, len(centroids))
                ]
            )

    return assign_cells("vector")


def _assign_tiles(
    assignments: DataFrame, block_rows: int, materializer: Materializer
) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its block.

    A cell's ``own`` blocks hold its home vectors and are numbered first. Its ``visiting`` blocks
    hold vectors probing from other cells and are never paired with each other.
    """
    members = assignments.selectExpr("*", "cells[0] AS home", "explode(cells) AS cell")
    block_counts = members.groupBy("kind", "cell").agg(
        F.ceil(F.expr("count_if(cell = home)") / block_rows).alias("own"),
        F.ceil(F.expr("count_if(cell != home)") / block_rows).alias("visiting"),
        F.count("*").alias("count"),
    )
    block_counts = materializer(
        block_counts.filter("own > 0 AND count > 1").drop("count")
    )
    members = members.join(block_counts, ["kind", "cell"]).selectExpr(
        *("kind", "cell", "node", "vector", "copies", "home"),
        "if(cell = home, cells, NULL) AS cells",
        "if(cell = home, pmod(xxhash64(node), own), own + pmod(xxhash64(node), visiting)) AS block",
        "explode(sequence(0, if(cell = home, own + visiting, own) - 1)) AS other",
    )
    return members.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector ``a``, its match count ``n`` and its tile-local component ``b``."""
    nodes, copies, blocks, home_cells = (
        tile[x].to_numpy() for x in ("node", "copies", "block", "home")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    flat_values = tile["vector"].combine_chunks().flatten().to_numpy()
    vectors = _l2_normalize(flat_values.astype(np.float64).reshape(len(tile), -1))
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_match = vectors[left] @ vectors[right].T >= threshold

    # If two vectors probe each other's home cell, count the pair only in the lower-numbered cell.
    cells = Ragged.of_lists(tile["cells"].combine_chunks()).take(left)
    probe_mask = np.zeros((len(left), cell + 1), bool)
    is_earlier = cells.values < cell
    probe_mask[cells.rows[is_earlier], cells.values[is_earlier]] = True
    is_match &= ~probe_mask[:, np.minimum(home_cells[right], cell)]

    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    left, right = left[rows], right[columns]
    src = np.append(left, right)
    dst = np.append(right, left)
    counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    components = nodes[local_connected_components(len(tile), left, right)]
    return pa.table({"a": nodes, "b": components, "n": counts}).filter(counts > 0)


def _split_into_chunks(points: np.ndarray, n_cells: int) -> list[np.ndarray]:
    chunk_size = max(_MAX_DOT_PRODUCTS_PER_CHUNK // n_cells, 1)
    return np.split(points, range(chunk_size, len(points), chunk_size))


def _normalize_and_resize(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or pad to ``width``, which never increases distances."""
    ragged = Ragged.of_lists(vectors)
    matrix = np.zeros((len(ragged), width))
    for size in np.unique(ragged.sizes):
        rows = np.flatnonzero(ragged.sizes == size)
        same_size_vectors = (
            ragged.take(rows).values.astype(np.float64).reshape(-1, size)
        )
        matrix[rows, :size] = _l2_normalize(same_size_vectors)[:, :width]
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, dividing by the largest absolute value first to avoid overflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
