"""Pattern mining: incidents linked by source, geographic hotspots and frequent label sets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.packed import labels, extract_links
from blotter.functions.positions import grid_cell, has_valid_coordinates
from blotter.operators.components import connected_components_by_key
from blotter.operators.joins import join_group_summary
from blotter.storage.scratch import materialize


def group_linked_incidents(records: DataFrame) -> DataFrame:
    """Group incidents by shared source links, giving each its group's minimum ID and size."""
    incident_links = records.filter("incident_id IS NOT NULL").select(
        F.col("incident_id").alias("node"),
        F.explode_outer(extract_links(F.col("sources"))).alias("key"),
    )
    incidents = connected_components_by_key(incident_links)
    groups = incidents.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_group_summary(incidents, groups, ["label"]).select(
        F.col("node").alias("incident_id"), "group_id", "group_size"
    )


def find_hotspots(
    records: DataFrame, cells_per_degree: int, min_records: int
) -> DataFrame:
    """Return each dense grid cell with the contiguous area of dense cells it belongs to.

    An area is identified by its smallest cell in (y, x) order. Two cells are adjacent if and only
    if they share a corner, so using corners as the connecting keys avoids a neighbour lookup.
    """
    by_cell = records.filter(has_valid_coordinates()).groupBy(
        *grid_cell(cells_per_degree)
    )
    dense_cells = by_cell.agg(F.count("*").alias("records")).filter(
        F.col("records") >= min_records
    )
    cells = materialize(
        dense_cells.withColumn("node", _encode_corner(0, 0)), "dense_cells"
    )
    corners = F.array(*(_encode_corner(dy, dx) for dy in (0, 1) for dx in (0, 1)))
    components = connected_components_by_key(
        cells.select("node", F.explode(corners).alias("key"))
    )
    labelled_cells = cells.join(components, "node")
    areas = labelled_cells.groupBy("label").agg(
        F.min("cell_y").alias("area_y"),
        F.min_by("cell_x", "node").alias("area_x"),
        F.count("*").alias("area_cells"),
        F.sum("records").alias("area_records"),
    )
    return join_group_summary(labelled_cells, areas, ["label"]).drop("label", "node")


def frequent_label_sets(records: DataFrame, field: str, one_in: int) -> DataFrame:
    """Find all label sets with a support of at least ``1 / one_in`` among labelled records."""
    baskets = records.select(labels(F.col(field)).alias("items")).filter(
        F.size("items") > 0
    )
    baskets = materialize(baskets, "baskets")
    total = baskets.count()
    # FP-growth converts the support back into a count. Subtracting 0.5 prevents floating-point
    # error from raising that count by one.
    min_count = -(-total // one_in)
    min_support = (min_count - 0.5) / total if total else 1.0
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=parallelism)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items"), "||").alias("labels"),
        F.size("items").alias("size"),
        F.col("freq").alias("count"),
        (F.col("freq") / total).alias("share"),
    )


def _encode_corner(dy: int, dx: int) -> Column:
    """Encode a cell corner as a single integer that sorts in (y, x) order."""
    return (F.col("cell_y").cast("long") + dy) * 2**32 + F.col("cell_x") + dx
