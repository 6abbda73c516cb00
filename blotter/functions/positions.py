"""Geospatial expressions on the ``latitude`` and ``longitude`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range and not the (0, 0) placeholder for 'unknown'."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def grid_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Return the ``cell_y`` and ``cell_x`` indexes of the coordinates on a square grid."""
    return (
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )
