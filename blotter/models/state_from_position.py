"""Predict the state from coordinates, using records that have both as training data.

The model is a grid pyramid, each level twice as coarse as the one below, that stores the most
frequent state in every cell. A position is assigned the state of the finest enclosing cell with
enough records, so resolution adapts to the data: fine in towns and along borders, coarse in sparse
areas. It assumes nothing about state shapes, and fitting and prediction use only aggregations and
joins.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.positions import grid_cell
from blotter.storage.scratch import materialize

# About 7 km per cell. A finer grid costs more without improving accuracy on held-out records.
CELLS_PER_DEGREE = 16

# Enough levels for the top cell to cover the globe, so that every position gets a prediction.
_TOP_LEVEL = (360 * CELLS_PER_DEGREE).bit_length()
_CELL_COLUMNS = ["cell_y", "cell_x"]
_PYRAMID_CELL_COLUMNS = ["level", "y", "x"]


@dataclass(frozen=True)
class StateMap:
    """The fitted grid pyramid: the most frequent ``state`` per ``level``, ``y`` and ``x``."""

    cells: DataFrame

    @classmethod
    def fit(cls, records: DataFrame, min_records: int = 2) -> "StateMap":
        """Fit on records with a state and a valid position.

        A cell needs ``min_records`` with the same state, so a single outlier cannot label it.
        """
        base_counts = records.groupBy(*grid_cell(CELLS_PER_DEGREE), "state").count()
        votes = (
            base_counts.select("state", "count", _explode_ancestor_cells())
            .groupBy(*_PYRAMID_CELL_COLUMNS, "state")
            .agg((-F.sum("count")).alias("minus_votes"))
        )
        top_state = F.min(F.struct("minus_votes", "state")).alias("won")
        top_states = votes.groupBy(*_PYRAMID_CELL_COLUMNS).agg(top_state)
        has_support = (-F.col("won.minus_votes") >= min_records) | (
            F.col("level") == _TOP_LEVEL
        )
        cells = top_states.filter(has_support).select(
            *_PYRAMID_CELL_COLUMNS, "won.state"
        )
        return cls(materialize(cells, "state_map"))

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_state`` to records with a valid position; null if the model is empty."""
        with_cells = records.select("*", *grid_cell(CELLS_PER_DEGREE))
        ancestors = (
            with_cells.select(*_CELL_COLUMNS)
            .distinct()
            .select(*_CELL_COLUMNS, _explode_ancestor_cells())
        )
        predictions = (
            ancestors.join(self.cells, _PYRAMID_CELL_COLUMNS)
            .groupBy(*_CELL_COLUMNS)
            .agg(F.min_by("state", "level").alias("predicted_state"))
        )
        return with_cells.join(
            materialize(predictions, "cell_states"), _CELL_COLUMNS, "left"
        ).drop(*_CELL_COLUMNS)


def _explode_ancestor_cells() -> Column:
    """Explode a base grid cell into one row per level, holding its enclosing cell at that level."""
    y = f"cell_y + {90 * CELLS_PER_DEGREE}"
    x = f"cell_x + {180 * CELLS_PER_DEGREE}"
    cells = [
        f"struct({level} AS level, shiftright({y}, {level}) AS y, shiftright({x}, {level}) AS x)"
        for level in range(_TOP_LEVEL + 1)
    ]
    return F.inline(F.array(*map(F.expr, cells)))
