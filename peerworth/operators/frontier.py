"""Two-dimensional Pareto layers (non-dominated sorting) for groups of any size and any number of layers.

A point's layer depends on every point that dominates it, so the work cannot be split into independent
partitions. Instead the plane is divided into a grid with equally many points in each column and each row.
A cell needs only two short frontiers of points, from its lower-cost and higher-gain neighbours, so all
the cells of one diagonal run in parallel. The grid is refined until no cell exceeds the per-task row
limit. The number of passes does not depend on the number of layers: it grows with the square root of the
number of points when they are scattered, and linearly when they lie along one line.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from peerworth.operators.frames import union_all
from peerworth.operators.group_size import get_largest_group_size, get_max_group_rows
from peerworth.operators.ordered import with_row_number
from peerworth.scratch import materialize

# Pickle by value so that executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNKNOWN_LAYER = 0
_FINISHED = -1


def assign_pareto_layers(
    points: DataFrame, group_cols: Sequence[str], cost_col: str, gain_col: str
) -> DataFrame:
    """Add ``layer``: 1 for a group's non-dominated points, otherwise 1 plus the highest layer of any dominating point.

    A point dominates another if its cost is no higher, its gain is no lower and the two are not equal.
    """
    point_key = [*group_cols, "_cost", "_loss"]
    points = materialize(
        points.withColumns({"_cost": col(cost_col), "_loss": -col(gain_col)})
    )
    cells, num_bins = _assign_grid_cells(
        points.select(*point_key).distinct(),
        group_cols,
        get_largest_group_size(points, group_cols),
    )

    layer_dfs = []
    frontiers = cells.limit(0).drop("_diagonal")
    for diagonal in range(2 * num_bins - 1):
        batch = (
            cells.where(col("_diagonal") == diagonal)
            .drop("_diagonal")
            .unionByName(frontiers)
        )
        result = materialize(
            batch.groupBy(*group_cols, "_to_column", "_to_row").applyInPandas(
                _assign_cell_layers, batch.schema
            )
        )
        layer_dfs.append(
            result.where(col("_to_row") == _FINISHED).select(*point_key, "layer")
        )
        frontiers = result.where(
            greatest("_to_column", "_to_row").between(0, num_bins - 1)
        )
    return points.join(union_all(layer_dfs), point_key).select(
        *points.columns[:-2], "layer"
    )


def _assign_grid_cells(
    points: DataFrame, group_cols: Sequence[str], max_group_size: int
) -> tuple[DataFrame, int]:
    """Return the points with their grid cell, which is also their initial destination, and the bin count per axis."""
    row_limit, num_bins, max_cell_size = (
        get_max_group_rows(points.sparkSession),
        1,
        max_group_size,
    )
    axis_orders = {"_column": ["_cost", "_loss"], "_row": ["_loss", "_cost"]}
    ranked = points
    points = points.withColumns(dict.fromkeys(axis_orders, lit(0)))
    if max_group_size > row_limit:
        for axis, order_cols in axis_orders.items():
            ranked = with_row_number(ranked, group_cols, order_cols, axis)
    while max_cell_size > row_limit:
        num_bins = math.ceil(num_bins * math.sqrt(max_cell_size / row_limit))
        points = ranked.withColumns(
            {
                n: expr(f"int(({n} - 1) * {num_bins} div {max_group_size})")
                for n in axis_orders
            }
        )
        max_cell_size = get_largest_group_size(points, [*group_cols, *axis_orders])
    cells = points.withColumns(
        {
            "layer": lit(_UNKNOWN_LAYER),
            "_to_column": col("_column"),
            "_to_row": col("_row"),
            "_diagonal": col("_column") + col("_row"),
        }
    )
    return (
        materialize(cells, partition_by=["_diagonal"]) if num_bins > 1 else cells
    ), num_bins


def _assign_cell_layers(cell: pd.DataFrame) -> pd.DataFrame:
    """Assign layers to a cell's own points, and emit a frontier for each of the two downstream cells."""
    cell = cell.sort_values(["_cost", "_loss"], ignore_index=True)
    column = cell.at[0, "_to_column"]
    row = cell.at[0, "_to_row"]
    is_local = cell["layer"] == _UNKNOWN_LAYER
    cell["layer"], min_loss_indices = _sweep_layers(
        cell["_loss"].tolist(), cell["layer"].tolist()
    )
    is_min_cost_in_layer = cell["layer"] > cell["layer"].cummax().shift(fill_value=0)

    def prune_frontier(
        frontier: pd.DataFrame, axis: str, current_bin: int
    ) -> pd.DataFrame:
        """Drop the points from earlier bins except the one in the highest layer, the only one still needed."""
        return frontier.iloc[max((frontier[axis] < current_bin).sum() - 1, 0) :]

    return pd.concat(
        [
            cell[is_local].assign(_to_column=_FINISHED, _to_row=_FINISHED),
            prune_frontier(cell.iloc[min_loss_indices], "_row", row).assign(
                _to_column=column + 1
            ),
            prune_frontier(cell[is_min_cost_in_layer], "_column", column).assign(
                _to_row=row + 1
            ),
        ]
    )


def _sweep_layers(
    losses: list[float], layers: list[int]
) -> tuple[list[int], list[int]]:
    """Fill in the unknown layers of points sorted by cost, using patience sorting.

    Also returns the final frontier: the indices of the minimum-loss point in each layer.
    """
    frontier: list[int] = []
    for index, loss in enumerate(losses):
        insert_at = bisect_right(frontier, loss, key=losses.__getitem__)
        max_dominating_layer = layers[frontier[insert_at - 1]] if insert_at else 0
        if layers[index] == _UNKNOWN_LAYER:
            layers[index] = max_dominating_layer + 1
        if layers[index] > max_dominating_layer:
            frontier[
                insert_at : bisect_right(
                    frontier, layers[index], lo=insert_at, key=layers.__getitem__
                )
            ] = [index]
    return layers, frontier
