"""Solve many small systems of linear equations in parallel."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def solve_per_group(terms: DataFrame, group_col: str) -> DataFrame:
    """Solve each group's symmetric normal equations, returning one ``value`` per group and ``unknown``.

    Each term has an ``equation``, an ``unknown``, a ``coefficient`` and its contribution to the equation's
    ``target``. If a system is underdetermined, an arbitrary solution is returned.
    """

    def solve(system: pd.DataFrame) -> pd.DataFrame:
        matrix = system.pivot(
            index="equation", columns="unknown", values="coefficient"
        ).fillna(0.0)
        targets = system.groupby("equation")["target"].sum().to_numpy()
        # Scale to a unit diagonal so that an unknown with few observations is not treated as rounding noise.
        diagonal = np.diag(matrix)
        scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
        solution, *_ = np.linalg.lstsq(
            matrix.to_numpy() * np.outer(scale, scale), targets * scale, rcond=1e-12
        )
        return pd.DataFrame(
            {
                group_col: system[group_col].iloc[0],
                "unknown": matrix.columns,
                "value": solution * scale,
            }
        )

    schema = terms.select(group_col, "unknown", col("target").alias("value")).schema
    return terms.groupBy(group_col).applyInPandas(solve, schema)
