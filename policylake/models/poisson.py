"""A Poisson rate model with two multiplicative factors, fitted to totals aggregated in Spark.

MLlib's generalised linear model needs a finite optimum, which a sparse rating table often lacks.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    try_divide,
)

from policylake.sources.folders import staged

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


def _fit_row_factors(
    totals: np.ndarray,
    initial_factors: np.ndarray,
    compute_overlaps: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fit row factors by Newton's method in log space, which works even without a finite optimum.

    For given factors, ``compute_overlaps`` multiplies the fitted counts of each pair of rows,
    divides by the column total and sums over the columns. The resulting matrix provides both the
    fitted row totals and their derivatives.
    """
    factors = initial_factors
    matrix = compute_overlaps(initial_factors)
    for _ in range(_MAX_ITERATIONS):
        residuals = totals - matrix.sum(axis=1)
        if (error := np.linalg.norm(residuals)) <= _TOLERANCE * totals.sum():
            break
        step = np.linalg.lstsq(
            np.diag(matrix.sum(axis=1)) - matrix, residuals, rcond=_TOLERANCE
        )[0]
        step /= max(1.0, np.abs(step).max())
        while (
            np.linalg.norm(
                totals - (matrix := compute_overlaps(factors * np.exp(step))).sum(1)
            )
            > error
        ):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return factors
        factors = factors * np.exp(step)
    return factors


def with_fitted_rate(
    cells: DataFrame,
    factor_cols: tuple[str, str],
    count_col: str,
    exposure_col: str,
    rate_col: str,
) -> DataFrame:
    """Add the fitted ``rate_col`` to a table with one row per pair of factor levels with exposure.

    The first factor must have low cardinality, like a code list. The second's is unbounded: its
    coefficients have a closed form given the first's and are never collected to the driver.
    """
    low_cardinality_col, high_cardinality_col = factor_cols
    cells = staged(cells)
    margins = (
        cells.groupBy(low_cardinality_col)
        .agg(F.sum(count_col), F.sum(exposure_col))
        .orderBy(low_cardinality_col)
        .collect()
    )
    levels = lit([margin[0] for margin in margins]).cast("array<string>")
    totals, exposures = (
        np.array([margin[1:] for margin in margins], float).reshape(-1, 2).T
    )
    cells_by_column = staged(
        cells.withColumn(
            "row", (array_position(levels, col(low_cardinality_col)) - 1).cast("int")
        )
        .groupBy(col(high_cardinality_col).alias("column"))
        .agg(F.sum(count_col).alias("total"), collect_list(struct("*")).alias("cells"))
    )

    def compute_weight(row_factors: np.ndarray, cell: Column) -> Column:
        return (
            lit(row_factors.tolist()).cast("array<double>")[cell["row"]]
            * cell[exposure_col]
        )

    def compute_share(row_factors: np.ndarray, cell_col: str) -> Column:
        total_weight = aggregate(
            "cells", lit(0.0), lambda acc, x: acc + compute_weight(row_factors, x)
        )
        return coalesce(
            try_divide(compute_weight(row_factors, col(cell_col)), total_weight), lit(0)
        )

    exploded_cells = cells_by_column.withColumn("cell", explode("cells"))

    def compute_overlaps(row_factors: np.ndarray) -> np.ndarray:
        overlap = F.sum(
            col("total")
            * compute_share(row_factors, "cell")
            * compute_share(row_factors, "other")
        )
        pairs = exploded_cells.withColumn("other", explode("cells")).groupBy(
            "cell.row", "other.row"
        )
        matrix = np.zeros((len(row_factors), len(row_factors)))
        for row, other_row, value in pairs.agg(overlap).collect():
            matrix[row, other_row] = value
        return matrix

    fitted_count = col("total") * compute_share(
        _fit_row_factors(totals, totals / exposures, compute_overlaps), "cell"
    )
    return exploded_cells.select(
        "cell.*", (fitted_count / col(f"cell.{exposure_col}")).alias(rate_col)
    ).drop("row")
