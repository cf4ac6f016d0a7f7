"""Small per-key ridge regressions, fitted from sums that are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def fit_per_key(
    df: DataFrame,
    key_col: str,
    target: Column,
    features: Mapping[str, Column],
    ridge_penalty: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Fit an ``intercept`` and one coefficient per named feature for each key, alongside any ``extra_aggs``.

    A positive ``ridge_penalty`` shrinks the coefficients toward 0, so keys with few rows still have a unique solution.
    The normal equations are solved by Gauss-Jordan elimination in column expressions, without leaving the JVM.
    """
    coef_names = ["intercept", *features]
    n_coefs = len(coef_names)
    terms = [lit(1.0), *features.values(), target]
    terms_df = df.withColumns({f"_x{index}": term for index, term in enumerate(terms)})

    def build_cell_agg(row: int, column: int) -> Column:
        penalty = ridge_penalty if row == column > 0 else 0
        return expr(
            f"sum(_x{min(row, column)} * _x{max(row, column)}) + {penalty}D AS _m{row}_{column}"
        )

    cells = [(row, column) for row in range(n_coefs) for column in range(n_coefs + 1)]
    matrix = terms_df.groupBy(key_col).agg(
        *extra_aggs, *[build_cell_agg(*cell) for cell in cells]
    )
    passthrough_cols = matrix.columns[: 1 + len(extra_aggs)]
    for pivot in range(n_coefs):
        matrix = matrix.selectExpr(
            *passthrough_cols,
            *[_elimination_expr(*cell, pivot) for cell in cells if cell[1] > pivot],
        )
    return matrix.toDF(*passthrough_cols, *coef_names)


def _elimination_expr(row: int, column: int, pivot: int) -> str:
    scaled = f"_m{pivot}_{column} / _m{pivot}_{pivot}"
    value = scaled if row == pivot else f"_m{row}_{column} - _m{row}_{pivot} * {scaled}"
    return f"{value} AS _m{row}_{column}"
