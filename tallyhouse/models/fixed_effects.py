"""Least squares with two-way fixed effects: one per company and one per cell (e.g. industry-year).

A company's effect is its mean residual, so the company effects drop out of the normal equations,
leaving one equation per cell. Spark aggregates this sparse system once. Its size is bounded by
the number of industries and years, regardless of the company count, so it is solved on the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    log,
    size,
    sort_array,
)

from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.metrics import yearly_by_industry
from tallyhouse.schemas import ASSETS_TAG
from tallyhouse.storage.scratch import materialize

# The solver has converged once no cell's mean residual exceeds this in absolute value.
_TOLERANCE = 1e-11


def fit_asset_effects(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Fit log assets per company-year with company and industry-year fixed effects."""
    assets_df = yearly_by_industry(facts, filings, scheme, [ASSETS_TAG]).filter(
        "value > 0"
    )
    panel_df = assets_df.select(
        "cik", "year", "industry", log("value").alias("log_assets")
    )
    return with_fitted(panel_df, "log_assets", "cik", ["industry", "year"])


def with_fitted(
    df: DataFrame, outcome_col: str, company_col: str, cell_cols: Sequence[str]
) -> DataFrame:
    """Add ``fitted``, the sum of both estimated effects. Rows must be unique per company and cell."""
    company_window = Window.partitionBy(company_col)
    deviation = col(outcome_col) - avg(outcome_col).over(company_window)
    demeaned_df = materialize(df.withColumn("deviation", deviation), "effects")

    cell_stats_df = demeaned_df.groupBy(*cell_cols).agg(
        count("*").alias("size"), F.sum("deviation").alias("sum")
    )
    cell_stats = cell_stats_df.toArrow().sort_by(
        [(name, "ascending") for name in cell_cols]
    )
    sizes = cell_stats["size"].to_numpy()
    deviation_sums = cell_stats["sum"].to_numpy()

    def join_cell_values(name: str, values: np.ndarray) -> DataFrame:
        lookup_df = df.sparkSession.createDataFrame(
            cell_stats.select(cell_cols).append_column(name, [values])
        )
        return join_group_summary(demeaned_df, lookup_df, cell_cols)

    overlaps = _compute_cell_overlaps(
        join_cell_values("cell_no", np.arange(len(sizes))), company_col
    ).toArrow()
    row_idx, col_idx, weights = (column.to_numpy() for column in overlaps.columns)

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        return sizes * effects - np.bincount(
            row_idx, weights * effects[col_idx], len(sizes)
        )

    effects = _solve_conjugate_gradient(apply_normal_matrix, deviation_sums, sizes)
    demeaned_effect = col("effect") - avg("effect").over(company_window)
    fitted = col(outcome_col) - col("deviation") + demeaned_effect
    return join_cell_values("effect", effects).select(
        *df.columns, fitted.alias("fitted")
    )


def _compute_cell_overlaps(indexed_df: DataFrame, company_col: str) -> DataFrame:
    """Compute a weight per cell pair: each company present in both adds 1 / its row count."""
    company_cells_df = indexed_df.groupBy(company_col).agg(
        sort_array(collect_list("cell_no")).alias("cells")
    )
    weighted_df = company_cells_df.groupBy("cells").agg(
        (count("*") / size("cells")).alias("weight")
    )
    pairs_df = weighted_df.withColumn("one", explode("cells")).withColumn(
        "other", explode("cells")
    )
    return pairs_df.groupBy("one", "other").agg(F.sum("weight"))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Solve for the cell effects, which are unique up to shifts absorbed by the company effects."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / sizes
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / sizes).max(initial=0) <= _TOLERANCE:
            return solution
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / sizes)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / sizes
            + direction * (residual @ (residual / sizes)) / residual_norm_sq
        )
    raise ArithmeticError("the effects did not converge")
