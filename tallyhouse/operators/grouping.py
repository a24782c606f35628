"""Per-key operations that stay efficient under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the maximum tuple of ``order_by`` columns. Nulls sort lowest.

    Partial aggregation keeps one row per key in each task before the shuffle. Any additional
    ``aggregates`` are computed per key in the same pass.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("greatest"), *aggregates
    )
    return grouped.select("*", "greatest.*").drop("greatest")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so no task gets a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's summary using null-safe equality, matching ``groupBy`` semantics.

    Null-safe join keys also force a separate exchange for the summary, which adaptive query
    execution (AQE) needs to split a skewed key across tasks. It cannot do so for a plain
    equi-join directly on top of an aggregate.
    """
    aliases = {key: f"summary_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
