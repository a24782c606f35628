"""Inspect company-level figures: time series, previews and key counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, row_number

from tallyhouse.functions.dates import parse_date


def filter_company_series(latest: DataFrame, cik: int, tag: str) -> DataFrame:
    """Return one company's figures for one tag."""
    return latest.filter((col("cik") == cik) & (col("tag") == tag))


def filter_matching_series(latest: DataFrame, condition: Column) -> DataFrame:
    """Return each full (company, tag) series in which at least one figure meets ``condition``.

    A series has one row per period end, so window size is bounded by the number of dates.
    """
    has_match = bool_or(condition).over(Window.partitionBy("cik", "tag"))
    return (
        latest.withColumn("is_chosen", has_match).filter("is_chosen").drop("is_chosen")
    )


def in_period_order(latest: DataFrame, *series_keys: str) -> DataFrame:
    """Return ``(ddate, value)`` per series by ascending period end. Invalid dates become null."""
    ordered = latest.orderBy(*series_keys, "ddate")
    return ordered.select(
        *series_keys, parse_date(col("ddate")).alias("ddate"), "value"
    )


def build_numbered_series(latest: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Build each company's time series for ``tags``, with ``point_no`` as the plotting order.

    A series has one row per period end, so its length is bounded by the number of dates.
    """
    period_window = Window.partitionBy("cik", "tag").orderBy("ddate")
    numbered = latest.filter(col("tag").isin(list(tags))).withColumn(
        "point_no", row_number().over(period_window)
    )
    period_end = parse_date(col("ddate")).alias("ddate")
    return numbered.select("cik", "tag", "point_no", period_end, "value")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by`` and numbered in ``row_no``.

    Each task emits at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with the distinct key count as ``n_keys``, including keys with nulls."""
    return df.select(*keys).distinct().agg(count("*").alias("n_keys"))
