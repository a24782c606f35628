"""Publish industry totals and company figures as CSV, and read company time series back."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InputError
from tallyhouse.operators.restatements import latest_figures
from tallyhouse.operators.selection import get_reported_figures
from tallyhouse.operators.series import in_period_order, filter_company_series
from tallyhouse.schemas import COMPANY_FIGURE_SCHEMA, INDUSTRY_TOTAL_SCHEMA
from tallyhouse.sources.exports import read_csv, write_csv
from tallyhouse.storage.filesystem import Folder


def validate_target(spark: SparkSession, target: str, *input_paths: str | None) -> None:
    """Raise ``InputError`` if ``target`` is or contains an input, as publishing overwrites it."""
    target_prefix = f"{Folder(spark, target).location()}/"
    for path in filter(None, input_paths):
        if f"{Folder(spark, path).location()}/".startswith(target_prefix):
            raise InputError(f"publishing to {target} would replace the input {path}")


def publish_totals(totals: DataFrame, target: str, append: bool = False) -> DataFrame:
    """Write the totals to ``target`` in overwrite or append mode and return its full contents."""
    mode = "append" if append else "overwrite"
    write_csv(totals.select(*INDUSTRY_TOTAL_SCHEMA.names), target, mode)
    return read_csv(totals.sparkSession, target, INDUSTRY_TOTAL_SCHEMA)


def publish_company_figures(
    facts: DataFrame, filings: DataFrame, target: str
) -> DataFrame:
    """Overwrite ``target`` with each company's latest figures for all tags, and return them."""
    latest = latest_figures(get_reported_figures(facts, filings))
    write_csv(latest.select(*COMPANY_FIGURE_SCHEMA.names), target, "overwrite")
    return read_csv(facts.sparkSession, target, COMPANY_FIGURE_SCHEMA)


def company_series(
    spark: SparkSession, published: str, cik: int, tag: str
) -> DataFrame:
    """Read the published ``(ddate, value)`` series for one company and tag, sorted by date."""
    return in_period_order(
        filter_company_series(
            read_csv(spark, published, COMPANY_FIGURE_SCHEMA), cik, tag
        )
    )
