"""Resolve restatements: when several filings report the same period, keep the latest figure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.dates import period_year
from tallyhouse.operators.grouping import max_per_key

FIGURE_KEY = ["cik", "tag", "ddate"]

# The latest filing takes precedence. The other columns break ties independently of row order.
PRECEDENCE = ["filed", "adsh", "value", "sic"]


def latest_figures(
    reported: DataFrame, *aggregates: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently filed figure for each company, tag and period end.

    Balances and full-year flows with the same key are deduplicated together. The ``carry`` columns
    also come from the selected row, and ``aggregates`` are computed over all rows for the key.
    """
    return max_per_key(reported, FIGURE_KEY, [*PRECEDENCE, *carry], *aggregates)


def first_reported(column: str) -> Column:
    """Aggregate to the earliest filed figure's ``column``, breaking ties as for the latest one."""
    return F.max(struct(-col("filed").cast("bigint"), *PRECEDENCE[1:]))[column]


def yearly_figures(reported: DataFrame) -> DataFrame:
    """Return the latest figure for the last period end of each company, tag and integer year."""
    with_year = reported.withColumn("year", period_year(col("ddate")).cast("int"))
    return max_per_key(with_year, ["cik", "tag", "year"], ["ddate", *PRECEDENCE])


def pivot_company_years(
    reported: DataFrame, tags_by_column: Mapping[str, str], sic_from: str | None = None
) -> DataFrame:
    """Compute ``yearly_figures`` pivoted to one row per company and year, in a single shuffle.

    ``tags_by_column`` maps output column names to tags. If ``sic_from`` names a tag, an added
    ``sic`` column holds the SIC code under which that tag's figure was filed.
    """
    sort_key = struct("ddate", *PRECEDENCE)

    def get_latest_for_tag(tag: str) -> Column:
        return F.max(when(col("tag") == tag, sort_key))

    aggregates = [
        get_latest_for_tag(tag)["value"].alias(name)
        for name, tag in tags_by_column.items()
    ]
    if sic_from:
        aggregates.append(get_latest_for_tag(sic_from)["sic"].alias("sic"))
    year = period_year(col("ddate")).cast("int").alias("year")
    return reported.groupBy("cik", year).agg(*aggregates)


def deduplicate_filings(filings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per filing, taking ``columns`` from the latest batch that contains it."""
    return max_per_key(filings, ["adsh"], ["batch", *columns]).drop("batch")
