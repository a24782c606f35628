"""Batch jobs that read extracted quarter folders.

A file with data but no header fails the job. With ``lenient`` set, the job instead emits a warning
naming the file and continues without its figures.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.metrics import (
    with_year_and_industry,
    industry_totals,
    build_panel,
    sum_tag,
)
from tallyhouse.operators.restatements import latest_figures
from tallyhouse.operators.selection import (
    ALL_TAGS,
    company_selection,
    industry_selection,
    get_reported_figures,
)
from tallyhouse.plans.publishing import (
    validate_target,
    publish_company_figures,
    publish_totals,
)
from tallyhouse.schemas import METRICS, PROFIT_TAG
from tallyhouse.sources.folders import read_for_selection
from tallyhouse.sources.scheme import read_scheme

# Test mode reads only the batches from this year.
TEST_MODE_PREFIX = "2020"


def build_industry_fundamentals(
    spark: SparkSession,
    source: str,
    target: str,
    industry_file: str | None = None,
    test_mode: bool = False,
    metrics: Mapping[str, str] = METRICS,
    lenient: bool = False,
) -> DataFrame:
    """Run the main job: overwrite ``target`` with CSV totals by year, industry and metric.

    Test mode filters by batch, not reporting period: earlier years still appear, and restatements
    in other folders are ignored. The industry scheme, input folders and file headers are validated
    before the target is modified. Returns the published rows.
    """
    validate_target(spark, target, source, industry_file)
    scheme = read_scheme(spark, industry_file)
    prefix = TEST_MODE_PREFIX if test_mode else ""
    selection = industry_selection(metrics.values())
    facts, filings = read_for_selection(spark, source, selection, prefix, lenient)
    return publish_totals(industry_totals(facts, filings, scheme, metrics), target)


def build_company_panel(
    spark: SparkSession,
    source: str,
    industry_file: str | None = None,
    prefix: str = "",
    lenient: bool = False,
) -> DataFrame:
    """Return each company's latest annual figures for all tags from folders matching ``prefix``."""
    scheme = read_scheme(spark, industry_file)
    return build_panel(
        *read_for_selection(spark, source, ALL_TAGS, prefix, lenient), scheme
    )


def build_company_figures(
    spark: SparkSession,
    source: str,
    target: str,
    prefix: str = "",
    lenient: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with each company's latest figures by period, for time series reads."""
    validate_target(spark, target, source)
    facts, filings = read_for_selection(spark, source, ALL_TAGS, prefix, lenient)
    return publish_company_figures(facts, filings, target)


def build_tag_report(
    spark: SparkSession,
    source: str,
    industry_file: str | None = None,
    tag: str = PROFIT_TAG,
    label: str = "profit",
    prefix: str = "",
    lenient: bool = False,
) -> DataFrame:
    """Sum one tag by year and industry. Unlike the main job, include companies with no SIC code."""
    scheme = read_scheme(spark, industry_file)
    selection = company_selection([tag])
    facts, filings = read_for_selection(spark, source, selection, prefix, lenient)
    reported = get_reported_figures(facts, filings, selection)
    return sum_tag(with_year_and_industry(latest_figures(reported), scheme), tag, label)
