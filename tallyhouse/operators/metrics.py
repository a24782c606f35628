"""Build the company panel and totals per year, industry and metric from the latest figures."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.dates import period_year
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.restatements import (
    pivot_company_years,
    latest_figures,
    yearly_figures,
)
from tallyhouse.operators.selection import industry_selection, get_reported_figures
from tallyhouse.schemas import ASSETS_TAG, INDUSTRY_TOTAL_SCHEMA, METRICS, PROFIT_TAG

TOTAL_KEY = ["year", "industry", "metric"]
PANEL_COLUMNS = ["tag", "industry", "cik", "year", "value"]


def with_year_and_industry(figures: DataFrame, scheme: IndustryScheme) -> DataFrame:
    """Add the calendar ``year`` of the period end and the ``industry`` of the figure's filing.

    Each figure comes from the latest filing that reports it, so when a company changes its SIC
    code, its restated history moves to the new industry.
    """
    return scheme.classify(figures.withColumn("year", period_year(col("ddate"))))


def with_metric(figures: DataFrame, metrics: Mapping[str, str] = METRICS) -> DataFrame:
    """Explode each figure into one row per ``metric`` using its tag. Metrics may share a tag."""
    tag = col("tag")
    names = array(
        *(when(tag == metric_tag, metric) for metric, metric_tag in metrics.items())
    )
    # Spark pushes this filter down through the restatement step to the scan.
    filtered = figures.filter(tag.isin(list(metrics.values())))
    exploded = filtered.withColumn("metric", explode(names.cast("array<string>")))
    return exploded.filter(isnotnull("metric"))


def sum_by_industry(figures: DataFrame) -> DataFrame:
    """Return exact totals as ``(year, industry, value, metric)``.

    All period ends are included, so a company with two in the same year is counted twice.
    """
    totals = figures.groupBy(*TOTAL_KEY).agg(F.sum("value").alias("value"))
    return totals.select(*INDUSTRY_TOTAL_SCHEMA.names)


def filter_by_tag(figures: DataFrame, tag: str) -> DataFrame:
    """Filter to one tag. Spark pushes this down through the restatement step to the scan."""
    return figures.filter(col("tag") == tag)


def sum_tag(figures: DataFrame, tag: str, metric_name: str) -> DataFrame:
    """Sum one tag of a panel by year and industry, using ``metric_name`` as the metric."""
    return sum_by_industry(
        filter_by_tag(figures, tag).withColumn("metric", lit(metric_name))
    )


def build_panel(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Return each company's latest annual figures for all tags, with industry and year."""
    latest = latest_figures(get_reported_figures(facts, filings))
    return with_year_and_industry(latest, scheme).select(*PANEL_COLUMNS)


def metric_figures(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    metrics: Mapping[str, str] = METRICS,
) -> DataFrame:
    """Return the latest figures used in the industry totals, with year, industry and metric."""
    selection = industry_selection(metrics.values())
    latest = latest_figures(get_reported_figures(facts, filings, selection))
    return with_metric(with_year_and_industry(latest, scheme), metrics)


def industry_totals(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    metrics: Mapping[str, str] = METRICS,
) -> DataFrame:
    """Aggregate all metrics by year and industry in a single pass over the facts."""
    return sum_by_industry(metric_figures(facts, filings, scheme, metrics))


def catalog_totals(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    metrics: Mapping[str, str],
) -> DataFrame:
    """Return industry totals and distinct company counts for a catalog of metrics."""
    totals = (
        metric_figures(facts, filings, scheme, metrics)
        .groupBy(*TOTAL_KEY)
        .agg(F.sum("value").alias("value"), count_distinct("cik").alias("n_companies"))
    )
    return totals.select(*INDUSTRY_TOTAL_SCHEMA.names, "n_companies")


def yearly_by_industry(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme, tags: Collection[str]
) -> DataFrame:
    """Return one figure per company, tag and year, with its industry, for comparing companies."""
    reported = get_reported_figures(facts, filings, industry_selection(tags))
    return scheme.classify(yearly_figures(reported))


def asset_returns(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Return ``(cik, year, industry, return_on_assets)``, using the assets figure's industry."""
    tags = {"profits": PROFIT_TAG, "assets": ASSETS_TAG}
    selection = industry_selection(tags.values())
    company_years = pivot_company_years(
        get_reported_figures(facts, filings, selection), tags, sic_from=ASSETS_TAG
    )
    returns = company_years.withColumn(
        "return_on_assets", safe_ratio(col("profits"), col("assets"))
    )
    classified = scheme.classify(returns.filter(isnotnull("return_on_assets")))
    return classified.select("cik", "year", "industry", "return_on_assets")
