"""Individual job steps, each runnable against a warehouse directory to trace data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions import dates
from tallyhouse.functions.numbers import parse_sic_code
from tallyhouse.functions.quarters import batch_label, batch_year
from tallyhouse.operators import metrics, selection, series
from tallyhouse.operators.restatements import FIGURE_KEY, latest_figures
from tallyhouse.operators.selection import (
    ALL_TAGS,
    FILING_KEY,
    INDUSTRY_METRICS,
    Selection,
)
from tallyhouse.schemas import FACT_SCHEMA, FILING_SCHEMA, PROFIT_TAG
from tallyhouse.sources.tables import Warehouse


def prune_batches_by_year(
    spark: SparkSession, data_dir: str, year: str = "2020"
) -> DataFrame:
    """Return the facts from one year's batches, regardless of reporting period."""
    year_facts = selection.filter_by_batch_prefix(
        Warehouse(spark, data_dir).facts, year
    )
    return year_facts.select("batch", *FACT_SCHEMA.names)


def filter_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts from any version of the US-GAAP taxonomy."""
    return _filter_facts(spark, data_dir, "taxonomy")


def filter_value_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with a non-null value, including zero and negative values."""
    return _filter_facts(spark, data_dir, "no_value")


def filter_unsegmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide facts, excluding segment-level ones."""
    return _filter_facts(spark, data_dir, "segment")


def filter_no_coregistrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts about the filer itself, excluding co-registrants."""
    return _filter_facts(spark, data_dir, "coregistrant")


def filter_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts reported in US dollars."""
    return _filter_facts(spark, data_dir, "unit")


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time balances and full-year flows."""
    return _filter_facts(spark, data_dir, "duration")


def filter_metric_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose tag belongs to a built-in metric."""
    return _filter_facts(spark, data_dir, "tag")


def filter_not_amended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that are not flagged as subsequently amended."""
    return _filter_filings(spark, data_dir, "amended")


def filter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual reports, excluding their amendments."""
    return _filter_filings(spark, data_dir, "form")


def filter_sic_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings with a parseable SIC code."""
    return _filter_filings(spark, data_dir, "no_sic")


def project_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts eligible for the industry totals, with only the required columns."""
    return selection.eligible_facts(Warehouse(spark, data_dir).facts, INDUSTRY_METRICS)


def project_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings eligible for the industry totals, with only the required columns."""
    return selection.eligible_filings(
        Warehouse(spark, data_dir).filings, INDUSTRY_METRICS
    )


def join_facts_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the built-in metrics' facts to their filings, without resolving restatements."""
    return _get_reported_figures(Warehouse(spark, data_dir), INDUSTRY_METRICS)


def latest_filed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently filed version of each figure for the built-in metrics."""
    return _get_latest_figures(Warehouse(spark, data_dir), INDUSTRY_METRICS)


def cast_sic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's SIC code as both raw text and a parsed number."""
    filings = Warehouse(spark, data_dir).table("filings")
    raw_sic = col("sic")
    return filings.select(
        *FILING_KEY, raw_sic.alias("sic_text"), parse_sic_code(raw_sic).alias("sic")
    )


def classify_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each of the latest figures with the industry of its source filing."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.scheme.classify(_get_latest_figures(warehouse)).select(
        *FIGURE_KEY, "sic", "industry"
    )


def industry_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct company and SIC code pair to an industry using a column expression."""
    warehouse = Warehouse(spark, data_dir)
    codes = warehouse.filings.select("cik", col("sic").alias("code")).distinct()
    return codes.withColumn("industry", warehouse.scheme.industry_of("code"))


def period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year of each fact."""
    year = dates.period_year(col("ddate")).alias("year")
    return Warehouse(spark, data_dir).facts.select(*FILING_KEY, "tag", "ddate", year)


def parse_period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fact's period end as a date. Invalid dates become null."""
    period_end = dates.parse_date(col("ddate")).alias("period_end")
    return Warehouse(spark, data_dir).facts.select(
        *FILING_KEY, "tag", "ddate", period_end
    )


def project_classified_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company panel: all latest figures with their industry and year."""
    return _build_panel(Warehouse(spark, data_dir))


def filter_single_tag(
    spark: SparkSession, data_dir: str, tag: str = PROFIT_TAG
) -> DataFrame:
    """Filter the company panel to a single tag."""
    return metrics.filter_by_tag(_build_panel(Warehouse(spark, data_dir)), tag)


def label_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company panel rows that feed a built-in metric, labeled with the metric name."""
    return metrics.with_metric(_build_panel(Warehouse(spark, data_dir)))


def sum_metric_by_industry_year(
    spark: SparkSession, data_dir: str, tag: str = PROFIT_TAG, label: str = "profit"
) -> DataFrame:
    """Sum one tag of the company panel by year and industry."""
    return metrics.sum_tag(_build_panel(Warehouse(spark, data_dir)), tag, label)


def sum_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the built-in metrics by year and industry."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.industry_totals(warehouse.facts, warehouse.filings, warehouse.scheme)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 profit totals, ordered by year and industry."""
    return series.preview(
        sum_metric_by_industry_year(spark, data_dir), ["year", "industry"]
    )


def filter_company_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full (company, tag) series in which a figure has differing reported values."""
    value_range = (F.max("value") - F.min("value")).alias("spread")
    latest = latest_figures(
        _get_reported_figures(Warehouse(spark, data_dir)), value_range
    )
    return series.filter_matching_series(latest, col("spread") > 0).drop("spread")


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for every company and tag, sorted by period end."""
    return series.in_period_order(
        _get_latest_figures(Warehouse(spark, data_dir)), "cik", "tag"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest figures."""
    return series.row_count(_get_latest_figures(Warehouse(spark, data_dir)))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct reported (cik, tag, ddate) keys. ``count_rows`` must match this count."""
    return series.key_count(
        _get_reported_figures(Warehouse(spark, data_dir)), FIGURE_KEY
    )


def _filter_facts(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    filtered = Warehouse(spark, data_dir).facts.filter(
        INDUSTRY_METRICS.fact_rules()[rule]
    )
    return filtered.select("batch", *FACT_SCHEMA.names)


def _filter_filings(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    filtered = Warehouse(spark, data_dir).filings.filter(
        INDUSTRY_METRICS.filing_rules()[rule]
    )
    return filtered.select("batch", *FILING_SCHEMA.names)


def _get_reported_figures(
    warehouse: Warehouse, criteria: Selection = ALL_TAGS
) -> DataFrame:
    return selection.get_reported_figures(warehouse.facts, warehouse.filings, criteria)


def _get_latest_figures(
    warehouse: Warehouse, criteria: Selection = ALL_TAGS
) -> DataFrame:
    return latest_figures(_get_reported_figures(warehouse, criteria))


def _build_panel(warehouse: Warehouse) -> DataFrame:
    return metrics.build_panel(warehouse.facts, warehouse.filings, warehouse.scheme)
