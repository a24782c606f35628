"""Entry points that run each report against the tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import (
    companies,
    consistency,
    deliveries,
    factors,
    filers,
    industries,
    peers,
    profiles,
    revisions,
)
from tallyhouse.sources.tables import Warehouse


def raw_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected entries, missing columns, partially extracted quarters and header drift."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.audit_folders(
        warehouse.table("raw_files"), warehouse.table("raw_lines")
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged archives, reporting rejection reasons and duplicate deliveries."""
    return deliveries.audit_archives(
        Warehouse(spark, data_dir).table("quarter_archives")
    )


def fact_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per quarter, the facts dropped by each filter of the main job and those that pass."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.compute_filter_funnel(warehouse.facts, warehouse.filings)


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned facts and empty, duplicate or relisted filings per quarter."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.reconcile_batches(warehouse.facts, warehouse.filings)


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate facts within a filing, whether their values match or conflict."""
    return deliveries.find_duplicate_facts(Warehouse(spark, data_dir).facts)


def period_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report period end dates that are invalid or later than the filing date."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.audit_period_dates(warehouse.facts, warehouse.filings)


def fact_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether company, tag and date form a unique key, before and after restatements."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.check_figure_key(warehouse.facts, warehouse.filings)


def ambiguous_latest_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures with conflicting values on their latest filing date."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.find_ambiguous_figures(warehouse.facts, warehouse.filings)


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies and dates where assets do not equal liabilities plus equity."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.find_balance_sheet_mismatches(warehouse.facts, warehouse.filings)


def double_counted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure double counting in each total from companies with two period ends in a year."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.compute_double_counting(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def family_overlap_in_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each total comes from companies whose larger affiliate also counts."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.compute_family_overlap(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of an industry's reporting companies that contribute to each total."""
    warehouse = Warehouse(spark, data_dir)
    return consistency.compute_coverage(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def fact_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each figure's value history, with validity ranges based on filing dates."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.build_value_history(warehouse.facts, warehouse.filings)


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures that changed since they were first reported and classify the change."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.find_restated_figures(warehouse.facts, warehouse.filings)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of restatements on each total."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.compute_restated_totals(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def reclassified_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts moved between industries by restatements under a new SIC code."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.reclassified_amounts(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_totals_as_of(
    spark: SparkSession, data_dir: str, last_year: int = 2024
) -> DataFrame:
    """Compute point-in-time totals at each year end, for backtests without look-ahead bias."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.compute_totals_as_of(
        warehouse.facts, warehouse.filings, warehouse.scheme, last_year
    )


def totals_with_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals with and without amended reports and their amendments."""
    warehouse = Warehouse(spark, data_dir)
    return revisions.compute_amended_totals(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to its original report and show whether that is flagged as amended."""
    return revisions.link_amendments(Warehouse(spark, data_dir).filings)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per company with its name, industry and filing activity."""
    warehouse = Warehouse(spark, data_dir)
    return filers.build_company_directory(warehouse.filings, warehouse.scheme)


def company_industry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track companies' industry changes, which move their restated history between totals."""
    warehouse = Warehouse(spark, data_dir)
    return filers.build_industry_history(warehouse.filings, warehouse.scheme)


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between year end and annual report filing for each industry."""
    warehouse = Warehouse(spark, data_dir)
    return filers.compute_annual_report_delays(warehouse.filings, warehouse.scheme)


def filer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies linked through joint filings, whose figures may be double counted."""
    return filers.find_company_families(Warehouse(spark, data_dir).filings)


def company_series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a time series per company and tag, with period-over-period changes."""
    warehouse = Warehouse(spark, data_dir)
    return companies.compute_series_changes(warehouse.facts, warehouse.filings)


def company_year_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and year with the four metrics and their ratios."""
    warehouse = Warehouse(spark, data_dir)
    return companies.compute_annual_fundamentals(warehouse.facts, warehouse.filings)


def buyback_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each company's cumulative profit spent on stock buybacks."""
    warehouse = Warehouse(spark, data_dir)
    return companies.compute_buyback_ratios(warehouse.facts, warehouse.filings)


def quarterly_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and trailing-twelve-month profit, deriving the fourth quarter."""
    warehouse = Warehouse(spark, data_dir)
    return companies.compute_quarterly_profits(warehouse.facts, warehouse.filings)


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of consecutive loss years and whether it recovered."""
    warehouse = Warehouse(spark, data_dir)
    return companies.find_loss_streaks(warehouse.facts, warehouse.filings)


def segment_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's annual revenue by business or geographic segment."""
    warehouse = Warehouse(spark, data_dir)
    return companies.compute_segment_shares(warehouse.facts, warehouse.filings)


def industry_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per industry and year with the four totals and their ratios."""
    warehouse = Warehouse(spark, data_dir)
    return industries.compute_industry_ratios(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and the three-year average of each total."""
    warehouse = Warehouse(spark, data_dir)
    return industries.compute_yearly_growth(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def calendar_year_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry profit by calendar year, prorating fiscal years by day."""
    warehouse = Warehouse(spark, data_dir)
    return industries.compute_calendar_year_profits(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals from individual industry codes to the whole economy."""
    warehouse = Warehouse(spark, data_dir)
    return industries.rollup(warehouse.facts, warehouse.filings, warehouse.scheme)


def industry_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by contribution to each total."""
    warehouse = Warehouse(spark, data_dir)
    return industries.get_top_contributors(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset concentration per industry and year."""
    warehouse = Warehouse(spark, data_dir)
    return industries.compute_concentration(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each total's yearly change into continuing companies, entries and exits."""
    warehouse = Warehouse(spark, data_dir)
    return industries.decompose_growth(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each company's yearly figures within its industry."""
    warehouse = Warehouse(spark, data_dir)
    return peers.compute_peer_percentiles(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def industry_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of company return on assets per industry and year."""
    warehouse = Warehouse(spark, data_dir)
    return peers.compute_roa_quartiles(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five industry peers closest in size for each company and year."""
    warehouse = Warehouse(spark, data_dir)
    return peers.find_nearest_peers(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )


def factor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form portfolios each June by profitability and asset growth, without look-ahead bias."""
    warehouse = Warehouse(spark, data_dir)
    return factors.build_profitability_growth_portfolios(
        warehouse.facts, warehouse.filings
    )


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by the number of companies that report them each year."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.rank_tags(warehouse.facts, warehouse.filings)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of companies, tags and figures, per quarter and overall."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.estimate_key_counts(warehouse.facts, warehouse.filings)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per tag and unit, for setting validation thresholds."""
    return profiles.estimate_quantiles(Warehouse(spark, data_dir).facts)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags in each delivery year."""
    return profiles.estimate_frequent_tags(Warehouse(spark, data_dir).facts)
