"""Entry points that fit each model on the tables in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models.clusters import cluster_profiles
from tallyhouse.models.fixed_effects import fit_asset_effects
from tallyhouse.models.industry_guess import predict_industries
from tallyhouse.models.investment import estimate_capex
from tallyhouse.models.outliers import rank_outlier_reports
from tallyhouse.models.profitability import (
    predict_loss_probabilities,
    fit_profit_persistence,
)
from tallyhouse.sources.tables import Warehouse


def company_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose log assets into company size and industry-wide growth effects."""
    warehouse = Warehouse(spark, data_dir)
    return fit_asset_effects(warehouse.facts, warehouse.filings, warehouse.scheme)


def profit_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the year-over-year persistence of return on assets for each industry."""
    warehouse = Warehouse(spark, data_dir)
    return fit_profit_persistence(warehouse.facts, warehouse.filings, warehouse.scheme)


def predict_next_year_loss(
    spark: SparkSession, data_dir: str, first_scored_year: int = 2019
) -> DataFrame:
    """Predict each company's probability of a loss next year, training on the earlier years."""
    warehouse = Warehouse(spark, data_dir)
    return predict_loss_probabilities(
        warehouse.facts, warehouse.filings, first_scored_year
    )


def predict_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry for companies without a SIC code and for a 20% holdout set."""
    warehouse = Warehouse(spark, data_dir)
    return predict_industries(
        warehouse.facts,
        warehouse.filings,
        warehouse.scheme,
        held_out=col("cik") % 5 == 0,
    )


def estimate_missing_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capital expenditure for each company-year, holding out 20% of the companies."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_capex(
        warehouse.facts,
        warehouse.filings,
        warehouse.scheme,
        held_out=col("cik") % 5 == 0,
    )


def cluster_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign company-years to eight clusters by size, return and equity ratio."""
    warehouse = Warehouse(spark, data_dir)
    return cluster_profiles(warehouse.facts, warehouse.filings)


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank annual reports by their deviation from the company's history and its industry."""
    warehouse = Warehouse(spark, data_dir)
    return rank_outlier_reports(warehouse.facts, warehouse.filings, warehouse.scheme)
