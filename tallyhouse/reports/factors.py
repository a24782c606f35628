"""Factor portfolio construction from point-in-time data, avoiding look-ahead bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from tallyhouse.functions.dates import period_year
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.ordering import with_cumulative_count
from tallyhouse.operators.selection import company_selection, get_reported_figures
from tallyhouse.schemas import AMOUNT_TYPE, ASSETS_TAG, EQUITY_TAG, PROFIT_TAG

# Portfolios are formed on June 30, encoded as the MMDD part of a YYYYMMDD date.
_FORMATION_DAY = 630
_N_GROUPS = 5


def build_profitability_growth_portfolios(
    facts: DataFrame, filings: DataFrame
) -> DataFrame:
    """Assign companies to profitability and asset growth quintiles each June.

    Profitability is prior-year profit over prior-year equity, and growth compares prior-year
    assets with the year before. Only reports filed by the end of June are used, so a later
    restatement never changes an assignment. Equal ratios share a quintile.
    """
    reported = get_reported_figures(
        facts, filings, company_selection([PROFIT_TAG, EQUITY_TAG, ASSETS_TAG])
    )
    year = period_year(col("ddate")).cast("int")
    point_in_time_figures = (
        reported.withColumn("age", explode(lit([1, 2])))
        .filter((col("age") == 1) | (col("tag") == ASSETS_TAG))
        .withColumn("formation_year", year + col("age"))
        .filter(col("filed") <= col("formation_year") * 10_000 + _FORMATION_DAY)
    )

    def get_scaled_value(tag: str, lag_years: int) -> Column:
        is_match = (col("tag") == tag) & (col("age") == lag_years)
        latest = F.max(when(is_match, struct("ddate", "filed", "adsh", "value")))
        # Scale to whole numbers, which are exact as doubles, so equal ratios compare equal.
        return latest["value"] * 10**AMOUNT_TYPE.scale

    assets = get_scaled_value(ASSETS_TAG, 1)
    previous_assets = get_scaled_value(ASSETS_TAG, 2)
    ratios = point_in_time_figures.groupBy("formation_year", "cik").agg(
        safe_ratio(
            get_scaled_value(PROFIT_TAG, 1), get_scaled_value(EQUITY_TAG, 1)
        ).alias("profitability"),
        when(assets > 0, safe_ratio(assets - previous_assets, previous_assets)).alias(
            "asset_growth"
        ),
    )
    with_profit_quintile = _with_quintile(
        ratios.dropna(), "profitability", "profitability_quintile"
    )
    return _with_quintile(with_profit_quintile, "asset_growth", "growth_quintile")


def _with_quintile(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the quintile of ``value_col`` within each formation year as ``output_col``.

    Values are negated so that ``group_size - n_at_most`` counts rows with a strictly smaller value.
    """
    negated = df.withColumn("negated", 0 - col(value_col))
    ranked = with_cumulative_count(negated, ["formation_year"], "negated", ["cik"])
    quintile = expr(f"int(1 + {_N_GROUPS} * (group_size - n_at_most) div group_size)")
    return ranked.select(*df.columns, quintile.alias(output_col))
