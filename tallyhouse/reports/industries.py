"""Reports on industry totals and the companies that contribute to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    isnotnull,
    when,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import growth_rate, safe_ratio, sum_where
from tallyhouse.operators.grouping import join_group_summary, top_n_per_key
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.metrics import (
    TOTAL_KEY,
    industry_totals,
    metric_figures,
    yearly_by_industry,
)
from tallyhouse.schemas import ASSETS_TAG, METRICS, PROFIT_TAG


def compute_industry_ratios(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Pivot the four metric totals per year and industry, and add financial ratios."""
    totals = (
        metric_figures(facts, filings, scheme)
        .groupBy("year", "industry")
        .agg(
            *(
                F.sum(when(col("metric") == metric, col("value"))).alias(metric)
                for metric in METRICS
            )
        )
    )
    profits = col("profits")
    assets = col("assets")
    return totals.withColumns(
        {
            "return_on_assets": safe_ratio(profits, assets),
            "return_on_equity": safe_ratio(profits, col("stockholders_equity")),
            "investment_rate": safe_ratio(col("capital_expenditures"), assets),
        }
    )


def compute_yearly_growth(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute year-over-year growth and a three-year moving average for each total.

    Each is null if a year it depends on is missing.
    """
    totals = industry_totals(facts, filings, scheme).selectExpr(
        "int(year) AS year", "industry", "metric", "value"
    )
    year_window = Window.partitionBy("industry", "metric").orderBy("year")
    previous = F.max("value").over(year_window.rangeBetween(-1, -1))
    three_year_window = year_window.rangeBetween(-2, 0)
    moving_average = F.sum("value").over(three_year_window).cast("double") / 3
    return totals.withColumns(
        {
            "previous_value": previous,
            "growth": growth_rate(col("value"), previous),
            "average_3y": when(count("*").over(three_year_window) == 3, moving_average),
        }
    )


def compute_calendar_year_profits(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute profit per industry and calendar year, prorating each fiscal year by day.

    The standard totals assign a fiscal year ending in March entirely to that calendar year,
    although most of it falls in the previous one. Figures with an invalid period end are excluded.
    """
    profits = metric_figures(facts, filings, scheme, {"profits": PROFIT_TAG})
    valid_profits = profits.withColumn("day", parse_date(col("ddate"))).filter(
        isnotnull("day")
    )
    allocations = valid_profits.selectExpr(
        "industry",
        "value",
        "datediff(day, add_months(day, -12)) AS n_days",
        """stack(2, year(day), dayofyear(day),
                    year(day) - 1, datediff(trunc(day, 'year'), add_months(day, -12)) - 1)
           AS (year, days_in_year)""",
    )
    # Keep sums exact until the end, dividing only once per fiscal year length.
    weighted_sums = (
        allocations.filter("days_in_year > 0")
        .groupBy("year", "industry", "n_days")
        .agg(expr("double(sum(value * days_in_year)) AS weighted"))
    )
    return weighted_sums.groupBy("year", "industry").agg(
        expr("sum(weighted / n_days) AS profit")
    )


def rollup(facts: DataFrame, filings: DataFrame, scheme: IndustryScheme) -> DataFrame:
    """Aggregate yearly totals at the ``all``, ``industry`` and ``code`` levels."""
    columns = ["year", "metric", "industry", "sic"]
    level = (
        when(grouping("industry") == 1, "all")
        .when(grouping("sic") == 1, "industry")
        .otherwise("code")
    )
    return (
        metric_figures(facts, filings, scheme)
        .groupingSets([columns[:2], columns[:3], columns], *columns)
        .agg(
            level.alias("level"),
            F.sum("value").alias("value"),
            count_distinct("cik").alias("n_companies"),
        )
        .select("year", "metric", "level", "industry", "sic", "value", "n_companies")
    )


def get_top_contributors(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme, n: int = 10
) -> DataFrame:
    """Return the top ``n`` companies contributing to each total, with their share of it."""
    figures = metric_figures(facts, filings, scheme)
    company_totals = figures.groupBy(*TOTAL_KEY, "cik").agg(
        F.sum("value").alias("value")
    )
    totals = company_totals.groupBy(*TOTAL_KEY).agg(F.sum("value").alias("total"))
    top_companies = top_n_per_key(
        company_totals, TOTAL_KEY, [desc("value"), "cik"], n, "place"
    )
    share = safe_ratio(col("value"), col("total")).alias("share")
    return join_group_summary(top_companies, totals, TOTAL_KEY).select(
        *TOTAL_KEY, "place", "cik", "value", share
    )


def compute_concentration(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and four-firm concentration of positive assets."""
    group_key = ["year", "industry"]
    yearly = yearly_by_industry(facts, filings, scheme, [ASSETS_TAG])
    assets = yearly.filter("value > 0").select(*group_key, "value")
    totals = assets.groupBy(*group_key).agg(
        count("*").alias("n_companies"),
        F.sum("value").cast("double").alias("total"),
        F.sum(F.pow("value", 2)).alias("squares"),
    )
    top_companies = top_n_per_key(assets, group_key, [desc("value")], 4, "place")
    top_four_totals = top_companies.groupBy(*group_key).agg(
        F.sum("value").cast("double").alias("top_four")
    )
    return join_group_summary(totals, top_four_totals, group_key).selectExpr(
        *group_key,
        "n_companies",
        "squares / (total * total) AS hhi",
        "top_four / total AS top_four_share",
    )


def decompose_growth(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Decompose each total's yearly change into continuing companies, entries and exits.

    Each figure is emitted for its own year and the next to avoid a self-join. A company that
    changes industry counts as an exit from the old industry and an entry into the new one.
    """
    stacked = metric_figures(facts, filings, scheme).selectExpr(
        "cik",
        "industry",
        "metric",
        "stack(2, int(year), value, NULL, int(year) + 1, NULL, value) AS (year, now, before)",
    )
    company_totals = stacked.groupBy(*TOTAL_KEY, "cik").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    current, previous = col("now"), col("before")
    components = company_totals.groupBy(*TOTAL_KEY).agg(
        sum_where(current.isNotNull() & previous.isNotNull(), current - previous).alias(
            "continuing"
        ),
        sum_where(previous.isNull(), current).alias("entered"),
        sum_where(current.isNull(), previous).alias("exited"),
    )
    return components.withColumn("net_change", expr("continuing + entered - exited"))
