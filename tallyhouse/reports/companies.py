"""Company-level time series reports.

All window functions here run after restatements are resolved, on one row per company and period.
Window partition size is therefore bounded by the number of periods, not the number of filings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    datediff,
    every,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    regexp_extract,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import growth_rate, safe_ratio
from tallyhouse.operators.by_company import apply_per_company
from tallyhouse.operators.grouping import join_group_summary, max_per_key
from tallyhouse.operators.restatements import (
    pivot_company_years,
    latest_figures,
    yearly_figures,
)
from tallyhouse.operators.selection import (
    Selection,
    company_selection,
    get_reported_figures,
)
from tallyhouse.schemas import (
    METRICS,
    PROFIT_TAG,
    REPURCHASES_TAG,
    REVENUE_TAG,
    TOTAL_TYPE,
)

_INTERIM_PROFITS = Selection(
    tags=(PROFIT_TAG,), durations=(1, 3, 4), forms=("10-K", "10-Q")
)
_SEGMENT_REVENUE = Selection(tags=(REVENUE_TAG,), durations=(4,), keep_segments=True)
_SINGLE_SEGMENT_PATTERN = r"\A([^=;]+)=([^=;]+);\z"


def compute_series_changes(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute the change since the previous valid period end for each company and tag."""
    return apply_per_company(facts, filings, _changes)


def _changes(reported: DataFrame) -> DataFrame:
    """Compute period-over-period changes from the latest figures.

    Date parsing is expensive, so it runs once per figure rather than once per fact.
    """
    latest = latest_figures(reported, any_value(parse_date(col("ddate"))).alias("day"))
    # Valid ddate values sort chronologically, and restatement resolution already sorted by them.
    period_window = Window.partitionBy("cik", "tag").orderBy("ddate")
    with_previous = latest.filter(isnotnull("day")).withColumns(
        {
            "previous_day": lag("day").over(period_window),
            "previous": lag("value").over(period_window),
        }
    )
    value = col("value")
    previous = col("previous")
    return with_previous.select(
        "cik",
        "tag",
        col("day").alias("ddate"),
        value,
        datediff("day", "previous_day").alias("days_between"),
        (value - previous).cast(TOTAL_TYPE).alias("difference"),
        growth_rate(value, previous).alias("growth"),
    )


def compute_annual_fundamentals(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Pivot the four metrics per company and year, and add standard financial ratios."""
    reported = get_reported_figures(facts, filings, company_selection(METRICS.values()))
    profits = col("profits")
    assets = col("assets")
    equity = col("stockholders_equity")
    return pivot_company_years(reported, METRICS).withColumns(
        {
            "return_on_assets": safe_ratio(profits, assets),
            "return_on_equity": safe_ratio(profits, equity),
            "equity_ratio": safe_ratio(equity, assets),
            "investment_rate": safe_ratio(col("capital_expenditures"), assets),
        }
    )


def compute_buyback_ratios(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute cumulative repurchases over cumulative profit for each year with repurchases."""
    tags = {"repurchases": REPURCHASES_TAG, "profits": PROFIT_TAG}
    reported = get_reported_figures(facts, filings, company_selection(tags.values()))
    cumulative_window = Window.partitionBy("cik").orderBy("year")
    running_totals = pivot_company_years(reported, tags).select(
        "cik",
        "year",
        "repurchases",
        F.sum("repurchases").over(cumulative_window).alias("total_repurchases"),
        F.sum("profits").over(cumulative_window).alias("total_profits"),
    )
    payout = safe_ratio(col("total_repurchases"), col("total_profits"))
    return running_totals.filter(isnotnull("repurchases")).withColumn("payout", payout)


def compute_quarterly_profits(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute quarterly and trailing twelve-month profit.

    Annual reports omit the fourth quarter, so it is ``derived`` as the full year minus the
    nine months that ended a quarter earlier.
    """

    def get_latest_value(quarters: int) -> Column:
        candidate = when(col("qtrs") == quarters, struct("filed", "adsh", "value"))
        return F.max(candidate)["value"]

    reported = get_reported_figures(facts, filings, _INTERIM_PROFITS, extra=["qtrs"])
    periods = (
        reported.filter(parse_date(col("ddate")).isNotNull())
        .groupBy("cik", expr("int(ddate div 100) AS period_month"))
        .agg(
            get_latest_value(1).alias("quarter"),
            get_latest_value(3).alias("nine_months"),
            get_latest_value(4).alias("full_year"),
        )
        .withColumn("month_no", expr("period_month div 100 * 12 + period_month % 100"))
    )
    quarter_window = Window.partitionBy("cik", col("month_no") % 3).orderBy("month_no")
    prior_nine_months = F.max("nine_months").over(quarter_window.rangeBetween(-3, -3))
    profit = coalesce("quarter", col("full_year") - prior_nine_months).cast(TOTAL_TYPE)
    profits = periods.withColumn("profit", profit).filter(isnotnull("profit"))

    trailing_window = quarter_window.rangeBetween(-9, 0)
    trailing_profit = when(
        count("*").over(trailing_window) == 4, F.sum("profit").over(trailing_window)
    )
    return profits.select(
        "cik",
        "period_month",
        "profit",
        isnull("quarter").alias("derived"),
        trailing_profit.alias("trailing_profit"),
    )


def find_loss_streaks(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find runs of consecutive loss years and flag those directly followed by a non-loss year."""
    yearly_profits = yearly_figures(
        get_reported_figures(facts, filings, company_selection([PROFIT_TAG]))
    )
    year_window = Window.partitionBy("cik").orderBy("year")
    has_next_year = lead("year").over(year_window).eqNullSafe(col("year") + 1)
    losses = yearly_profits.withColumn("has_next_year", has_next_year).filter(
        "value < 0"
    )
    runs = losses.withColumn("run", col("year") - row_number().over(year_window))
    return (
        runs.groupBy("cik", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("value").alias("total_loss"),
            every("has_next_year").alias("recovered"),
        )
        .drop("run")
    )


def compute_segment_shares(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute annual revenue shares for single-axis segments, such as business line or region.

    All members of an axis come from its latest filing, so a breakdown never mixes filings.
    """
    segments = col("segments")
    single_axis_facts = facts.filter(segments.rlike(_SINGLE_SEGMENT_PATTERN))
    parsed = get_reported_figures(
        single_axis_facts, filings, _SEGMENT_REVENUE, extra=["segments"]
    ).withColumns(
        {
            "axis": regexp_extract(segments, _SINGLE_SEGMENT_PATTERN, 1),
            "member": regexp_extract(segments, _SINGLE_SEGMENT_PATTERN, 2),
        }
    )
    axis_key = ["cik", "ddate", "axis"]
    breakdown_key = [*axis_key, "filed", "adsh"]
    members = max_per_key(parsed, [*axis_key, "member"], ["filed", "adsh", "value"])
    totals = members.groupBy(*breakdown_key).agg(F.sum("value").alias("total"))
    latest_totals = max_per_key(totals, axis_key, ["filed", "adsh", "total"])
    share = safe_ratio(col("value"), col("total")).alias("share")
    return join_group_summary(members, latest_totals, breakdown_key).select(
        *axis_key, "member", "value", share
    )
