"""Detect outlier annual reports that should be reviewed before totals are published."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    hypot,
    isnull,
    lit,
    log1p,
    median,
    percentile,
    signum,
    struct,
    when,
)

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.selection import (
    eligible_filings,
    company_selection,
    get_reported_figures,
)
from tallyhouse.schemas import (
    ASSETS_TAG,
    CAPEX_TAG,
    EQUITY_TAG,
    PROFIT_TAG,
    REVENUE_TAG,
)
from tallyhouse.storage.scratch import materialize

_TAGS = {
    "assets": ASSETS_TAG,
    "revenue": REVENUE_TAG,
    "profits": PROFIT_TAG,
    "equity": EQUITY_TAG,
    "capex": CAPEX_TAG,
}
# Amounts that are normalized by assets, mapped to the names of the resulting ratios.
_RATIOS = {
    "profits": "return_on_assets",
    "equity": "equity_ratio",
    "capex": "capex_ratio",
}
_REPORT_KEY = ["adsh", "cik"]

# With fewer observations, the median cannot identify which one is the outlier.
_MIN_HISTORY = 3
# Lower bound on the spread, so that small changes in a low-variance group are not flagged.
_MIN_SPREAD = 0.1
# Half the interquartile range of a normal distribution, in standard deviations.
_QUARTILE_DEVIATION = 0.6745


def rank_outlier_reports(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Rank all unamended annual reports by outlier score, with the highest at ``review_rank`` 1.

    The measures cover each figure that can contribute to a total, for every period end in the
    report (including restated ones), plus how far the period end falls after the filing date.
    They use a signed log scale, so a sign error or a 1,000x scale error stands out.

    ``history_z`` and ``industry_z`` are robust z-scores against the company median and the
    industry median. ``score`` is their Euclidean norm. Each report is returned with its
    highest-scoring ``measure`` and the corresponding ``ddate``. Reports with no figures score 0.
    """
    by_report = eligible_filings(filings).groupBy(*_REPORT_KEY)
    reports = scheme.classify(
        by_report.agg(F.max("filed").alias("filed"), F.max("sic").alias("sic"))
    )
    measurements = _build_measurements(facts, filings).join(
        reports.select(*_REPORT_KEY, "industry"), _REPORT_KEY
    )
    measurements = materialize(measurements, "readings")

    company_keys = ["cik", "measure"]
    company_median = when(count("*") >= _MIN_HISTORY, median("reading"))
    deviations = join_group_summary(
        measurements,
        measurements.groupBy(*company_keys).agg(company_median.alias("usual")),
        company_keys,
    ).withColumn("change", col("reading") - col("usual"))

    industry_keys = ["industry", "measure"]
    industry_stats = deviations.groupBy(*industry_keys).agg(
        percentile("reading", [0.25, 0.5, 0.75]).alias("quartiles"),
        median(F.abs("change")).alias("usual_change"),
    )
    q1, industry_median, q3 = (col("quartiles")[index] for index in range(3))
    history_z = _robust_z_score(col("change"), col("usual_change"))
    industry_z = _robust_z_score(col("reading") - industry_median, (q3 - q1) / 2)
    finding = struct(
        hypot(coalesce(history_z, lit(0.0)), industry_z).alias("score"),
        "measure",
        "ddate",
        history_z.alias("history_z"),
        industry_z.alias("industry_z"),
    )
    top_findings = (
        join_group_summary(deviations, industry_stats, industry_keys)
        .groupBy(*_REPORT_KEY)
        .agg(F.max(finding).alias("finding"))
    )
    findings = reports.join(top_findings, _REPORT_KEY, "left")
    scored = findings.select(*_REPORT_KEY, "filed", "industry", "finding.*").fillna(
        {"score": 0.0}
    )

    ranked = with_position(scored, [], [desc("score"), "adsh", "cik"])
    return ranked.select(col("position").alias("review_rank"), *scored.columns)


def _build_measurements(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Return one row per report, period end and measure, using the max amount for duplicate keys.

    Measurements are rounded to two decimals. This keeps cardinality low, so an exact median needs
    only a small histogram regardless of group size.
    """
    amounts = (
        F.max(when(col("tag") == t, col("value"))).alias(n) for n, t in _TAGS.items()
    )
    reported = get_reported_figures(facts, filings, company_selection(_TAGS.values()))
    periods = reported.groupBy(*_REPORT_KEY, "ddate").agg(
        F.max("filed").alias("filed"), *amounts
    )

    # Reports cover more years of flows than balances, so fall back to the report's latest assets.
    assets = when(col("assets") > 0, col("assets"))
    dated_assets = when(assets.isNotNull(), struct("ddate", "assets"))
    asset_base = coalesce(
        assets, F.max(dated_assets).over(Window.partitionBy(*_REPORT_KEY))["assets"]
    )
    measures = {
        "assets": col("assets"),
        "revenue": col("revenue"),
        "days_after_filing": greatest(
            _approx_day_number("ddate") - _approx_day_number("filed"), lit(0)
        ),
    }
    for amount_col, ratio_name in _RATIOS.items():
        measures[ratio_name] = safe_ratio(col(amount_col), col("size")) * 10
        measures[amount_col] = when(isnull("size"), F.abs(amount_col))
    scaled_cols = (
        F.round(_signed_log(value), 2).alias(name) for name, value in measures.items()
    )
    wide_df = periods.withColumn("size", asset_base).select(
        *_REPORT_KEY, "ddate", *scaled_cols
    )
    return wide_df.unpivot([*_REPORT_KEY, "ddate"], None, "measure", "reading").dropna(
        subset="reading"
    )


def _approx_day_number(column: str) -> Column:
    """Convert a yyyyMMdd integer, which may be an invalid date, to an approximate day number."""
    return expr(
        f"{column} div 10000 * 365 + {column} div 100 % 100 * 30 + {column} % 100"
    )


def _robust_z_score(deviation: Column, quartile_deviation: Column) -> Column:
    return deviation / greatest(
        quartile_deviation / _QUARTILE_DEVIATION, lit(_MIN_SPREAD)
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))
