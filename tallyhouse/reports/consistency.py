"""Data quality checks on resolved figures and the totals aggregated from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
)

from tallyhouse.functions.numbers import sum_where
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.membership import prefilter_by_keys, semi_join
from tallyhouse.operators.metrics import (
    TOTAL_KEY,
    with_year_and_industry,
    metric_figures,
)
from tallyhouse.operators.restatements import FIGURE_KEY, latest_figures
from tallyhouse.operators.selection import (
    FILING_KEY,
    Selection,
    eligible_facts,
    eligible_filings,
    company_selection,
    get_reported_figures,
    get_prefiltered_figures,
)
from tallyhouse.operators.sizing import with_lookup_join_hint, repartition_by_size
from tallyhouse.reports.filers import find_company_families
from tallyhouse.schemas import (
    ASSETS_TAG,
    EQUITY_TAG,
    LIABILITIES_TAG,
    METRICS,
    TOTAL_TYPE,
)
from tallyhouse.storage.scratch import materialize

_BALANCE_SHEET_TAGS = {
    "assets": ASSETS_TAG,
    "liabilities": LIABILITIES_TAG,
    "equity": EQUITY_TAG,
}


def check_figure_key(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Check uniqueness of (cik, tag, ddate) before and after restatements are resolved.

    Stage ``joined`` counts every matching pair of fact and filing rows. Duplicate filings are
    collapsed into a weight, so the pairs are counted without join fan-out.
    """
    selected_filings = eligible_filings(filings)
    weighted_filings = selected_filings.groupBy(*selected_filings.columns).agg(
        count("*").alias("copies")
    )
    joined = eligible_facts(facts).join(
        with_lookup_join_hint(weighted_filings), FILING_KEY
    )
    repartitioned = repartition_by_size(joined, FIGURE_KEY, like=facts)
    latest = latest_figures(repartitioned, F.sum("copies").alias("n_pairs"))
    key_counts = latest.groupBy(*FIGURE_KEY).agg(
        F.sum("n_pairs").alias("n_pairs"), count("*").alias("n_winners")
    )
    counts = key_counts.selectExpr(
        "coalesce(sum(n_pairs), 0) AS joined",
        "coalesce(sum(n_winners), 0) AS latest",
        "count(*) AS n_keys",
    )
    stages = counts.unpivot("n_keys", ["joined", "latest"], "stage", "n_rows")
    return stages.selectExpr(
        "stage", "n_rows", "n_keys", "n_rows = n_keys AS is_unique"
    )


def find_ambiguous_figures(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find figures with conflicting values on their latest filing date, which need a tie-break."""
    filing_date_key = [*FIGURE_KEY, "filed"]
    reported = get_prefiltered_figures(facts, filings)
    # Exact distinct counts are costly, so a cheap pass first finds the few keys that need them.
    highest, lowest = (
        F.max(struct("filed", (col("value") * sign).alias("v"))) for sign in (1, -1)
    )
    extremes = reported.groupBy(*FIGURE_KEY).agg(
        highest.alias("high"), lowest.alias("low")
    )
    conflicts = extremes.filter("high.v != -low.v").select(*FIGURE_KEY, "high.filed")
    conflicts = materialize(conflicts, "contested")
    # Limit the second pass to the companies and filing dates with conflicts.
    candidates = get_prefiltered_figures(
        facts, semi_join(filings, conflicts, ["cik", "filed"])
    )
    return (
        join_group_summary(
            prefilter_by_keys(candidates, conflicts, filing_date_key),
            conflicts,
            filing_date_key,
            "left_semi",
        )
        .groupBy(*filing_date_key)
        .agg(
            count_distinct("adsh").alias("n_filings"),
            count_distinct("value").alias("n_values"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
    )


def find_balance_sheet_mismatches(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find balance sheets whose latest assets do not exactly equal liabilities plus equity.

    ``same_filing`` is false where a partial restatement has mixed figures from several filings.
    """
    reported = get_reported_figures(
        facts, filings, company_selection(_BALANCE_SHEET_TAGS.values())
    )
    candidate = struct("filed", "adsh", "value")
    latest = reported.groupBy("cik", "ddate").agg(
        *(
            F.max(when(col("tag") == tag, candidate)).alias(name)
            for name, tag in _BALANCE_SHEET_TAGS.items()
        )
    )
    balance_sheets = latest.select(
        "cik",
        "ddate",
        *(col(f"{name}.value").alias(name) for name in _BALANCE_SHEET_TAGS),
        expr("assets.value - liabilities.value - equity.value")
        .cast(TOTAL_TYPE)
        .alias("gap"),
        expr(
            "assets.adsh = liabilities.adsh AND assets.adsh = equity.adsh AS same_filing"
        ),
    )
    return balance_sheets.filter("gap != 0")


def compute_double_counting(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Split each total between companies' last period end of the year and any earlier ones."""
    last_period = F.max("ddate").over(Window.partitionBy("cik", "metric", "year"))
    figures = metric_figures(facts, filings, scheme)
    flagged = figures.withColumn("is_extra", col("ddate") < last_period)
    is_extra = col("is_extra")
    value = col("value")
    return flagged.groupBy(*TOTAL_KEY).agg(
        F.sum(value).alias("value"),
        sum_where(~is_extra, value).alias("single_value"),
        sum_where(is_extra, value).alias("extra_value"),
        count_if(is_extra).alias("n_extra"),
    )


def compute_family_overlap(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute how much of each total may be double counted across related companies.

    For each family, year and metric, the company with the largest absolute figure is treated as
    the parent, with ties broken by lowest cik. ``related_value`` sums the other members' figures.
    """
    family_members = (
        find_company_families(filings)
        .filter("family_size > 1")
        .select("cik", "family_id")
    )
    figures = join_group_summary(
        metric_figures(facts, filings, scheme), family_members, ["cik"], "left"
    )
    # Standalone companies share a null member key, so they are aggregated early as one group.
    member = when(isnotnull("family_id"), col("cik")).alias("member")
    amounts = figures.groupBy(*TOTAL_KEY, "family_id", member).agg(
        F.sum("value").alias("value"), F.max(F.abs("value")).alias("size")
    )
    amounts = materialize(amounts, "family-amounts")

    family_key = ["family_id", "year", "metric"]
    largest_member = F.min(struct(-col("size"), "member"))["member"]
    parents = amounts.groupBy(*family_key).agg(largest_member.alias("parent"))
    is_related = col("member") != col("parent")
    return (
        join_group_summary(amounts, parents, family_key)
        .groupBy(*TOTAL_KEY)
        .agg(
            F.sum("value").alias("value"),
            sum_where(is_related, col("value")).alias("related_value"),
            count_if(is_related).alias("n_related"),
        )
    )


def compute_coverage(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    metrics: Mapping[str, str] = METRICS,
) -> DataFrame:
    """Compute the share of companies reporting each metric, per year and industry.

    The denominator is the number of companies that report any figure in that year and industry.
    """
    latest = latest_figures(
        get_reported_figures(facts, filings, Selection(require_sic=True))
    )
    companies = (
        with_year_and_industry(latest, scheme)
        .groupBy("year", "industry", "cik")
        .agg(*(bool_or(col("tag") == tag).alias(name) for name, tag in metrics.items()))
    )
    counts = companies.groupBy("year", "industry").agg(
        count("*").alias("n_companies"),
        *(count_if(name).alias(name) for name in metrics),
    )
    unpivoted = counts.unpivot(
        ["year", "industry", "n_companies"], None, "metric", "n_reporting"
    )
    return unpivoted.selectExpr(
        *TOTAL_KEY,
        "n_companies",
        "n_reporting",
        "n_reporting / n_companies AS coverage",
    )
