"""Reports on how restatements and amendments change figures and totals."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    left,
    length,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from tallyhouse.operators.by_company import apply_per_company
from tallyhouse.operators.calendar import FIRST_DELIVERY_YEAR
from tallyhouse.operators.grouping import join_group_summary, max_per_key
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.metrics import TOTAL_KEY, with_year_and_industry, with_metric
from tallyhouse.operators.restatements import (
    FIGURE_KEY,
    PRECEDENCE,
    deduplicate_filings,
    first_reported,
    latest_figures,
)
from tallyhouse.operators.selection import (
    FILING_KEY,
    INDUSTRY_METRICS,
    eligible_facts,
    get_reported_figures,
    join_filings,
)
from tallyhouse.schemas import TOTAL_TYPE

_AMENDMENT_SUFFIX = "/A"
_DECEMBER_31 = 1231
_WITH_AMENDMENTS = replace(
    INDUSTRY_METRICS, forms=("10-K", "10-K/A"), keep_amended=True
)


def build_value_history(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with validity ranges based on filing dates."""
    return apply_per_company(facts, filings, _build_versions)


def _build_versions(reported: DataFrame) -> DataFrame:
    """Return one version row for each change in a figure's value.

    Deduplicating to one row per filing date first bounds the size of each window partition.
    """
    daily_values = max_per_key(reported, [*FIGURE_KEY, "filed"], ["adsh", "value"])
    figure_window = Window.partitionBy(*FIGURE_KEY).orderBy("filed")
    changes = daily_values.withColumn(
        "before", lag("value").over(figure_window)
    ).filter("NOT value <=> before")
    return changes.select(
        *FIGURE_KEY,
        row_number().over(figure_window).alias("version_no"),
        "value",
        "adsh",
        col("filed").alias("valid_from"),
        lead("filed").over(figure_window).alias("valid_to"),
    )


def find_restated_figures(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Find figures whose latest value differs from the original.

    Each change is classified as ``sign``, ``scale`` or ``revision``.
    """
    latest = latest_figures(
        get_reported_figures(facts, filings),
        F.min("filed").alias("first_filed"),
        first_reported("value").alias("original_value"),
    )
    original = col("original_value")
    value = col("value")
    change_type = (
        when(value == -original, "sign")
        .when((value == original * 1000) | (original == value * 1000), "scale")
        .otherwise("revision")
    )
    return latest.filter(value != original).select(
        *FIGURE_KEY,
        "first_filed",
        col("filed").alias("latest_filed"),
        original,
        value.alias("latest_value"),
        (value - original).cast(TOTAL_TYPE).alias("difference"),
        change_type.alias("kind"),
    )


def compute_restated_totals(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute each total from both the latest and the originally reported values."""
    reported = get_reported_figures(facts, filings, INDUSTRY_METRICS)
    latest = latest_figures(reported, first_reported("value").alias("original"))
    figures = with_metric(with_year_and_industry(latest, scheme))
    return figures.groupBy(*TOTAL_KEY).agg(
        F.sum("value").alias("value"),
        F.sum("original").alias("original_value"),
        count_if(col("value") != col("original")).alias("n_restated"),
    )


def reclassified_amounts(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Sum the amounts in each industry's total that were first filed under another industry."""
    reported = get_reported_figures(facts, filings, INDUSTRY_METRICS)
    latest = latest_figures(reported, first_reported("sic").alias("first_sic"))
    sic_changes = (
        latest.filter("sic != first_sic")
        .groupBy("tag", "ddate", "first_sic", "sic")
        .agg(F.sum("value").alias("value"), count("*").alias("n_figures"))
    )
    classified = scheme.classify(sic_changes, "first_sic").withColumnRenamed(
        "industry", "from_industry"
    )
    return (
        with_metric(with_year_and_industry(classified, scheme))
        .filter("industry != from_industry")
        .groupBy(*TOTAL_KEY, "from_industry")
        .agg(F.sum("value").alias("value"), F.sum("n_figures").alias("n_figures"))
    )


def compute_totals_as_of(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    last_year: int,
    first_year: int = FIRST_DELIVERY_YEAR,
) -> DataFrame:
    """Compute point-in-time totals as of each 31 December from ``first_year`` to ``last_year``.

    A figure is valid from the first year end on or after its filing date until it is superseded.
    To avoid replicating facts for every date, figures are summed per validity range and only the
    sums are exploded by year.
    """
    next_year_end = ceil((col("filed").cast("bigint") - _DECEMBER_31) / 10_000).cast(
        "int"
    )
    reported = get_reported_figures(facts, filings, INDUSTRY_METRICS).withColumn(
        "known_from", greatest(next_year_end, lit(first_year))
    )
    filed_by_cutoff = reported.filter(col("filed") <= last_year * 10_000 + _DECEMBER_31)
    latest = max_per_key(filed_by_cutoff, [*FIGURE_KEY, "known_from"], PRECEDENCE)

    figure_window = Window.partitionBy(*FIGURE_KEY).orderBy("known_from")
    known_until = lead("known_from", default=last_year + 1).over(figure_window) - 1
    figures = with_metric(
        with_year_and_industry(latest.withColumn("known_until", known_until), scheme)
    )
    range_totals = figures.groupBy(*TOTAL_KEY, "known_from", "known_until").agg(
        F.sum("value").alias("value")
    )
    yearly = range_totals.withColumn(
        "known_in", explode(sequence("known_from", "known_until"))
    )
    as_of = (col("known_in") * 10_000 + _DECEMBER_31).alias("as_of")
    return yearly.groupBy(as_of, *TOTAL_KEY).agg(F.sum("value").alias("value"))


def compute_amended_totals(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute each total under the standard rule and with amended reports and amendments included.

    A single aggregation selects each figure's latest value under both rules.
    """
    eligible_filings = filings.filter(_WITH_AMENDMENTS.accepts_filing()).select(
        *FILING_KEY,
        "cik",
        "sic",
        "filed",
        INDUSTRY_METRICS.accepts_filing().alias("is_standard"),
    )
    candidate = struct(*PRECEDENCE)
    latest = (
        join_filings(eligible_facts(facts, INDUSTRY_METRICS), eligible_filings)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.max(when(col("is_standard"), candidate)).alias("standard_value"),
            F.max(candidate).alias("amended_value"),
        )
    )
    rules = ["standard_value", "amended_value"]
    per_rule = latest.unpivot(FIGURE_KEY, rules, "rule", "winner").filter(
        isnotnull("winner")
    )
    figures = with_metric(
        with_year_and_industry(
            per_rule.select("tag", "ddate", "rule", "winner.*"), scheme
        )
    )
    return figures.groupBy(*TOTAL_KEY).agg(
        *(F.sum(when(col("rule") == rule, col("value"))).alias(rule) for rule in rules)
    )


def link_amendments(filings: DataFrame) -> DataFrame:
    """Link each amendment to the latest matching report filed on or before its filing date.

    Reports match on company, period and form. The as-of join uses a window over filing dates to
    avoid pairing every amendment with every report: each filing emits a candidate row under its
    own form, and each amendment also emits a lookup row under the form it amends.
    """
    form = col("form")
    amended_form = when(
        form.endswith(_AMENDMENT_SUFFIX),
        left(form, length(form) - len(_AMENDMENT_SUFFIX)),
    )
    deduplicated = deduplicate_filings(
        filings, "cik", "form", "period", "filed", "prevrpt"
    )
    annotated = deduplicated.withColumn("amends", amended_form)

    report = struct("filed", "adsh", "prevrpt")
    stacked = annotated.filter(isnotnull("period")).select(
        "cik",
        "period",
        "filed",
        stack(lit(2), form, report, col("amends")).alias("amends", "report"),
    )
    join_key = ["cik", "period", "amends", "filed"]
    daily_latest = (
        stacked.filter(isnotnull("amends"))
        .groupBy(*join_key)
        .agg(F.max("report").alias("best"))
    )
    as_of_window = Window.partitionBy("cik", "period", "amends").orderBy("filed")
    originals = daily_latest.select(
        *join_key, F.max("best").over(as_of_window).alias("original")
    )

    return join_group_summary(
        annotated.filter(isnotnull("amends")), originals, join_key, "left"
    ).selectExpr(
        "adsh",
        "cik",
        "form",
        "filed",
        "original.adsh AS original_adsh",
        "original.filed AS original_filed",
        "original.prevrpt != 0 AS original_flagged",
    )
