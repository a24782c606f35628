"""Reports built from filings alone: company directory, industry history, delays and families."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    split,
    struct,
    when,
    year,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import quantile_position
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.ordering import number_consecutive_runs
from tallyhouse.operators.restatements import deduplicate_filings
from tallyhouse.operators.selection import ALL_TAGS

_CIK_PATTERN = r"\A[0-9]{1,18}\z"


def build_company_directory(filings: DataFrame, scheme: IndustryScheme) -> DataFrame:
    """Build one record per company with its latest name and latest non-null SIC code."""
    unique_filings = deduplicate_filings(
        filings, "cik", "name", "sic", "form", "filed", "prevrpt"
    )
    sic_candidate = when(isnotnull("sic"), struct("filed", "adsh", "sic"))
    companies = unique_filings.groupBy("cik").agg(
        F.max(struct("filed", "adsh", "name"))["name"].alias("name"),
        F.max(sic_candidate)["sic"].alias("sic"),
        F.min("filed").alias("first_filed"),
        F.max("filed").alias("last_filed"),
        count("*").alias("n_filings"),
        count_if(ALL_TAGS.accepts_filing()).alias("n_annual_reports"),
    )
    activity_columns = ["first_filed", "last_filed", "n_filings", "n_annual_reports"]
    return scheme.classify(companies).select(
        "cik", "name", "sic", "industry", *activity_columns
    )


def build_industry_history(filings: DataFrame, scheme: IndustryScheme) -> DataFrame:
    """Build an SCD Type 2 history from each company's consecutive filings in the same industry."""
    filings_with_sic = deduplicate_filings(filings, "cik", "sic", "filed").filter(
        isnotnull("sic")
    )
    classified = scheme.classify(filings_with_sic).drop("sic")
    agg_exprs = (F.min("filed").alias("filed"), count("*").alias("n"))
    runs = number_consecutive_runs(
        classified, ["cik"], ["filed", "adsh"], "industry", *agg_exprs
    )

    # Replicate each run to its adjacent intervals to avoid a window partitioned by company.
    exploded = runs.withColumn("distance", explode(lit([-1, 0, 1])))
    interval_no = (col("run_no") - col("distance")).cast("int").alias("spell_no")

    def get_value_at_offset(offset: int, column: str) -> Column:
        return F.min(when(col("distance") == offset, col(column)))

    intervals = exploded.groupBy("cik", interval_no).agg(
        get_value_at_offset(0, "industry").alias("industry"),
        get_value_at_offset(-1, "industry").alias("previous_industry"),
        get_value_at_offset(0, "filed").alias("valid_from"),
        get_value_at_offset(1, "filed").alias("valid_to"),
        expr("sum(n) FILTER (WHERE distance = 0) AS n_filings"),
    )
    return intervals.filter("n_filings > 0")


def compute_annual_report_delays(
    filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum filing delay per year and industry.

    Quantiles come from a histogram of delays, which stays small because delays are whole days.
    """
    unique_filings = deduplicate_filings(filings, "sic", "form", "period", "filed")
    period_end = parse_date(col("period"))
    delays = unique_filings.filter(col("form") == "10-K").select(
        "sic",
        year(period_end).alias("year"),
        datediff(parse_date(col("filed")), period_end).alias("days"),
    )
    histogram = (
        scheme.classify(delays.filter(isnotnull("days")))
        .groupBy("year", "industry", "days")
        .agg(count("*").alias("n"))
    )
    group_window = Window.partitionBy("year", "industry")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("days")),
            "n_filings": F.sum("n").over(group_window),
        }
    )

    def compute_quantile(percent: int) -> Column:
        reaches_quantile = col("reached") >= quantile_position(
            percent, col("n_filings")
        )
        return F.min(when(reaches_quantile, col("days")))

    return cumulative.groupBy("year", "industry", "n_filings").agg(
        compute_quantile(50).alias("median_days"),
        compute_quantile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def find_company_families(filings: DataFrame) -> DataFrame:
    """Group filers and co-registrants into families: connected components of joint filings."""
    tokens = filings.select("cik", explode(split("aciks", " ")).alias("piece"))
    edges = tokens.filter(col("piece").rlike(_CIK_PATTERN)).select(
        "cik", col("piece").try_cast("bigint").alias("partner")
    )
    occurrences = filings.selectExpr("cik", "true AS is_filer").unionByName(
        edges.selectExpr("partner AS cik", "false AS is_filer")
    )
    companies = occurrences.groupBy("cik").agg(bool_or("is_filer").alias("is_filer"))

    components = connected_components(edges, "cik", "partner").withColumnRenamed(
        "node", "cik"
    )
    family_sizes = components.groupBy(col("component").alias("family_id")).agg(
        (count("*") + 1).alias("family_size")
    )
    members = companies.join(components, "cik", "left").withColumn(
        "family_id", coalesce("component", "cik")
    )
    return join_group_summary(members, family_sizes, ["family_id"], "left").selectExpr(
        "cik", "family_id", "coalesce(family_size, 1) AS family_size", "is_filer"
    )
