"""Estimate capital expenditure for companies that do not report it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log, median, when

from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.restatements import pivot_company_years
from tallyhouse.operators.selection import industry_selection, get_reported_figures
from tallyhouse.schemas import ASSETS_TAG, CAPEX_TAG
from tallyhouse.storage.scratch import materialize

# Peer groups from broadest to narrowest. Each level refines the estimate of the previous ones.
_PEER_GROUPS = (["industry"], ["industry", "year"], ["cik"])
# A group with this many observations has its median residual shrunk by half.
_SHRINKAGE_PSEUDOCOUNTS = (1, 10, 1)


def estimate_capex(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    held_out: Column | None = None,
) -> DataFrame:
    """Return ``reported`` capex and an ``estimate`` for each company-year with positive assets.

    The capex-to-assets ratio is fairly stable within an industry. The estimate starts from the
    global median ratio and is adjusted by the median residual per industry, then per
    industry-year, then per company. Using medians of logs makes it robust to sign and scale
    errors. Capex reported by ``held_out`` companies is excluded from the fit. If there is no
    training data, the estimate is 0.
    """
    tags = {"assets": ASSETS_TAG, "reported": CAPEX_TAG}
    reported = get_reported_figures(facts, filings, industry_selection(tags.values()))
    company_years = pivot_company_years(reported, tags, sic_from=ASSETS_TAG).filter(
        "assets > 0"
    )
    observed = log(safe_ratio(col("reported"), col("assets")))
    if held_out is not None:
        observed = when(~held_out, observed)
    df = materialize(
        scheme.classify(company_years).withColumn("observed", observed), "investment"
    )

    df = df.withColumn("log_share", lit(df.agg(_median("observed")).first()[0]) + 0.0)
    for peer_keys, pseudocount in zip(_PEER_GROUPS, _SHRINKAGE_PSEUDOCOUNTS):
        shrinkage_weight = count("observed") / (count("observed") + pseudocount)
        correction = shrinkage_weight * _median(col("observed") - col("log_share"))
        corrections = materialize(
            df.groupBy(*peer_keys).agg(correction.alias("miss")), "peer-misses"
        )
        corrected = col("log_share") + coalesce("miss", lit(0))
        df = (
            join_group_summary(df, corrections, peer_keys)
            .withColumn("log_share", corrected)
            .drop("miss")
        )

    estimate = coalesce(exp("log_share") * col("assets"), lit(0.0))
    return df.select("cik", "year", "industry", "reported", estimate.alias("estimate"))


def _median(column: Column | str) -> Column:
    """Compute the median after rounding to three decimals, which keeps group histograms small."""
    return median(F.round(column, 3))
