"""Predict a company's industry from its reported figures using multinomial naive Bayes.

The tag vocabulary grows with the data, so the model is kept in a DataFrame and applied with a
join. Only a few statistics per industry are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    log10,
    struct,
    when,
)

from tallyhouse.operators.grouping import join_group_summary, max_per_key
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.selection import get_reported_figures
from tallyhouse.schemas import ASSETS_TAG
from tallyhouse.storage.scratch import materialize

_SMOOTHING = 0.1
# Sum log weights as fixed-point integers so that summation order cannot flip a near tie.
_FIXED_POINT_SCALE = 1_000_000


def predict_industries(
    facts: DataFrame,
    filings: DataFrame,
    scheme: IndustryScheme,
    held_out: Column | None = None,
) -> DataFrame:
    """Return ``(cik, known_industry, predicted_industry)`` for companies outside the training set.

    These are the companies that never reported an industry code, plus those whose ``cik`` matches
    ``held_out``, which are used to measure accuracy. Held-out codes do not affect the model.
    """
    is_training = isnotnull("known_industry")
    if held_out is not None:
        is_training &= ~held_out
    labelled = join_group_summary(
        _build_company_features(facts, filings),
        _get_known_industries(filings, scheme),
        ["cik"],
        "left",
    )
    features = materialize(labelled, "traits")
    training_df = features.filter(is_training)
    scoring_df = features.filter(~is_training)

    industry_counts = training_df.rollup("known_industry").agg(
        count_distinct("cik").alias("n_companies"),
        count("*").alias("n_traits"),
        count_distinct("trait").alias("n_distinct"),
    )
    industry_stats = {row.known_industry: row for row in industry_counts.collect()}
    if not industry_stats:
        null_prediction = lit(None).cast("string").alias("predicted_industry")
        return scoring_df.select("cik", "known_industry", null_prediction).distinct()
    vocab_size = industry_stats.pop(None).n_distinct

    log_likelihoods, scores = [], []
    for index, (industry, counts) in enumerate(sorted(industry_stats.items())):
        smoothed_count = count_if(col("known_industry") == industry) + _SMOOTHING
        likelihood = smoothed_count / (counts.n_traits + _SMOOTHING * vocab_size)
        log_likelihoods.append(floor(log(likelihood) * _FIXED_POINT_SCALE))
        log_prior = int(math.log(counts.n_companies) * _FIXED_POINT_SCALE)
        score = expr(f"{log_prior} + coalesce(sum(weights[{index}]), 0) AS score")
        scores.append(struct(score, lit(industry).alias("industry")))

    model = training_df.groupBy("trait").agg(array(*log_likelihoods).alias("weights"))
    return (
        join_group_summary(scoring_df, model, ["trait"], "left")
        .groupBy("cik", "known_industry")
        .agg(array_max(array(*scores))["industry"].alias("predicted_industry"))
    )


def _build_company_features(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Build each company's features: reported tags, always-negative tags and asset size bucket."""
    reported = get_reported_figures(facts, filings)
    max_values = reported.groupBy("cik", "tag").agg(F.max("value").alias("top"))
    tag, max_value = col("tag"), col("top")
    negative_tag = when(max_value < 0, concat(lit("negative:"), tag))
    size_bucket = when(tag == ASSETS_TAG, concat(lit("size:"), floor(log10(max_value))))
    features = array_compact(array(concat(lit("tag:"), tag), negative_tag, size_bucket))
    return max_values.select("cik", explode(features).alias("trait"))


def _get_known_industries(filings: DataFrame, scheme: IndustryScheme) -> DataFrame:
    filings_with_sic = filings.filter(isnotnull("sic"))
    latest = max_per_key(filings_with_sic, ["cik"], ["filed", "adsh", "batch", "sic"])
    return scheme.classify(latest).selectExpr("cik", "industry AS known_industry")
