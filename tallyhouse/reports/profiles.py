"""Data profiling across all facts: tag usage, key cardinality and value distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import period_year
from tallyhouse.functions.quarters import batch_year
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.restatements import FIGURE_KEY
from tallyhouse.operators.selection import get_reported_figures
from tallyhouse.schemas import AMOUNT_TYPE, TOTAL_TYPE
from tallyhouse.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_DISTINCT_COUNT_KEYS = {"n_companies": ["cik"], "n_tags": ["tag"], "n_keys": FIGURE_KEY}

_AMOUNT_GROUP_KEY = ["tag", "uom"]
# A quantile's rank error is at most 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Below this limit an amount with four decimals has at most 15 digits, which a double preserves.
_DOUBLE_PRECISION_LIMIT = 10**11

# With this many counters a tag's count is off by less than 0.03% of the year's rows.
_MAX_TRACKED_TAGS = 10_000


def rank_tags(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Rank tags within each year by the number and share of companies reporting them."""
    reported = get_reported_figures(facts, filings).withColumn(
        "year", period_year(col("ddate"))
    )
    counts = reported.groupingSets([["year", "tag"], ["year"]], "year", "tag").agg(
        count_distinct("cik").alias("n_companies"),
        (grouping("tag") == 0).alias("is_tag"),
    )
    counts = materialize(counts, "tag-counts")

    # Tag cardinality is unbounded but there are few distinct counts, so rank the counts instead.
    histogram = counts.groupBy("year", "n_companies").agg(
        count_if("is_tag").alias("n_tags")
    )
    rank_window = Window.partitionBy("year").orderBy(desc("n_companies"))
    ranks = histogram.select(
        "year",
        "n_companies",
        (col("n_companies") / F.max("n_companies").over(rank_window)).alias("share"),
        (F.sum("n_tags").over(rank_window) - col("n_tags") + 1)
        .cast("int")
        .alias("usage_rank"),
    )
    return join_group_summary(
        counts.filter("is_tag"), ranks, ["year", "n_companies"]
    ).drop("is_tag")


def estimate_key_counts(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct companies, tags and keys, per batch and for ``all``.

    Only fixed-size HyperLogLog sketches are shuffled, and the overall row is their union.
    """
    sketches = (
        get_reported_figures(facts, filings)
        .groupBy("batch")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION).alias(name)
                for name, columns in _DISTINCT_COUNT_KEYS.items()
            ),
        )
    )
    overall = sketches.agg(
        lit("all").alias("batch"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_KEYS),
    )
    estimates = {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNT_KEYS}
    return sketches.unionByName(overall).withColumns(estimates)


def estimate_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of consolidated amounts per tag and unit.

    Each estimate is an actual reported amount. The sketch uses doubles, so only groups with an
    amount that exceeds double precision need a second pass.
    """
    amounts = facts.filter("value IS NOT NULL AND segments IS NULL AND coreg IS NULL")
    value = col("value")
    as_double = value.cast("double")
    loses_precision = (F.abs(as_double) >= _DOUBLE_PRECISION_LIMIT) & (
        as_double.cast(TOTAL_TYPE) != value
    )
    approx_quantiles = percentile_approx(
        as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregated = amounts.groupBy(*_AMOUNT_GROUP_KEY).agg(
        count("*").alias("n_values"),
        *(
            approx_quantiles[index].cast(TOTAL_TYPE).alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
        bool_or(loses_precision).alias("lost_digits"),
    )
    estimates = materialize(aggregated, "quantiles")
    max_magnitude = greatest(*map(F.abs, _QUANTILES))
    needs_refinement = col("lost_digits") & (max_magnitude >= _DOUBLE_PRECISION_LIMIT)
    if not estimates.filter(needs_refinement).isEmpty():
        refined = _refine_quantile_precision(
            amounts, estimates.filter(needs_refinement)
        )
        estimates = (
            estimates.filter(~needs_refinement).drop("lost_digits").unionByName(refined)
        )
    quantiles = (col(name).cast(AMOUNT_TYPE) for name in _QUANTILES)
    return estimates.select(*_AMOUNT_GROUP_KEY, "n_values", *quantiles)


def _refine_quantile_precision(amounts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Recover lost precision by recomputing each quantile on offsets from its initial estimate.

    Offsets near zero convert to doubles without losing digits.
    """
    value = col("value")

    def refine_quantile(name: str, probability: float) -> Column:
        approx_offset = value.cast("double") - col(name).cast("double")
        is_near = F.abs(approx_offset) < _DOUBLE_PRECISION_LIMIT / 2
        offset = when(is_near, (value - col(name)).cast("double")).otherwise(
            approx_offset
        )
        correction = percentile_approx(offset, probability, _QUANTILE_ACCURACY).cast(
            TOTAL_TYPE
        )
        corrected = first(name) + correction
        nearby_value = when(is_near, value)
        return least(
            greatest(corrected, F.min(nearby_value)), F.max(nearby_value)
        ).alias(name)

    grouped = amounts.join(estimates, _AMOUNT_GROUP_KEY).groupBy(
        *_AMOUNT_GROUP_KEY, "n_values"
    )
    return grouped.agg(
        *(
            refine_quantile(name, probability)
            for name, probability in _QUANTILES.items()
        )
    )


def estimate_frequent_tags(facts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Estimate counts for tags that make up roughly ``min_share`` or more of a batch year's rows.

    A fixed-size sketch per task and year avoids shuffling the long tail of rare tags. By default,
    every tag at or above 0.5% is included, and none below 0.4%.
    """
    top_k = min(int(1 / min_share) + 1, _MAX_TRACKED_TAGS)
    yearly_top_tags = facts.groupBy(
        batch_year(col("batch")).alias("delivery_year")
    ).agg(
        expr(f"approx_top_k(tag, {top_k}, {_MAX_TRACKED_TAGS}) AS top"),
        count("*").alias("n_total"),
    )
    tag_counts = yearly_top_tags.select(
        "delivery_year", inline("top").alias("tag", "n_facts"), "n_total"
    )
    return tag_counts.filter(col("n_facts") >= col("n_total") * min_share)
