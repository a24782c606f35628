"""Cluster company-years by their reported financials rather than their industry codes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tallyhouse.functions.numbers import clip, safe_ratio
from tallyhouse.operators.restatements import pivot_company_years
from tallyhouse.operators.selection import company_selection, get_reported_figures
from tallyhouse.schemas import ASSETS_TAG, EQUITY_TAG, PROFIT_TAG
from tallyhouse.storage.scratch import materialize

_TAGS = {"profits": PROFIT_TAG, "assets": ASSETS_TAG, "equity": EQUITY_TAG}
_FEATURE_COLUMNS = ["size", "earning", "equity_share"]
_MIN_TASKS = 8
_ROWS_PER_TASK = 250_000
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def cluster_profiles(
    facts: DataFrame, filings: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return ``(cik, year, cluster_id)`` using k-means on standardised size, ROA and equity ratio."""
    features_df = materialize(_build_features(facts, filings), "profiles")
    stats = features_df.agg(
        count("*").alias("n"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _FEATURE_COLUMNS),
    ).first()
    if not stats.n:
        return features_df.select("cik", "year", lit(0).alias("cluster_id"))

    standardised = []
    for name in _FEATURE_COLUMNS:
        mean, stddev = stats[name]
        standardised.append((col(name) - mean) / stddev if stddev else lit(0.0))

    # Initial centroids are sampled by position, so partition and sort for reproducible results.
    n_partitions = max(_MIN_TASKS, math.ceil(stats.n / _ROWS_PER_TASK))
    partitioned_df = features_df.repartition(n_partitions, "cik", "year")
    vectors_df = partitioned_df.sortWithinPartitions("cik", "year").select(
        "cik", "year", array_to_vector(array(*standardised)).alias("features")
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_clusters, seed=seed, tol=_TOLERANCE, solver="row").fit(
        vectors_df
    )
    return model.transform(vectors_df).selectExpr(
        "cik", "year", "prediction AS cluster_id"
    )


def _build_features(facts: DataFrame, filings: DataFrame) -> DataFrame:
    reported_df = get_reported_figures(
        facts, filings, company_selection(_TAGS.values())
    )
    assets = col("assets")
    features_df = pivot_company_years(reported_df, _TAGS).select(
        "cik",
        "year",
        log(assets).alias("size"),
        clip(safe_ratio(col("profits"), assets)).alias("earning"),
        clip(safe_ratio(col("equity"), assets)).alias("equity_share"),
    )
    return features_df.dropna(subset=_FEATURE_COLUMNS)
