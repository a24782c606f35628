"""Peer comparisons between companies in the same industry and year.

Industry sizes can be heavily skewed. Results are exact, but no peer group is ever sorted in a
single task; see ``operators.ordering``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import quantile_position
from tallyhouse.operators.grouping import join_group_summary, top_n_per_key
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.metrics import (
    TOTAL_KEY,
    asset_returns,
    with_metric,
    yearly_by_industry,
)
from tallyhouse.operators.ordering import with_cumulative_count, with_position
from tallyhouse.schemas import ASSETS_TAG, METRICS, TOTAL_TYPE
from tallyhouse.storage.scratch import materialize

PEER_GROUP_KEY = ["year", "industry"]


def compute_peer_percentiles(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute each yearly figure's percentile: the share of its peer group at or below it.

    The peer group includes the company itself.
    """
    columns = ["cik", "year", "metric", "industry", "value"]
    figures = with_metric(yearly_by_industry(facts, filings, scheme, METRICS.values()))
    ranked = with_cumulative_count(
        figures.select(*columns), TOTAL_KEY, "value", ["cik"]
    )
    return ranked.selectExpr(
        *columns, "group_size AS n_peers", "n_at_most / group_size AS percentile"
    )


def compute_roa_quartiles(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Compute exact quartiles of return on assets for each peer group."""
    returns = asset_returns(facts, filings, scheme)
    ranked = with_position(returns, PEER_GROUP_KEY, ["return_on_assets", "cik"])
    position = col("position")
    group_size = col("group_size")
    value = col("return_on_assets")
    quartiles = (
        F.max(when(position == quantile_position(percent, group_size), value)).alias(
            f"p{percent}"
        )
        for percent in (25, 50, 75)
    )
    return ranked.groupBy(*PEER_GROUP_KEY).agg(
        count("*").alias("n_companies"), *quartiles
    )


def find_nearest_peers(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme, n: int = 5
) -> DataFrame:
    """Find the ``n`` nearest peers by assets per company and year, breaking ties by lowest cik."""
    yearly = yearly_by_industry(facts, filings, scheme, [ASSETS_TAG])
    assets = materialize(yearly.select(*PEER_GROUP_KEY, "value", "cik"), "sizes")
    with_candidates = join_group_summary(
        assets, _find_peer_candidates(assets, n), [*PEER_GROUP_KEY, "value"]
    )
    other_companies = F.filter("shortlist", lambda peer: peer.cik != col("cik"))
    peers = with_candidates.select(
        "*", posexplode(F.slice(other_companies, 1, n)).alias("index", "peer")
    )
    return peers.select(
        "cik",
        "year",
        (col("index") + 1).alias("peer_rank"),
        "industry",
        col("peer.cik").alias("peer_cik"),
        col("peer.distance").cast(TOTAL_TYPE).alias("distance"),
    )


def _find_peer_candidates(assets: DataFrame, n: int) -> DataFrame:
    """Find the ``n + 1`` closest companies to each distinct value in a peer group, nearest first.

    Only the value itself and the ``n`` distinct values on either side are searched, keeping the
    ``n + 1`` lowest ciks per value. This bounds the candidate set without missing a nearest peer.
    """
    value_key = [*PEER_GROUP_KEY, "value"]
    lowest_ciks = top_n_per_key(assets, value_key, ["cik"], n + 1, "place")
    ciks_by_value = lowest_ciks.groupBy(*value_key).agg(
        collect_list("cik").alias("ciks")
    )
    nearby_positions = expr(
        f"sequence(greatest(position - {n}, 1), least(position + {n}, group_size))"
    )
    exploded = with_position(ciks_by_value, PEER_GROUP_KEY, ["value"]).withColumn(
        "near", explode(nearby_positions)
    )
    neighbourhoods = exploded.groupBy(*PEER_GROUP_KEY, "near").agg(
        expr("max(IF(position = near, value, NULL)) AS value"),
        collect_list(struct("value", "ciks")).alias("levels"),
    )
    candidates = expr(
        """flatten(transform(levels, level -> transform(level.ciks,
               cik -> named_struct('distance', abs(level.value - value), 'cik', cik))))"""
    )
    nearest_candidates = F.slice(sort_array(candidates), 1, n + 1)
    return neighbourhoods.select(*value_key, nearest_candidates.alias("shortlist"))
