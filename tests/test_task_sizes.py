"""Tests that per-task memory usage stays bounded as the facts table grows."""

import re

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.crosscheck import get_statement
from tallyhouse.operators import sizing
from tests.support import assert_matches_sql, get_executed_plan


def test_duplicate_fact_keys_shuffles_before_aggregating(spark, messy_warehouse):
    duplicates_df = QUERIES["duplicate_fact_keys"](spark, messy_warehouse)
    after_shuffle, before_shuffle = get_executed_plan(duplicates_df).split("Exchange")
    assert "Aggregate" not in before_shuffle and "coalesced" not in after_shuffle
    expected_sql = get_statement("tallyhouse.reports", "duplicate_fact_keys")
    assert_matches_sql(duplicates_df, messy_warehouse, expected_sql)


def test_partition_count_scales_with_row_count(spark, settings):
    def get_partition_count(n_rows):
        plan = (
            sizing.repartition_by_size(spark.range(n_rows), ["id"])
            ._jdf.queryExecution()
            .toString()
        )
        return int(re.search(r"hashpartitioning\(\S+ (\d+)\)", plan)[1])

    settings({"spark.sql.shuffle.partitions": 5000})
    assert [get_partition_count(n_rows) for n_rows in (2**28, 2**30, 2**40)] == [
        1024,
        4096,
        5000,
    ]


@pytest.fixture
def many_filings(settings):
    """Disable automatic broadcast joins to simulate a large filings table."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def assert_shuffled_hash_join(df):
    plan = get_executed_plan(df)
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


def test_tag_usage_avoids_sorting_facts(
    spark, messy_warehouse, many_filings, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "tallyhouse.reports.profiles.materialize",
        lambda df, _: materialized_dfs.append(df) or df,
    )
    usage_df = QUERIES["tag_usage"](spark, messy_warehouse)
    assert_shuffled_hash_join(*materialized_dfs)
    assert_matches_sql(
        usage_df, messy_warehouse, get_statement("tallyhouse.reports", "tag_usage")
    )


@pytest.mark.parametrize(
    ("n_rows", "join"),
    [
        (10**3, "BroadcastHashJoin"),
        (10**7, "ShuffledHashJoin"),
        (10**10, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(spark, capsys, n_rows, join):
    spark.range(10**12).join(
        sizing.with_lookup_join_hint(spark.range(n_rows)), "id"
    ).explain()
    assert join in capsys.readouterr().out


def test_count_distinct_keys_avoids_sorting_facts(spark, messy_warehouse, many_filings):
    counts_df = QUERIES["count_distinct_keys"](spark, messy_warehouse)
    assert_shuffled_hash_join(counts_df)
    expected_sql = get_statement("tallyhouse.operators", "count_distinct_keys")
    assert_matches_sql(counts_df, messy_warehouse, expected_sql)


def test_count_rows_avoids_sorting_facts(spark, messy_warehouse, many_filings):
    counts_df = QUERIES["count_rows"](spark, messy_warehouse)
    assert_shuffled_hash_join(counts_df)
    assert_matches_sql(
        counts_df, messy_warehouse, get_statement("tallyhouse.operators", "count_rows")
    )


def test_fact_key_check_aggregates_keys_after_uncoalesced_shuffle(
    spark, messy_warehouse, many_filings
):
    result_df = QUERIES["fact_key_check"](spark, messy_warehouse)
    assert_shuffled_hash_join(result_df)
    after_shuffle, before_shuffle = get_executed_plan(result_df).split(
        "Exchange hashpartitioning(cik"
    )
    assert "keys=[cik" not in before_shuffle and "coalesced" not in after_shuffle
    assert_matches_sql(
        result_df,
        messy_warehouse,
        get_statement("tallyhouse.reports", "fact_key_check"),
    )


def test_approx_key_counts_avoids_sorting_facts(spark, messy_warehouse, settings):
    broadcast_rows = QUERIES["approx_key_counts"](spark, messy_warehouse).collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    estimates_df = QUERIES["approx_key_counts"](spark, messy_warehouse)
    assert_shuffled_hash_join(estimates_df)
    assert sorted(estimates_df.collect()) == sorted(broadcast_rows)
