"""Test sketch-based approximations against exact results."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallyhouse.crosscheck import with_subqueries
from tallyhouse.reports import profiles, queries
from tests.support import assert_rows, make_fact, make_df, run_sql


@pytest.fixture(params=["messy", "large"])
def warehouse(request, messy_warehouse, data_root):
    return messy_warehouse if request.param == "messy" else str(data_root / "sf0.1")


def query_exact_rows(warehouse, sql):
    _, rows = run_sql(warehouse, with_subqueries(sql))
    return rows


def assert_quantiles(row, sorted_values):
    assert row.n_values == len(sorted_values)
    assert row.p01 <= row.p50 <= row.p99
    for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, f"{estimate} was never reported"
        tolerance = 0.001 * len(sorted_values) + 1
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_key_counts_are_within_five_percent(spark, warehouse):
    exact_counts = query_exact_rows(
        warehouse,
        """SELECT coalesce(batch, 'all'), count(*), count(DISTINCT cik), count(DISTINCT tag),
                  count(DISTINCT (cik, tag, ddate))
           FROM reported GROUP BY ROLLUP (batch)""",
    )
    estimates = queries.approx_key_counts(spark, warehouse).collect()
    for estimated, exact in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_key_counts_are_zero_for_empty_input(spark):
    estimates_df = profiles.estimate_key_counts(
        make_df(spark, "facts", []), make_df(spark, "filings", [])
    )
    assert_rows(estimates_df, [("all", 0, 0, 0, 0)])


def test_quantiles_are_reported_values_within_rank_tolerance(spark, warehouse):
    groups = query_exact_rows(
        warehouse,
        """SELECT tag, uom, list(value ORDER BY value) FROM facts
           WHERE value IS NOT NULL AND segments IS NULL AND coreg IS NULL GROUP BY ALL""",
    )
    estimates = queries.approx_value_quantiles(spark, warehouse).collect()
    for row, (tag, unit, sorted_values) in zip(
        sorted(estimates), sorted(groups), strict=True
    ):
        assert (row.tag, row.uom) == (tag, unit)
        assert_quantiles(row, sorted_values)


def test_quantiles_handle_decimals_beyond_double_precision(spark):
    sorted_values = [Decimal(f"{10**20}.{fraction:04d}") for fraction in range(3000)]
    facts = [
        make_fact("a", amount)
        for amount in random.Random(3).sample(sorted_values, len(sorted_values))
    ]
    assert_quantiles(
        profiles.estimate_quantiles(make_df(spark, "facts", facts)).first(),
        sorted_values,
    )


def test_frequent_tags_are_all_found(spark, warehouse):
    exact_counts = query_exact_rows(
        warehouse,
        """SELECT batch[:4] AS year, tag, count(*), sum(count(*)) OVER (PARTITION BY year)
           FROM facts GROUP BY year, tag""",
    )
    estimates_by_key = {
        row[:2]: row for row in queries.approx_frequent_tags(spark, warehouse).collect()
    }
    for year, tag, count, total in exact_counts:
        row = estimates_by_key.pop((year, tag), None)
        if row is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total and row.n_total == total
            assert abs(row.n_facts - count) <= 0.001 * total
    assert not estimates_by_key


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 252 = 1 THEN 'out' ELSE string(id) END AS tag"
    facts = spark.range(1_000_000, numPartitions=8).selectExpr(
        "'2020_Q1' AS batch", tag_expr
    )
    [row] = profiles.estimate_frequent_tags(facts).collect()
    assert (row.tag, row.n_facts) == ("in", pytest.approx(5000, abs=1000))
