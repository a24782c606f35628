"""Test that updating a small part of a store does not shuffle the unchanged rows."""

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.operators import membership
from tests.support import (
    assert_rows,
    append_table_file,
    make_fact,
    make_filing,
    get_shuffle_row_counts,
)

N_COMPANIES = 40
N_DATES = 50


def get_max_shuffle_rows(df) -> int:
    """Return the row count of the largest shuffle when ``df`` is computed."""
    return max(get_shuffle_row_counts(df), default=0)


@pytest.fixture
def warehouse(tmp_path, settings):
    """Write a year of facts and a later batch with one update and one insert; disable auto-broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    ciks = range(N_COMPANIES)
    dates = range(20190101, 20190101 + N_DATES)
    append_table_file(
        tmp_path,
        "facts",
        [make_fact(f"a{n}", n, ddate=ddate) for n in ciks for ddate in dates],
    )
    append_table_file(tmp_path, "filings", [make_filing(f"a{n}", n) for n in ciks])
    late_facts = [
        make_fact("b", 9, batch="2023_Q1", ddate=ddate)
        for ddate in (20190101, 20191231)
    ]
    append_table_file(tmp_path, "facts", late_facts)
    append_table_file(
        tmp_path, "filings", [make_filing("b", 1, batch="2023_Q1", filed=20230301)]
    )
    return str(tmp_path)


@pytest.fixture(params=[1, 1 << 20], ids=["full filter", "sparse filter"])
def rows_and_keys(request, spark, monkeypatch):
    """Return row and join key DataFrames; the keys have a narrower type, duplicates and nulls."""
    monkeypatch.setattr(membership, "_FILTER_WORDS", request.param)
    return (
        spark.createDataFrame([(n,) for n in (None, *range(300))] * 2, "id bigint"),
        spark.createDataFrame([(n,) for n in (None, *range(100))] * 2, "id int"),
    )


def test_semi_join_keeps_exactly_the_matching_rows(rows_and_keys):
    matched_df = membership.semi_join(*rows_and_keys, ["id"])
    assert_rows(matched_df, [(n,) for n in (None, *range(100))] * 2)


def test_anti_join_drops_exactly_the_matching_rows(rows_and_keys):
    unmatched_df = membership.anti_join(*rows_and_keys, ["id"])
    assert_rows(unmatched_df, [(n,) for n in range(100, 300)] * 2)


def test_facts_unchanged_by_upsert_are_read_without_shuffle(spark, warehouse):
    upserted_df = QUERIES["upsert_latest_facts"](spark, warehouse)
    n_unchanged = N_COMPANIES * N_DATES - 1
    action_counts_df = upserted_df.groupBy("action").count()
    assert_rows(
        action_counts_df, [("inserted", 1), ("updated", 1), ("kept", n_unchanged)]
    )
    assert get_max_shuffle_rows(upserted_df) == 2
