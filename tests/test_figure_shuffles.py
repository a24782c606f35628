"""Reports over all figures must keep shuffle volume low, even with skewed or edge-case rows.

All filings and facts here, including the malformed ones, are synthetic.
"""

from datetime import date

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.operators import by_company
from tallyhouse.reports import consistency
from tests.support import (
    assert_rows,
    append_table_file,
    make_fact,
    make_filing,
    get_executed_plan,
    make_df,
    get_shuffle_row_counts,
)

N_COMPANIES = 1500
DATES = [year * 10_000 + 1231 for year in range(2000, 2020)]
N_FIGURES = N_COMPANIES * len(DATES)

EDGE_CASE_FILINGS = [
    *[make_filing("a", None)] * 2,
    make_filing("b", None, filed=20210301),
    make_filing("c", 1, filed=None),
    make_filing("d", 1),
    make_filing("e", 1, sic=None),
    make_filing("q", 1, filed=20220301, form="10-Q"),
    make_filing(None, 2),
    make_filing("empty", 3),
]
EDGE_CASE_FACTS = [
    make_fact("a", 1),
    *(make_fact("b", value) for value in (2, 3, 3)),
    make_fact("b", 6, ddate=20201231),
    *(make_fact("c", value, tag=None) for value in (4, 5)),
    make_fact("c", 7),
    *(make_fact("d", value) for value in (8, 8, None)),
    make_fact("d", 9, ddate=None),
    make_fact("e", 10, ddate=None),
    make_fact("e", 11, ddate=20190231),
    make_fact("e", 0, ddate=20181231),
    *(make_fact(adsh, value) for adsh in (None, "q", "orphan") for value in (12, 13)),
    make_fact("d", 14, batch="2021_Q1"),
]
EDGE_CASE_RESULTS = {
    "ambiguous_latest_facts": [
        (None, "Assets", 20191231, 20210301, 1, 2, 2, 3),
        (1, None, 20191231, None, 1, 2, 4, 5),
        (1, "Assets", None, 20200301, 2, 2, 9, 10),
    ],
    "fact_value_history": [
        (None, "Assets", 20191231, 1, 1, "a", 20200301, 20210301),
        (None, "Assets", 20191231, 2, 3, "b", 20210301, None),
        (None, "Assets", 20201231, 1, 6, "b", 20210301, None),
        (1, None, 20191231, 1, 5, "c", None, None),
        (1, "Assets", None, 1, 10, "e", 20200301, None),
        (1, "Assets", 20181231, 1, 0, "e", 20200301, None),
        (1, "Assets", 20190231, 1, 11, "e", 20200301, None),
        (1, "Assets", 20191231, 1, 7, "c", None, 20200301),
        (1, "Assets", 20191231, 2, 8, "d", 20200301, None),
    ],
    "company_series_changes": [
        (None, "Assets", date(2019, 12, 31), 3, None, None, None),
        (None, "Assets", date(2020, 12, 31), 6, 366, 3, 1.0),
        (1, None, date(2019, 12, 31), 5, None, None, None),
        (1, "Assets", date(2018, 12, 31), 0, None, None, None),
        (1, "Assets", date(2019, 12, 31), 8, 365, 8, None),
    ],
}
PER_COMPANY_QUERIES = ["fact_value_history", "company_series_changes"]


@pytest.fixture(autouse=True)
def many_filings(settings):
    """Disable automatic broadcast joins to simulate a filings table too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def warehouse(tmp_path):
    """Build a warehouse of many small companies, each with one annual and one quarterly report."""
    ciks = range(N_COMPANIES)
    filings = [
        make_filing(f"{form}-{cik}", cik, form=form)
        for cik in ciks
        for form in ("10-K", "10-Q")
    ]
    append_table_file(tmp_path, "filings", filings)
    append_table_file(
        tmp_path,
        "facts",
        [make_fact(f["adsh"], 1, ddate=ddate) for f in filings for ddate in DATES],
    )
    return tmp_path


@pytest.fixture
def shuffles_of(spark, warehouse, monkeypatch):
    """Provide a function that counts shuffled rows for a query and the tables it materializes."""
    original_materialize = consistency.materialize
    shuffle_counts = []

    def spy_materialize(df, label):
        shuffle_counts.extend(get_shuffle_row_counts(df))
        return original_materialize(df, label)

    monkeypatch.setattr(consistency, "materialize", spy_materialize)
    return (
        lambda name: get_shuffle_row_counts(QUERIES[name](spark, str(warehouse)))
        + shuffle_counts
    )


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_shuffles_only_annual_facts_at_most_twice(warehouse, shuffles_of, name):
    append_table_file(warehouse, "facts", [make_fact("10-K-0", 2)])
    assert sum(shuffles_of(name)) < 2.5 * N_FIGURES


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_groups_null_keys_and_ignores_duplicates(spark, tmp_path, name):
    append_table_file(tmp_path, "facts", EDGE_CASE_FACTS)
    append_table_file(tmp_path, "filings", EDGE_CASE_FILINGS)
    assert_rows(QUERIES[name](spark, str(tmp_path)), EDGE_CASE_RESULTS[name])


@pytest.mark.parametrize("empty", ["facts", "filings"])
@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_empty_input_table_returns_no_rows(spark, tmp_path, name, empty):
    for table, rows in {
        "facts": EDGE_CASE_FACTS,
        "filings": EDGE_CASE_FILINGS,
        empty: [],
    }.items():
        append_table_file(tmp_path, table, rows)
    assert_rows(QUERIES[name](spark, str(tmp_path)), [])


@pytest.mark.parametrize("name", PER_COMPANY_QUERIES)
def test_hot_key_is_shuffled_only_for_filings_join(warehouse, shuffles_of, name):
    n_hot_key_rows = 2 * N_FIGURES
    append_table_file(
        warehouse,
        "facts",
        [make_fact("10-K-0", value) for value in range(n_hot_key_rows)],
    )
    assert sum(shuffles_of(name)) < n_hot_key_rows + 2.5 * N_FIGURES


@pytest.mark.parametrize("large", [set(), {None}, {1}], ids=["none", "null", "known"])
@pytest.mark.parametrize("name", PER_COMPANY_QUERIES)
def test_skew_handling_does_not_change_results(
    spark, tmp_path, monkeypatch, name, large
):
    monkeypatch.setattr(by_company, "_large_companies", lambda *_: large)
    append_table_file(tmp_path, "facts", EDGE_CASE_FACTS)
    append_table_file(tmp_path, "filings", EDGE_CASE_FILINGS)
    assert_rows(QUERIES[name](spark, str(tmp_path)), EDGE_CASE_RESULTS[name])


def test_detects_large_companies_with_one_or_many_filings(spark):
    filing_ids = [f"m{n}" for n in range(2000)]
    facts = [make_fact(adsh, 1) for adsh in (*["one"] * 2000, *filing_ids, "small")]
    filings = [
        make_filing("one", None),
        *(make_filing(adsh, 1) for adsh in filing_ids),
        *[make_filing("small", 2)] * 50,
    ]
    input_dfs = make_df(spark, "facts", facts), make_df(spark, "filings", filings)
    assert by_company._large_companies(*input_dfs) == {None, 1}


def test_small_company_series_are_sorted_only_once(spark, warehouse):
    plan = get_executed_plan(QUERIES["company_series_changes"](spark, str(warehouse)))
    assert plan.count("Sort [") == 1
