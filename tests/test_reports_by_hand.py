"""Test each report on three synthetic companies against hand-computed expected results.

Company 1 restates its 2018 assets, company 2 moves from health care to finance, and company 3 has
only an amended report and its amendment.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.crosscheck import get_statements
from tests.support import assert_rows, append_table_file, make_fact, make_filing

H, F = "Health", "Finance"
A = "Assets"
P = "NetIncomeLoss"
EQUITY = "StockholdersEquity"
END_2018, END_2019 = 20181231, 20191231
EARLY_BATCH = {"batch": "2019_Q1"}
NULL = None

FILINGS = [
    make_filing("a1", 1, period=END_2018, filed=20190301, **EARLY_BATCH),
    make_filing("a2", 1, filed=20200301, aciks="2 9 x"),
    make_filing("b1", 2, sic="2836", period=END_2018, filed=20190311, **EARLY_BATCH),
    make_filing("b2", 2, sic="6000", filed=20200310, name="NEW NAME"),
    make_filing("c1", 3, filed=20200130, prevrpt=1),
    make_filing("c2", 3, filed=20200401, form="10-K/A"),
]
FACTS = [
    make_fact("a1", 100, ddate=END_2018, **EARLY_BATCH),
    make_fact("a1", -10, ddate=END_2018, tag=P, qtrs=4, **EARLY_BATCH),
    make_fact("b1", 80, ddate=END_2018, **EARLY_BATCH),
    make_fact("b1", 8, ddate=END_2018, tag=P, qtrs=4, **EARLY_BATCH),
    make_fact("a2", 120, ddate=END_2018),
    make_fact("a2", 150),
    make_fact("a2", 30, tag=P, qtrs=4),
    make_fact("b2", 50),
    make_fact("c1", 7),
    make_fact("c2", 9),
]


class Case(NamedTuple):
    """Expected report rows matching ``where``, with ``more_facts`` appended to the input."""

    rows: list[tuple]
    more_facts: list[dict] = []
    where: str = "true"


CASES = {
    "ambiguous_latest_facts": Case(
        [(1, A, END_2019, 20200301, 1, 2, 140, 150)], [make_fact("a2", 140)]
    ),
    "amendment_links": Case([("c2", 3, "10-K/A", 20200401, "c1", 20200130, True)]),
    "balance_sheet_check": Case(
        [(1, END_2018, 120, 60, 40, 20, False)],
        [
            make_fact("a1", 60, ddate=END_2018, tag="Liabilities", **EARLY_BATCH),
            make_fact("a1", 40, ddate=END_2018, tag=EQUITY, **EARLY_BATCH),
        ],
    ),
    "batch_reconciliation": Case(
        [("2019_Q1", 4, 0, 0, 2, 0, 0, 0), ("2020_Q1", 8, 2, 1, 4, 0, 0, 0)],
        [make_fact("a1", 1), make_fact("unknown", 1)],
    ),
    "buyback_payout": Case(
        [(1, 2019, 5, 5, 20, 0.25)],
        [make_fact("a2", 5, tag="StockRepurchasedDuringPeriodValue")],
    ),
    "calendar_year_profits": Case(
        [(2018, H, -2), (2019, H, 30), (2018, F, 184), (2019, F, 181)],
        [make_fact("b2", 365, ddate=20190630, tag=P, qtrs=4)],
    ),
    "company_directory": Case(
        [
            (1, "COMPANY 1", 2834, H, 20190301, 20200301, 2, 2),
            (2, "NEW NAME", 6000, F, 20190311, 20200310, 2, 2),
            (3, "COMPANY 3", 2834, H, 20200130, 20200401, 2, 0),
        ]
    ),
    "company_industry_spells": Case(
        [
            (1, 1, H, NULL, 20190301, NULL, 2),
            (2, 1, H, NULL, 20190311, 20200310, 1),
            (2, 2, F, H, 20200310, NULL, 1),
            (3, 1, H, NULL, 20200130, NULL, 2),
        ]
    ),
    "company_series_changes": Case(
        [
            (1, P, date(2018, 12, 31), -10, NULL, NULL, NULL),
            (1, P, date(2019, 12, 31), 30, 365, 40, 4.0),
            (2, P, date(2018, 12, 31), 8, NULL, NULL, NULL),
        ],
        [make_fact("a2", 1, tag=P, ddate=20190229)],
        f"tag = '{P}'",
    ),
    "company_year_fundamentals": Case(
        [
            (1, 2018, -10, 120, NULL, NULL, -1 / 12, NULL, NULL, NULL),
            (1, 2019, 30, 150, 60, 15, 0.2, 0.5, 0.4, 0.1),
            (2, 2018, 8, 80, NULL, NULL, 0.1, NULL, NULL, NULL),
            (2, 2019, NULL, 50, NULL, NULL, NULL, NULL, NULL, NULL),
        ],
        [
            make_fact("a2", 60, tag=EQUITY),
            make_fact("a2", 15, tag="CapitalExpenditures"),
        ],
    ),
    "double_counted_totals": Case(
        [("2019", F, "assets", 54, 50, 4, 1), ("2019", H, "assets", 150, 150, 0, 0)],
        [make_fact("b2", 4, ddate=20190630)],
        "year = '2019' AND metric = 'assets'",
    ),
    "duplicate_fact_keys": Case(
        [
            (
                "2020_Q1",
                "b2",
                A,
                "us-gaap/2019",
                END_2019,
                0,
                "USD",
                NULL,
                NULL,
                2,
                50,
                50,
                True,
            )
        ],
        [make_fact("b2", None)],
    ),
    "fact_filter_funnel": Case(
        [("2019_Q1", "kept", 4), ("2020_Q1", "kept", 4)]
        + [("2020_Q1", outcome, 1) for outcome in ("no_value", "amended", "form")],
        [make_fact("a2", None, uom="EUR")],
    ),
    "fact_key_check": Case([("joined", 8, 7, False), ("latest", 7, 7, True)]),
    "fact_value_history": Case(
        [
            (1, A, END_2018, 1, 100, "a1", 20190301, 20200301),
            (1, A, END_2018, 2, 120, "a2", 20200301, NULL),
            (2, A, END_2018, 1, 80, "b1", 20190311, NULL),
        ],
        [make_fact("b2", 80, ddate=END_2018)],
        f"tag = '{A}' AND ddate = {END_2018}",
    ),
    "factor_portfolios": Case(
        [(2020, 1, 1 / 3, 0.25, 1, 3), (2020, 2, 1 / 3, -0.375, 1, 1)],
        [
            make_fact("a2", 90, tag=EQUITY),
            make_fact("b2", "0.3", tag=EQUITY),
            make_fact("b2", "0.1", tag=P),
        ],
    ),
    "family_overlap_in_totals": Case(
        [("2018", H, "assets", 200, 80, 1), ("2018", H, "profits", -2, 8, 1)],
        where="year = '2018'",
    ),
    "filer_families": Case(
        [(1, 1, 3, True), (2, 1, 3, True), (9, 1, 3, False), (3, 3, 1, True)]
    ),
    "filing_delays": Case(
        [(2018, H, 2, 60, 70, 70), (2019, H, 2, 30, 61, 61), (2019, F, 1, 70, 70, 70)]
    ),
    "industry_concentration": Case(
        [(2018, H, 2, 0.52, 1), (2019, H, 1, 1, 1), (2019, F, 1, 1, 1)]
    ),
    "industry_growth": Case(
        [
            (2019, H, "assets", 150, 200, -0.25, 130),
            (2019, H, "profits", 30, -2, 16, NULL),
            (2019, F, "assets", 50, NULL, NULL, NULL),
        ],
        [make_fact("a2", 40, ddate=20171231)],
        "year = 2019",
    ),
    "industry_growth_sources": Case(
        [
            (2018, H, "assets", 0, 200, 0, 200),
            (2019, H, "assets", 30, 0, 80, -50),
            (2020, H, "assets", 0, 0, 150, -150),
            (2019, F, "assets", 0, 50, 0, 50),
            (2020, F, "assets", 0, 0, 50, -50),
        ],
        where="metric = 'assets'",
    ),
    "industry_leaders": Case(
        [
            ("2018", H, "assets", 1, 1, 120, 0.6),
            ("2018", H, "assets", 2, 2, 80, 0.4),
            ("2018", H, "profits", 1, 2, 8, NULL),
            ("2018", H, "profits", 2, 1, -10, NULL),
        ],
        where="year = '2018'",
    ),
    "industry_ratios": Case(
        [
            ("2018", H, -2, 200, NULL, NULL, -0.01, NULL, NULL),
            ("2019", H, 30, 150, -5, NULL, 0.2, NULL, NULL),
            ("2019", F, NULL, 50, NULL, NULL, NULL, NULL, NULL),
        ],
        [make_fact("a2", -5, tag=EQUITY)],
    ),
    "industry_return_quartiles": Case(
        [(2018, H, 2, -1 / 12, -1 / 12, 0.1), (2019, H, 1, 0.2, 0.2, 0.2)]
    ),
    "industry_rollup": Case(
        [
            ("2018", "assets", "all", NULL, NULL, 200, 2),
            ("2018", "assets", "industry", H, NULL, 200, 2),
            ("2018", "assets", "code", H, 2834, 120, 1),
            ("2018", "assets", "code", H, 2836, 80, 1),
        ],
        where="year = '2018' AND metric = 'assets'",
    ),
    "industry_totals_as_of": Case(
        [(20191231, "2018", H, "assets", 180)]
        + [
            (year * 10_000 + 1231, "2018", H, "assets", 200)
            for year in range(2020, 2025)
        ],
        where="year = '2018' AND metric = 'assets'",
    ),
    "loss_streaks": Case(
        [(1, 2015, 2015, 1, -2, False), (1, 2017, 2018, 2, -11, True)],
        [
            make_fact("a2", -1, tag=P, ddate=20171231),
            make_fact("a2", -2, tag=P, ddate=20151231),
        ],
    ),
    "metric_coverage": Case(
        [("2019", H, "profits", 1, 1, 1), ("2019", F, "profits", 1, 0, 0)],
        where="year = '2019' AND metric = 'profits'",
    ),
    "nearest_peers": Case([(1, 2018, 1, H, 2, 40), (2, 2018, 1, H, 1, 40)]),
    "peer_percentiles": Case(
        [
            (1, 2018, "assets", H, 120, 2, 1),
            (2, 2018, "assets", H, 80, 2, 0.5),
            (1, 2018, "profits", H, -10, 2, 0.5),
            (2, 2018, "profits", H, 8, 2, 1),
        ],
        where="year = 2018",
    ),
    "period_date_audit": Case(
        [
            ("2020_Q1", "a2", 20190229, "invalid", 1, 20200301, 1),
            ("2020_Q1", "a2", 20291231, "after_filing", 1, 20200301, 2),
        ],
        [make_fact("a2", 1, ddate=ddate) for ddate in (20190229, 20291231, 20291231)],
    ),
    "quarterly_profits": Case(
        [(1, 201912, 9, True, 27)]
        + [(1, month, 6, False, NULL) for month in (201903, 201906, 201909)],
        [make_fact("a2", 21, tag=P, qtrs=3, ddate=20190930)]
        + [
            make_fact("a2", 6, tag=P, qtrs=1, ddate=ddate)
            for ddate in (20190331, 20190630, 20190930)
        ],
    ),
    "reclassified_amounts": Case(
        [("2018", F, "assets", H, 81, 1)], [make_fact("b2", 81, ddate=END_2018)]
    ),
    "restated_facts": Case(
        [
            (1, A, END_2018, 20190301, 20200301, 100, 120, 20, "revision"),
            (1, P, END_2018, 20190301, 20200301, -10, 10, 20, "sign"),
            (2, P, END_2018, 20190311, 20200310, 8, 8000, 7992, "scale"),
        ],
        [
            make_fact("a2", 10, tag=P, ddate=END_2018),
            make_fact("b2", 8000, tag=P, ddate=END_2018),
        ],
    ),
    "restatement_impact": Case(
        [("2018", H, "assets", 200, 180, 1), ("2018", H, "profits", -2, -2, 0)],
        where="year = '2018'",
    ),
    "segment_revenue_shares": Case(
        [
            (1, END_2019, "Area", "North", 3, 0.75),
            (1, END_2019, "Area", "South", 1, 0.25),
        ],
        [
            make_fact("a2", value, tag="Revenues", qtrs=4, segments=segments)
            for value, segments in (
                (3, "Area=North;"),
                (1, "Area=South;"),
                (9, "Area=East;X=Y;"),
            )
        ],
    ),
    "tag_usage": Case(
        [
            ("2018", A, 2, 1, 1),
            ("2018", P, 2, 1, 1),
            ("2019", A, 2, 1, 1),
            ("2019", P, 1, 0.5, 2),
        ]
    ),
    "totals_with_amendments": Case(
        [("2019", H, "assets", 150, 159), ("2019", F, "assets", 50, 50)],
        where="year = '2019' AND metric = 'assets'",
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(name, warehouse_dir):
        scheme_lines = enumerate([f"{H}:", "2830-2839", f"{F}:", "6000-6999"])
        append_table_file(
            warehouse_dir,
            "industry_lines",
            ({"line_no": n, "line_text": text} for n, text in scheme_lines),
        )
        append_table_file(warehouse_dir, "filings", FILINGS)
        append_table_file(warehouse_dir, "facts", FACTS + CASES[name].more_facts)
        assert_rows(
            QUERIES[name](spark, str(warehouse_dir)).filter(CASES[name].where),
            CASES[name].rows,
        )

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_rows(outcomes, name):
    outcomes[name].result()


def test_every_report_on_facts_and_filings_has_a_case():
    assert set(get_statements("tallyhouse.reports")) - set(CASES) == {
        "raw_folder_audit"
    }
