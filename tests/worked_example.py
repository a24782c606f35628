"""Synthetic input data where each row exercises one rule, with hand-calculated expected results."""

from decimal import Decimal

from tests.support import make_fact, make_filing, filter_by_batch, make_quarter_members

RETAIL = "Retail, Wholesale & Consumer Services"
NEXT_BATCH = "2021_Q1"

FILINGS = [
    make_filing("a1", 1800, filed=20200221),
    make_filing("a2", 1800, filed=20210219, batch=NEXT_BATCH),
    make_filing("b1", 9892, sic="3841", filed=20200210),
    make_filing("b2", 9892, sic=None, filed=20210210, batch=NEXT_BATCH),
    # Lower and upper bounds of a SIC range, with the same filing date.
    make_filing("c1", 30, sic="5000"),
    make_filing("c2", 30, sic="5999"),
    # A company that moves from Healthcare to Technology.
    make_filing("d1", 40, sic="3693", filed=20200305),
    make_filing("d2", 40, sic="3694", filed=20210305, batch=NEXT_BATCH),
    make_filing("e1", 50, sic="9995"),
    make_filing("f1", 60, sic="6000", form="10-Q"),
    make_filing("f2", 60, sic="6000", form="10-K/A"),
    make_filing("f3", 60, sic="6000", prevrpt=1),
]

FACTS = [
    # A downward restatement, followed by two period end dates in the same year.
    make_fact("a1", 115),
    make_fact("a2", 110, batch=NEXT_BATCH),
    make_fact("a2", 120, batch=NEXT_BATCH, ddate=20201231),
    make_fact("a2", 5, batch=NEXT_BATCH, ddate=20200630),
    # A null in a later filing does not overwrite the earlier value.
    make_fact("a1", "-7.25", tag="NetIncomeLoss", qtrs=4),
    make_fact("a2", None, tag="NetIncomeLoss", qtrs=4, batch=NEXT_BATCH),
    # Restated by a filing without a SIC code.
    make_fact("b1", 50),
    make_fact("b2", 55, batch=NEXT_BATCH),
    make_fact("b1", 9, tag="StockRepurchasedDuringPeriodValue", qtrs=4),
    # Duration and instant facts are deduplicated together, keeping the higher accession number.
    make_fact("c1", 31, tag="StockholdersEquity", qtrs=4),
    make_fact("c2", 30, tag="StockholdersEquity"),
    make_fact("d1", 3, tag="CapitalExpenditures", qtrs=4),
    make_fact("d2", 4, tag="CapitalExpenditures", qtrs=4, batch=NEXT_BATCH),
    make_fact("e1", 0, tag="NetIncomeLoss", qtrs=4),
    # All remaining facts are excluded from the totals.
    make_fact("e1", 901, version="ifrs/2019"),
    make_fact("e1", 902, segments="Segment=A;"),
    make_fact("e1", 903, coreg="SubCo"),
    make_fact("e1", 904, uom="EUR"),
    make_fact("e1", 905, qtrs=1),
    make_fact("f1", 906),
    make_fact("f2", 907),
    make_fact("f3", 908),
    make_fact("e1", 909, batch=NEXT_BATCH),
]

_COMMON_TOTALS = [
    ("2019", "Healthcare", Decimal("-7.25"), "profits"),
    ("2019", "Other", 0, "profits"),
    ("2019", RETAIL, 30, "stockholders_equity"),
]
TOTALS = [
    *_COMMON_TOTALS,
    ("2019", "Healthcare", 160, "assets"),
    ("2020", "Healthcare", 125, "assets"),
    ("2019", "Technology", 4, "capital_expenditures"),
]
TOTALS_DELIVERED_IN_2020 = [
    *_COMMON_TOTALS,
    ("2019", "Healthcare", 165, "assets"),
    ("2019", "Healthcare", 3, "capital_expenditures"),
]

MEMBERS = {
    batch: make_quarter_members(
        filter_by_batch(FACTS, batch), filter_by_batch(FILINGS, batch)
    )
    for batch in ("2020_Q1", NEXT_BATCH)
}
FILES = {
    f"{batch}/{name}": text
    for batch, texts in MEMBERS.items()
    for name, text in texts.items()
}
