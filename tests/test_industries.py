import random

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.errors import SchemeError
from tallyhouse.sources.scheme import read_scheme
from tests.support import (
    assert_rows,
    append_table_file,
    make_fact,
    make_filing,
    get_executed_plan,
    write_files,
)


@pytest.fixture
def scheme_of(spark, tmp_path):
    return lambda text: read_scheme(
        spark, write_files(tmp_path, {"s.txt": text}) + "/s.txt"
    )


def make_codes_df(spark, codes):
    return spark.createDataFrame([(code,) for code in codes], "code int")


def test_handles_padding_overlaps_and_reversed_ranges(spark, scheme_of):
    scheme = scheme_of(
        "\ufeffA:\r\n\t010-20 \r\n\r\nNone:\r\nB, C's:\r\n15-30\r\n15-30\r\n50-40"
    )
    assert_rows(
        scheme.ranges, [("A", 1, 10, 20), ("B, C's", 3, 15, 30), ("B, C's", 3, 15, 30)]
    )

    expected = {
        10: "A",
        20: "A",
        21: "B, C's",
        30: "B, C's",
        45: "Other",
        None: "Other",
    }
    assert_rows(
        scheme.classify(make_codes_df(spark, expected), "code"), expected.items()
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("\n10-20\nA:", "line 2.*before the first industry"),
        ("A:\n10-x", "line 2.*neither"),
        ("A:\n10-20-30", "line 2.*neither"),
        ("A:\n1-99999999999", "line 2.*neither"),
        ("A:\n1-2\nB:\n A:\n3-4", "line 4.*repeated"),
    ],
)
def test_malformed_schemes_are_rejected(scheme_of, text, message):
    with pytest.raises(SchemeError, match=message):
        scheme_of(text)


def test_empty_scheme_classifies_all_codes_as_other(spark, scheme_of):
    assert_rows(
        scheme_of("\n").classify(make_codes_df(spark, [1]), "code"), [(1, "Other")]
    )


def test_classify_matches_linear_scan_of_standard_ranges(spark, scheme):
    def linear_scan(code):
        matches = (
            r.industry for r in scheme.inline if r.sic_lo <= (code or 0) <= r.sic_hi
        )
        return next(matches, "Other")

    expected = [(code, linear_scan(code)) for code in (None, *range(10_000))]
    assert sum(industry != "Other" for _, industry in expected) == 5450
    codes_df = make_codes_df(spark, dict(expected))
    assert_rows(scheme.classify(codes_df, "code"), expected)


@pytest.mark.parametrize("n_ranges", [49, 81, 1000])
def test_queries_match_linear_scan_of_many_overlapping_ranges(
    spark, tmp_path, n_ranges
):
    randrange = random.Random(n_ranges).randrange
    ranges = [
        (f"I{n}", (low := randrange(3000)), low + randrange(30))
        for n in range(n_ranges)
    ]
    lines = [
        line for name, low, high in ranges for line in (f"{name}:", f"{low}-{high}")
    ]
    line_rows = ({"line_no": n, "line_text": line} for n, line in enumerate(lines))
    append_table_file(tmp_path, "industry_lines", line_rows)
    append_table_file(
        tmp_path, "filings", (make_filing(f"{c}", c, sic=f"{c}") for c in range(3100))
    )
    append_table_file(
        tmp_path, "facts", (make_fact(f"{code}", 1) for code in range(3100))
    )

    def linear_scan(code):
        return next(
            (name for name, low, high in ranges if low <= code <= high), "Other"
        )

    for name in ("industry_expression", "classify_industry", "classify_filings"):
        actual_df = QUERIES[name](spark, str(tmp_path)).select("cik", "industry")
        assert_rows(actual_df, [(code, linear_scan(code)) for code in range(3100)])


def test_widest_range_is_classified_without_join(spark, scheme_of):
    scheme = scheme_of("Narrow:\n7-7\nWide:\n0-2147483647")
    expected = {
        None: "Other",
        -1: "Other",
        0: "Wide",
        7: "Narrow",
        8: "Wide",
        2**31 - 1: "Wide",
    }
    classified_df = scheme.classify(make_codes_df(spark, expected), "code")
    assert "Exchange" not in get_executed_plan(classified_df)
    assert_rows(classified_df, expected.items())
