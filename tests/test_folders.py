from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.errors import MissingColumnError, NoQuartersError
from tallyhouse.plans.fundamentals import build_industry_fundamentals
from tallyhouse.plans.quarantine import quarantine_lines
from tallyhouse.reports.deliveries import audit_folders
from tallyhouse.schemas import QUARTER_FILES
from tallyhouse.sources import folders
from tests import plain
from tests.messy import BATCHES
from tests.support import (
    FACT_HEADER,
    FILING_HEADER,
    assert_rows,
    make_fact,
    make_filing,
    read_table_rows,
    to_tsv,
    write_files,
)
from tests.worked_example import FILES, TOTALS_DELIVERED_IN_2020


@pytest.mark.parametrize("file_name", QUARTER_FILES)
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_corrupted_files_split_across_partitions_match_reference_parser(
    spark, messy_warehouse, tmp_path, settings, file_name, ending
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 30_000,
            "spark.sql.files.openCostInBytes": 500,
        }
    )
    lines_by_path = defaultdict(list)
    for row in read_table_rows(messy_warehouse, "raw_files"):
        lines_by_path[row["file_path"]].append(row["header_line"])
    for row in read_table_rows(messy_warehouse, "raw_lines"):
        lines_by_path[row["file_path"]].append(row["line_text"])
    texts = {
        batch: ending.join(lines_by_path[f"{batch}/{file_name}"]) for batch in BATCHES
    }
    root = write_files(
        tmp_path, {f"{batch}/{file_name}": text for batch, text in texts.items()}
    )

    expected = [
        (b, *row)
        for b, text in texts.items()
        for row in plain.read_text(text, file_name)
    ]
    assert_rows(
        folders.read_quarter_files(spark, root, file_name, QUARTER_FILES[file_name]),
        expected,
    )


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    text = to_tsv(FILING_HEADER, [make_filing("#1", 7)])
    root = write_files(tmp_path, {"2020_Q1/sub.txt": "\ufeff" + text + text})
    expected = [("#1", 7), ("adsh", None), ("#1", 7)]
    assert_rows(folders.read_filings(spark, root).select("adsh", "cik"), expected)


def test_ignores_files_outside_quarter_folders(spark, tmp_path):
    ignored_paths = [
        "notes.txt",
        "2020_Q5/num.txt",
        "2020_Q1.bak/num.txt",
        "old/2019_Q4/num.txt",
    ]
    root = write_files(
        tmp_path / "raw data", FILES | dict.fromkeys(ignored_paths, "not\ta\theader\n1")
    )
    assert_rows(
        folders.count_by_batch(spark, root), [("2020_Q1", 16, 9), ("2021_Q1", 7, 3)]
    )


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    header = [name for name in FACT_HEADER if name != "segments"]
    root = write_files(tmp_path, FILES | {"2021_Q1/num.txt": to_tsv(header, [])})
    with pytest.raises(
        MissingColumnError, match="2021_Q1/num.txt lacks the column segments"
    ):
        folders.read_facts(spark, root)


def test_empty_file_logs_warning_and_returns_no_rows(spark, tmp_path, caplog):
    root = write_files(tmp_path, FILES | {"2021_Q1/sub.txt": ""})
    assert_rows(
        folders.read_filings(spark, root).select("batch").distinct(), [("2020_Q1",)]
    )
    assert "2021_Q1/sub.txt has no header" in caplog.text


@pytest.mark.parametrize("first_line", ["\n", " \r\n"])
def test_data_without_header_fails_unless_lenient(spark, tmp_path, caplog, first_line):
    malformed_files = {"2021_Q1/num.txt": first_line + FILES["2021_Q1/num.txt"]}
    root = write_files(tmp_path / "raw", FILES | malformed_files)
    output_dir = write_files(tmp_path / "totals", {"earlier.csv": "kept"})
    with pytest.raises(
        MissingColumnError, match="2021_Q1/num.txt has data lines but no header"
    ):
        build_industry_fundamentals(spark, root, output_dir)
    assert (tmp_path / "totals" / "earlier.csv").read_text() == "kept"

    totals_df = build_industry_fundamentals(spark, root, output_dir, lenient=True)
    assert_rows(totals_df, TOTALS_DELIVERED_IN_2020)
    assert "2021_Q1/num.txt has no header" in caplog.text
    unparsed_df = folders.read_facts(spark, root, "2021", lenient=True)
    assert_rows(unparsed_df, [("2021_Q1", *[None] * 9)] * 8)
    assert (
        folders.read_lines(spark, root).filter("file_path = '2021_Q1/num.txt'").count()
        == 8
    )


@pytest.mark.parametrize(
    ("folder", "prefix"), [("absent", ""), ("raw/2020_Q1", ""), ("raw", "2019")]
)
def test_raises_when_no_quarter_matches(spark, tmp_path, folder, prefix):
    write_files(tmp_path / "raw", FILES)
    with pytest.raises(NoQuartersError):
        folders.read_facts(spark, str(tmp_path / folder), prefix)


def test_audits_folders_on_disk(spark, tmp_path):
    extra_files = {
        "2021_Q2/sub.txt": to_tsv(FILING_HEADER[::-1], [make_filing("x", 1)]) + " \t\n",
        "2021_Q3/sub.txt": to_tsv(FILING_HEADER[::-1], []),
        "2021_Q3/num.txt": "",
        "a+b c/notes.txt": "to do\nfetch again\n",
    }
    root = write_files(tmp_path / "raw+ data", FILES | extra_files)
    audit_df = audit_folders(
        folders.list_files(spark, root), folders.read_lines(spark, root)
    )
    assert_rows(
        audit_df.drop("batch"),
        [
            ("2020_Q1/num.txt", "ok", 16, None),
            ("2020_Q1/sub.txt", "ok", 9, None),
            ("2021_Q1/num.txt", "ok", 7, False),
            ("2021_Q1/sub.txt", "ok", 3, False),
            ("2021_Q2/sub.txt", "unpaired", 1, True),
            ("2021_Q3/sub.txt", "no_rows", 0, False),
            ("2021_Q3/num.txt", "missing_column", 0, None),
            ("a+b c/notes.txt", "ignored", 1, None),
        ],
    )


def test_quarantine_routes_each_line_to_exactly_one_table(spark, tmp_path):
    # Synthetic input with deliberately corrupted lines.
    facts = [
        make_fact("good", 1),
        make_fact("", 1),
        make_fact("n", 1, qtrs="FY"),
        make_fact("d", 1, ddate=20200230),
    ]
    filings = [make_filing("good", 1, sic="140.0"), make_filing("q", 1, name='"OPEN')]
    files = {
        "2020_Q1/num.txt": to_tsv(FACT_HEADER, facts) + "\ncut\tAssets\n",
        "2020_Q1/sub.txt": to_tsv(FILING_HEADER, filings),
    }
    root = write_files(tmp_path / "raw", files)
    output_dir = str(tmp_path / "sorted")
    raw_dfs = folders.list_files(spark, root), folders.read_lines(spark, root)
    facts, filings, rejected = quarantine_lines(*raw_dfs, output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quarantine_lines(*raw_dfs, output_dir)

    assert_rows(
        rejected.selectExpr("substring_index(line_text, '\t', 1)", "reason"),
        [
            ("cut", "field_count"),
            ("q", "field_count"),
            ("", "missing_key"),
            ("n", "bad_number"),
            ("d", "bad_date"),
        ],
    )
    assert_rows(facts.select("adsh", "value"), [("good", 1)])
    assert_rows(filings.select("adsh", "sic"), [("good", 140)])
