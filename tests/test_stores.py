"""End-to-end tests of the store shared by ingested, streamed and already extracted quarters."""

import io
import zipfile

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import main
from tallyhouse.crosscheck import with_subqueries
from tallyhouse.plans.incremental import StoredTotals
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_fact,
    make_filing,
    make_unreadable,
    make_quarter_members,
    stopped_at,
    read_table_rows,
    write_files,
    make_zip,
)
from tests.worked_example import (
    FILES,
    MEMBERS,
    NEXT_BATCH,
    TOTALS,
    TOTALS_DELIVERED_IN_2020,
)

FIRST, SECOND = (make_zip(members) for members in MEMBERS.values())
FIRST_EXTRACTED = {
    path: text for path, text in FILES.items() if path.startswith("2020")
}
URL = "https://a.example"


def test_live_totals_join_late_filing_without_reading_other_quarters(spark, tmp_path):
    store_dir = str(tmp_path / "store")

    def ingest_archive(archive_id, file_name, zip_bytes):
        row = {"archive_id": archive_id, "file_name": file_name, "zip_bytes": zip_bytes}
        append_table_file(tmp_path, "quarter_archives", [row])
        return QUERIES["stream_archives_to_totals"](
            spark, str(tmp_path), store_dir
        ).select("value")

    append_table_file(tmp_path, "industry_lines", [])
    assert ingest_archive(
        1, "2020q1.zip", make_zip(make_quarter_members([make_fact("a", 5)], []))
    ).isEmpty()
    with stopped_at("totals/commits"):
        ingest_archive(
            2, "2020q1.zip", make_zip(make_quarter_members([], [make_filing("a", 1)]))
        )
    assert_rows(ingest_archive(3, "2020q2.zip", b""), [(5,)])

    make_unreadable(tmp_path.glob("store/f*s/load=*/batch=2020_Q1/*.parquet"))
    restated_members = make_quarter_members(
        [make_fact("b", 7)], [make_filing("b", 1, filed=20210301)]
    )
    assert_rows(ingest_archive(4, "2021q1.zip", make_zip(restated_members)), [(7,)])


def test_live_totals_include_existing_data_and_reflect_batch_withdrawal(
    spark, scheme, tmp_path
):
    store_dir = write_files(tmp_path / "store", FIRST_EXTRACTED)
    main(
        [
            "live-totals",
            write_files(tmp_path / "staged", {"2021q1.zip": SECOND}),
            store_dir,
        ]
    )
    assert_rows(StoredTotals(spark, store_dir, scheme).read(), TOTALS)
    main(["withdraw", store_dir, str(tmp_path / "latest"), NEXT_BATCH])
    assert_rows(StoredTotals(spark, store_dir, scheme).read(), TOTALS_DELIVERED_IN_2020)


def test_live_totals_match_totals_from_extracted_archives(
    spark, messy_warehouse, tmp_path
):
    files, lines = [], []
    for row in read_table_rows(messy_warehouse, "quarter_archives"):
        status, _ = plain.open_archive(row["file_name"], row["zip_bytes"])
        for member in ("num.txt", "sub.txt") if status == "sound" else ():
            text = zipfile.ZipFile(io.BytesIO(row["zip_bytes"])).read(member).decode()
            header, *data_lines = text.replace("\r\n", "\n").split("\n")
            path = f"{plain.parse_batch(row['file_name'])}/{row['archive_id']}/{member}"
            files.append({"file_path": path, "header_line": header})
            lines += ({"file_path": path, "line_text": line} for line in data_lines)
    scheme_lines = read_table_rows(messy_warehouse, "industry_lines")
    for table_name, rows in {
        "raw_files": files,
        "raw_lines": lines,
        "industry_lines": scheme_lines,
    }.items():
        append_table_file(tmp_path, table_name, rows)

    totals_sql = """SELECT year, industry, sum(value) AS value, metric
                FROM (FROM raw_reported WHERE sic IS NOT NULL
                      QUALIFY standing = max(standing) OVER (PARTITION BY cik, tag, ddate))
                JOIN metrics USING (tag) GROUP BY ALL"""
    expected_sql = with_subqueries(totals_sql).replace("/(num|sub)", r"/\d+/(num|sub)")
    actual_df = QUERIES["stream_archives_to_totals"](spark, messy_warehouse)
    assert_matches_sql(actual_df, str(tmp_path), expected_sql)
