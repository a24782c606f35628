"""Test data builders and assertion helpers. All rows are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.records import with_sic_code
from tallyhouse.sources.tables import TABLE_SCHEMAS
from tallyhouse.storage.filesystem import Folder

FACT_HEADER = "adsh tag version ddate qtrs uom segments coreg value footnote".split()
FILING_HEADER = "adsh cik name sic form filed prevrpt".split()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(28,4)": pa.decimal128(28, 4),
}


def make_fact(adsh: str, value: object, **overrides: object) -> dict:
    """Build a fact row for an eligible Assets balance, then apply ``overrides``."""
    defaults = {
        "batch": "2020_Q1",
        "tag": "Assets",
        "version": "us-gaap/2019",
        "ddate": 20191231,
        "qtrs": 0,
        "uom": "USD",
    }
    amount = None if value is None else Decimal(str(value))
    return defaults | {"adsh": adsh, "value": amount} | overrides


def make_filing(adsh: str, cik: int, **overrides: object) -> dict:
    """Build a filing row for an eligible healthcare annual report, then apply ``overrides``."""
    defaults = {
        "batch": "2020_Q1",
        "name": f"COMPANY {cik}",
        "sic": "2834",
        "form": "10-K",
        "period": 20191231,
        "filed": 20200301,
        "accepted": datetime(2020, 3, 1, 12, tzinfo=timezone.utc),
        "prevrpt": 0,
    }
    return defaults | {"adsh": adsh, "cik": cik} | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` as if it were read from the named warehouse table."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows))
    return with_sic_code(df) if table_name == "filings" else df


def append_table_file(warehouse: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a warehouse table, so streams never read a partial file."""
    table_dir = warehouse / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_table_rows(warehouse: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{table_name}.parquet").to_pylist()


def to_tsv(header: Sequence[str], rows: Iterable[dict], line_ending: str = "\n") -> str:
    records = (
        ["" if row.get(name) is None else str(row[name]) for name in header]
        for row in rows
    )
    return "".join("\t".join(fields) + line_ending for fields in (header, *records))


def write_files(root: Path, contents: Mapping[str, str | bytes]) -> str:
    for rel_path, content in contents.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root / rel_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_unreadable(files: Iterable[Path]) -> None:
    """Corrupt the given files so that a job fails if it reads any of them."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"spoilt for the test")


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_quarter_members(
    facts: Iterable[dict], filings: Iterable[dict]
) -> dict[str, str]:
    return {
        "num.txt": to_tsv(FACT_HEADER, facts),
        "sub.txt": to_tsv(FILING_HEADER, filings),
    }


def filter_by_batch(rows: Iterable[dict], batch: str) -> list[dict]:
    return [row for row in rows if row["batch"] == batch]


@contextmanager
def stopped_at(marker: str) -> Iterator[None]:
    """Fail the job after it writes data but before a marker file whose path contains ``marker``."""
    original_mark = Folder.mark

    def mark_or_fail(folder: Folder, rel_path: str) -> None:
        if marker in folder / rel_path:
            raise InterruptedError("stopped on cue")
        original_mark(folder, rel_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on cue"
    ):
        patch.setattr(Folder, "mark", mark_or_fail)
        yield


def run_sql(warehouse: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the warehouse tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(warehouse).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, the rest exactly."""
    is_double = [dtype == "double" for _, dtype in df.dtypes]

    def exact_key(row: Sequence) -> list:
        return [
            (value is not None, value)
            for value, skip in zip(row, is_double, strict=True)
            if not skip
        ]

    actual_rows = sorted(df.collect(), key=exact_key)
    expected_rows = sorted(expected, key=exact_key)
    assert [exact_key(row) for row in actual_rows] == [
        exact_key(row) for row in expected_rows
    ]
    for row, expected_row in zip(actual_rows, expected_rows):
        for value, expected_value in zip(row, expected_row):
            assert value == expected_value or math.isclose(
                value, expected_value, abs_tol=1e-12
            ), row


def assert_matches_sql(df: DataFrame, warehouse: str, sql: str) -> None:
    columns, rows = run_sql(warehouse, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def iter_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_counts(node.children().apply(index))

    df.collect()
    return list(iter_counts(df._jdf.queryExecution().executedPlan()))
