"""Readers for extracted quarter folders: ``<root>/YYYY_QN/num.txt`` and ``sub.txt``.

Column order varies between quarters, but Spark's CSV reader maps columns by position. The files
are therefore scanned once as plain, splittable text, and each line is parsed against its own
file's header, using the same expressions as the archive reader.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingColumnError, NoQuartersError
from tallyhouse.functions.fields import is_data_line
from tallyhouse.operators.selection import Selection, count_rows_by_key
from tallyhouse.schemas import (
    FACTS_FILE,
    FACT_SCHEMA,
    FILINGS_FILE,
    FILING_SCHEMA,
    QUARTER_FILES,
)
from tallyhouse.sources.records import cast_fields, with_text_fields
from tallyhouse.sources.unzip import column_names
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.listing import files_below, spread_out
from tallyhouse.storage.task_files import open_file

_log = logging.getLogger(__name__)

QUARTER_FOLDER_PATTERN = "[0-9][0-9][0-9][0-9]_Q[1-4]"

# Two Unicode noncharacters, used as the delimiter so each line is parsed as a single field.
_NO_SEPARATOR = "\uffff\ufffe"


def read_facts(
    spark: SparkSession, root: str, prefix: str = "", lenient: bool = False
) -> DataFrame:
    """Read each quarter's ``num.txt`` as typed rows with a ``batch`` column."""
    return read_quarter_files(
        spark, root, FACTS_FILE, FACT_SCHEMA, prefix, lenient=lenient
    )


def read_filings(
    spark: SparkSession, root: str, prefix: str = "", lenient: bool = False
) -> DataFrame:
    """Read each quarter's ``sub.txt`` as typed rows with a ``batch`` column."""
    return read_quarter_files(
        spark, root, FILINGS_FILE, FILING_SCHEMA, prefix, lenient=lenient
    )


def read_for_selection(
    spark: SparkSession,
    root: str,
    selection: Selection,
    prefix: str = "",
    lenient: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read facts and filings, dropping lines that cannot match ``selection`` before parsing."""
    fact_substrings = [selection.taxonomy] if selection.tags is None else selection.tags
    forms = selection.forms
    return (
        read_quarter_files(
            spark, root, FACTS_FILE, FACT_SCHEMA, prefix, fact_substrings, lenient
        ),
        read_quarter_files(
            spark, root, FILINGS_FILE, FILING_SCHEMA, prefix, forms, lenient
        ),
    )


def read_quarter_files(
    spark: SparkSession,
    root: str,
    file_name: str,
    schema: StructType,
    prefix: str | tuple[str, ...] = "",
    substrings: Collection[str] = (),
    lenient: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read ``file_name`` from each quarter folder whose name starts with any given ``prefix``.

    Unrelated files and non-matching folders are never opened. If ``substrings`` is given, only
    lines containing at least one of them are parsed.

    Raises ``NoQuartersError`` if no folder matches, and ``MissingColumnError`` if a header lacks a
    column of ``schema`` that is not ``optional`` or if a file has data but no header. With
    ``lenient``, a headerless file logs a warning instead, and each line becomes a row of nulls.
    """
    folder = Folder(spark, root)
    files = [
        f
        for f in folder.find(f"{QUARTER_FOLDER_PATTERN}/{file_name}")
        if f.startswith(prefix)
    ]
    if not files:
        prefix_hint = f" starting with {prefix!r}" if prefix else ""
        raise NoQuartersError(
            f"no quarter folder YYYY_QN{prefix_hint} in {root} has a {file_name}"
        )
    headers = {file: line for file, line in folder.first_lines(files).items() if line}
    positions = {
        f: _get_column_positions(folder / f, header, schema, optional)
        for f, header in headers.items()
    }
    headerless_paths = [folder / file for file in files if file not in headers]
    for path in headerless_paths:
        if (
            not lenient
            and not spark.read.text(path).filter(is_data_line(col("value"))).isEmpty()
        ):
            raise MissingColumnError(
                f"{path} has data lines but no header in its first line"
            )
        _log.warning("%s has no header, so no figure can be read from it", path)

    # The text reader is faster, so prefer it when the line filter already drops the headers.
    text_paths = headerless_paths
    csv_paths = [folder / file for file in headers]
    if substrings and not any(
        text in line for text in substrings for line in headers.values()
    ):
        text_paths = headerless_paths + csv_paths
        csv_paths = []
    scans = [spark.read.text(text_paths, lineSep="\n")] if text_paths else []
    scans += [_read_data_lines(spark, csv_paths)] if csv_paths else []
    line_filter = (
        reduce(or_, map(col("value").contains, substrings)) if substrings else lit(True)
    )
    file_path = substring_index("_metadata.file_path", "/", -2)
    lines = reduce(
        DataFrame.union,
        (_select_lines(scan.filter(line_filter), file_path) for scan in scans),
    )

    parsed = with_text_fields(
        lines.withColumn("places", _column_positions_by_file(positions)), schema
    )
    return parsed.select(expr("left(file_path, 7) AS batch"), *cast_fields(schema))


def count_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(batch, n_facts, n_filings)`` per quarter with data, including headerless files."""
    facts, filings = (
        read(spark, root, lenient=True) for read in (read_facts, read_filings)
    )
    return count_rows_by_key(facts, filings, "batch")


def list_quarter_folders(spark: SparkSession, root: str) -> dict[str, bool]:
    """Map each quarter folder containing a source file to whether it has both files.

    The result stays small because there is at most one entry per calendar quarter.
    """
    files = Folder(spark, root).find(
        f"{QUARTER_FOLDER_PATTERN}/{{{','.join(QUARTER_FILES)}}}"
    )
    file_counts = Counter(file.partition("/")[0] for file in files)
    return {batch: count == len(QUARTER_FILES) for batch, count in file_counts.items()}


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(file_path, header_line)`` for every file under ``root``.

    Unexpected files are included so that audits can report them.
    """
    header = "IF(is_header, line_text, NULL) AS header_line"
    return _read_first_lines(spark, root).selectExpr("file_path", header)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(line_id, file_path, line_text)`` for all raw data lines under ``root``, for audits.

    ``line_id`` is unique within a single read; it is not a line number.
    """
    location = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    scan = _read_data_lines(spark, [str(root)], recursiveFileLookup=True)
    # The scan drops each file's first non-blank line, so add back those that are not headers.
    skipped = _read_first_lines(spark, root).filter("NOT is_header").drop("is_header")
    lines = _select_lines(scan, _relative_path(spark, root, location)).unionByName(
        skipped
    )
    return lines.select(monotonically_increasing_id().alias("line_id"), "*")


def _read_first_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each file's first non-blank line, flagging it as a header if it starts the file."""

    def read_first_line(location: str) -> tuple[str, bool] | None:
        with open_file(location) as stream:
            lines = enumerate(line.decode("utf-8-sig", "replace") for line in stream)
            return next(
                ((line.rstrip("\r\n"), n == 0) for n, line in lines if line.strip()),
                None,
            )

    @arrow_udf("line_text string, is_header boolean")
    def first_line_udf(locations: pa.Array) -> pa.Array:
        result_type = pa.struct({"line_text": pa.string(), "is_header": pa.bool_()})
        return pa.array(map(read_first_line, locations.to_pylist()), result_type)

    files = spread_out(files_below(spark, root)).withColumn(
        "opening", first_line_udf("location")
    )
    return files.select(
        _relative_path(spark, root, col("location")).alias("file_path"), "opening.*"
    )


def _relative_path(spark: SparkSession, root: str, location: Column) -> Column:
    return substr(location, lit(len(f"{Folder(spark, root).location()}/") + 1))


def _read_data_lines(spark: SparkSession, paths: list[str], **options) -> DataFrame:
    """Read whole lines into ``value``. Only the CSV reader can skip headers in a single scan."""
    dialect = {"sep": _NO_SEPARATOR, "quote": "", "lineSep": "\n"}
    return spark.read.csv(paths, "value string", header=True, **dialect, **options)


def _get_column_positions(
    path: str, header: str, schema: StructType, optional: Collection[str]
) -> tuple[int, ...]:
    """Return each schema column's index in the header, or -1 for a missing optional column."""
    names = column_names(header)
    if missing := [
        name for name in schema.names if name not in names and name not in optional
    ]:
        raise MissingColumnError(f"{path} lacks the column {', '.join(missing)}")
    return tuple(names.index(name) if name in names else -1 for name in schema.names)


def _column_positions_by_file(positions: Mapping[str, tuple[int, ...]]) -> Column:
    """Build a CASE expression that maps ``file_path`` to the file's column positions.

    There are only a few distinct layouts, so no join is needed.
    """
    files_by_layout = defaultdict(list)
    for file, layout in positions.items():
        files_by_layout[layout].append(file)
    case_expr = when(lit(False), lit([0]))
    for layout, files in files_by_layout.items():
        case_expr = case_expr.when(col("file_path").isin(files), lit(list(layout)))
    return case_expr


def _select_lines(df: DataFrame, file_path: Column) -> DataFrame:
    line = expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return df.select(file_path.alias("file_path"), line.alias("line_text"))
