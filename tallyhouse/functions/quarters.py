"""Format and parse quarter names: ``YYYY_QN`` for batches and folders, ``YYYYqN.zip`` for archives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_replace,
    substring,
    substring_index,
    try_make_timestamp,
    when,
)

_ARCHIVE_NAME_PATTERN = r"\A([0-9]{4})q([1-4])\.zip\z"
_QUARTER_FILE_PATTERN = r"\A[0-9]{4}_Q[1-4]/(?:num|sub)\.txt\z"


def batch_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a ``YYYY_QN`` batch label, or null if the year is null."""
    return when(year.isNotNull(), format_string("%04d_Q%d", year, quarter))


def archive_url(year: Column, quarter: Column, base_url: str) -> Column:
    """Build the quarter's archive URL under ``base_url``, or null if the year is null."""
    url = format_string("%s/%04dq%d.zip", lit(base_url.rstrip("/")), year, quarter)
    return when(year.isNotNull(), url)


def parse_archive_batch(file_name: Column) -> Column:
    """Parse the batch label from a ``YYYYqN.zip`` file name; null for any other name."""
    return when(
        file_name.rlike(_ARCHIVE_NAME_PATTERN),
        regexp_replace(file_name, _ARCHIVE_NAME_PATTERN, "$1_Q$2"),
    )


def parse_file_batch(file_path: Column) -> Column:
    """Parse the batch label from ``YYYY_QN/num.txt`` or ``YYYY_QN/sub.txt``; null otherwise."""
    return when(
        file_path.rlike(_QUARTER_FILE_PATTERN), substring_index(file_path, "/", 1)
    )


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def batch_year(batch: Column) -> Column:
    """Extract the year from a batch label as a string."""
    return substring(batch, 1, 4)


def batch_quarter(batch: Column) -> Column:
    """Extract the quarter number from a batch label."""
    return substring(batch, 7, 1).try_cast("int")


def batch_start(batch: Column) -> Column:
    """Return the UTC start timestamp of a batch's quarter, or null if it is not a valid quarter."""
    year = batch_year(batch).try_cast("int")
    month = batch_quarter(batch) * 3 - 2
    zero = lit(0)
    return try_make_timestamp(year, month, lit(1), zero, zero, zero, lit("UTC"))
