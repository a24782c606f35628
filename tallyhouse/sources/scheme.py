"""Read an industry classification scheme from a sectioned text file.

A line ending in a colon starts an industry section, and the ``low-high`` lines below it are its
inclusive SIC code ranges::

    Energy:
    1200-1399
    2900-2999
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, ltrim, posexplode, split

from tallyhouse.errors import SchemeError
from tallyhouse.operators.industries import CodeRange, IndustryScheme, standard_scheme

_PADDING_PATTERN = r"(?U)\A\s+|\s+\z"
_RANGE_PATTERN = r"\A\+?([0-9]+) *- *\+?([0-9]+)\z"


def read_scheme(spark: SparkSession, path: str | None) -> IndustryScheme:
    """Read a scheme from a text file, or use the standard twelve industries if ``path`` is None."""
    if path is None:
        return standard_scheme(spark)
    text_df = spark.read.text(str(path), wholetext=True)
    lines_df = text_df.select(
        posexplode(split(ltrim("value", lit("\N{BYTE ORDER MARK}")), "\n"))
    )
    return parse_scheme(lines_df.selectExpr("pos + 1 AS line_no", "col AS line_text"))


def parse_scheme(lines_df: DataFrame) -> IndustryScheme:
    """Parse a scheme from ``(line_no, line_text)`` rows.

    Raises ``SchemeError`` for a range before the first industry, a duplicate industry, or a
    malformed line, so that a job fails before it reads or overwrites any data.
    """
    entries_df = _parse_entries(lines_df)
    rows = sorted(entries_df.collect(), key=lambda row: row.line_no)
    if invalid_row := next((row for row in rows if row.problem), None):
        raise SchemeError(
            f"line {invalid_row.line_no}, {invalid_row.text!r}: {invalid_row.problem}"
        )
    code_ranges = [
        CodeRange(row.industry, row.priority, row.sic_lo, row.sic_hi) for row in rows
    ]
    return IndustryScheme(entries_df.select(*CodeRange._fields), code_ranges)


def _parse_entries(lines_df: DataFrame) -> DataFrame:
    """Return one row per non-empty code range and one per invalid line."""
    # A scheme is a single hand-maintained file parsed in line order, so it needs no shuffle.
    stripped_df = lines_df.coalesce(1).selectExpr(
        "spark_partition_id() AS file",
        "line_no",
        f"regexp_replace(line_text, r'{_PADDING_PATTERN}', '') AS text",
        "IF(endswith(text, ':'), left(text, length(text) - 1), NULL) AS heading",
    )
    parsed_df = stripped_df.filter("text != ''").selectExpr(
        "*",
        f"try_cast(regexp_extract(text, r'{_RANGE_PATTERN}', 1) AS INT) AS sic_lo",
        f"try_cast(regexp_extract(text, r'{_RANGE_PATTERN}', 2) AS INT) AS sic_hi",
        "last(heading) IGNORE NULLS OVER (PARTITION BY file ORDER BY line_no) AS industry",
        "int(count(heading) OVER (PARTITION BY file ORDER BY line_no)) AS priority",
        "min(line_no) OVER (PARTITION BY file, heading) AS first_use",
    )
    validation_expr = """
        CASE WHEN heading IS NOT NULL THEN IF(first_use < line_no, 'repeated industry', NULL)
             WHEN sic_lo IS NULL OR sic_hi IS NULL THEN 'neither an industry nor a range'
             WHEN priority = 0 THEN 'range before the first industry' END AS problem"""
    return parsed_df.selectExpr("*", validation_expr).filter(
        "problem IS NOT NULL OR sic_lo <= sic_hi"
    )
