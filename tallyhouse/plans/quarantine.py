"""Quarantine malformed raw lines that the lenient readers would silently parse as nulls."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.types import NumericType, StructType

from tallyhouse.functions.dates import parse_date
from tallyhouse.schemas import FACTS_FILE, FACT_SCHEMA, FILINGS_FILE, FILING_SCHEMA
from tallyhouse.sources.records import split_quarter_file_lines, cast_field


class _LineRules(NamedTuple):
    file_name: str
    schema: StructType
    keys: tuple[str, ...]
    date: str


_LINE_RULES = {
    "facts": _LineRules(FACTS_FILE, FACT_SCHEMA, ("adsh", "tag", "ddate"), "ddate"),
    "filings": _LineRules(
        FILINGS_FILE, FILING_SCHEMA, ("adsh", "cik", "filed"), "filed"
    ),
}

_QUARANTINE_TABLE = "quarantine"
_REJECTED_COLUMNS = ["line_id", "file_path", "reason", "line_text"]


class QuarantineResult(NamedTuple):
    """Valid lines as typed rows, and unmodified rejected lines with their rejection reason."""

    facts: DataFrame
    filings: DataFrame
    quarantine: DataFrame


def quarantine_lines(
    files: DataFrame, lines: DataFrame, target: str
) -> QuarantineResult:
    """Route each data line of the quarter files to one of three Parquet tables under ``target``.

    A line is rejected for the first reason that applies: ``field_count``, ``missing_key``,
    ``bad_number`` or ``bad_date``. A single partitioned write produces ``table=facts``,
    ``table=filings`` and ``table=quarantine``, so each line is parsed once and written to exactly
    one table. The target must not exist yet, so earlier quarantined lines are never overwritten.
    """
    facts, filings = (_classify_lines(files, lines, table) for table in _LINE_RULES)
    classified = facts.unionByName(filings, allowMissingColumns=True)
    classified.write.parquet(target, partitionBy="table")

    stored = files.sparkSession.read.schema(classified.schema).parquet(target)
    columns_by_table = {
        table: ["batch", *rules.schema.names] for table, rules in _LINE_RULES.items()
    }
    return QuarantineResult(
        **{
            table: stored.filter(col("table") == table).select(*columns)
            for table, columns in (
                columns_by_table | {_QUARANTINE_TABLE: _REJECTED_COLUMNS}
            ).items()
        }
    )


def _classify_lines(files: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Parse and validate one table's raw lines, labeling each with its destination ``table``."""
    file_name, schema, keys, date_column = _LINE_RULES[table]
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in numeric_columns)
    )
    # Count non-nulls before and after casting: a field that becomes null was not a valid number.
    pre_cast_checks = {
        "lacks_key": reduce(or_, map(isnull, keys)),
        "n_delivered": non_null_count,
    }
    parsed = (
        split_quarter_file_lines(files, lines, file_name, schema)
        .withColumns(pre_cast_checks)
        .withColumns({field.name: cast_field(field) for field in schema})
    )
    reason = (
        when(expr("n_fields != width"), "field_count")
        .when(col("lacks_key"), "missing_key")
        .when(non_null_count < col("n_delivered"), "bad_number")
        .when(parse_date(col(date_column)).isNull(), "bad_date")
    )
    return parsed.withColumn("reason", reason).selectExpr(
        f"IF(reason IS NULL, '{table}', '{_QUARANTINE_TABLE}') AS `table`",
        *(f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in _REJECTED_COLUMNS),
        "batch",
        *schema.names,
    )
