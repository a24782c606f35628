"""Data quality audits of source deliveries, to run before relying on downstream results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    when,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import is_data_line, split_fields
from tallyhouse.functions.quarters import base_name, parse_file_batch
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.selection import (
    FILING_KEY,
    INDUSTRY_METRICS,
    Selection,
    count_rows_by_key,
)
from tallyhouse.operators.sizing import repartition_by_size
from tallyhouse.schemas import QUARTER_FILES
from tallyhouse.sources.archives import with_digest, with_size, with_status
from tallyhouse.storage.scratch import materialize

FULL_FACT_KEY = [
    *FILING_KEY,
    "tag",
    "version",
    "ddate",
    "qtrs",
    "uom",
    "segments",
    "coreg",
]


def audit_folders(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each raw file's status, data line count and whether its header changed.

    The status is the first match among ``ignored``, ``missing_column``, ``unpaired``, ``no_rows``
    and ``ok``. Each header is compared with that of the same file in its previous batch.
    """
    line_counts = (
        lines.filter(is_data_line(col("line_text")))
        .groupBy("file_path")
        .agg(count("*").alias("n_lines"))
    )
    path = col("file_path")
    file_stats = (
        files.join(line_counts, "file_path", "left")
        .fillna({"n_lines": 0})
        .withColumns({"batch": parse_file_batch(path), "name": base_name(path)})
    )
    is_unrecognized = isnull("batch")
    # Each unrecognized file gets its own partition, so both windows stay bounded in size.
    folder_window = Window.partitionBy(coalesce("batch", path))
    file_name_window = Window.partitionBy(when(is_unrecognized, path), "name").orderBy(
        "batch"
    )

    required_columns = coalesce(
        *(
            when(col("name") == name, lit(schema.names))
            for name, schema in QUARTER_FILES.items()
        )
    )
    header = col("header_line")
    is_missing_column = header.isNull() | (
        size(array_except(required_columns, split_fields(header))) > 0
    )
    status = (
        when(is_unrecognized, "ignored")
        .when(is_missing_column, "missing_column")
        .when(count("*").over(folder_window) < len(QUARTER_FILES), "unpaired")
        .when(col("n_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    header_changed = header != lag(header).over(file_name_window)
    return file_stats.select(
        path,
        "batch",
        status.alias("status"),
        "n_lines",
        header_changed.alias("header_changed"),
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report each staged archive's status, size and, for duplicates, the first delivery's ID."""
    metadata = with_digest(with_status(with_size(archives))).select(
        "archive_id", "file_name", "batch", "status", "digest", "n_bytes"
    )
    materialized = materialize(metadata, "archive-audit")
    dedup_key = ["file_name", "digest"]
    first_deliveries = materialized.groupBy(*dedup_key).agg(
        F.min("archive_id").alias("first_id")
    )
    return join_group_summary(materialized, first_deliveries, dedup_key).selectExpr(
        "archive_id",
        "batch",
        "status",
        "n_bytes",
        "nullif(first_id, archive_id) AS duplicate_of",
    )


def compute_filter_funnel(
    facts: DataFrame, filings: DataFrame, selection: Selection = INDUSTRY_METRICS
) -> DataFrame:
    """Count the facts dropped by each selection rule and the facts ``kept``, per batch."""
    flagged = facts.withColumn(
        "dropped_for", _first_failed_rule(selection.fact_rules())
    )
    # Only passing facts need their filing; the rest are aggregated per batch before the join.
    filing_id = when(isnull("dropped_for"), col("adsh")).alias("adsh")
    counts = flagged.groupBy("batch", filing_id, "dropped_for").agg(
        count("*").alias("n_facts")
    )

    filing_outcome = coalesce(_first_failed_rule(selection.filing_rules()), lit("kept"))
    filing_outcomes = filings.select(
        *FILING_KEY, filing_outcome.alias("verdict")
    ).distinct()
    outcome = coalesce("dropped_for", "verdict", lit("no_filing"))
    return (
        counts.join(filing_outcomes, FILING_KEY, "left")
        .groupBy("batch", outcome.alias("outcome"))
        .agg(F.sum("n_facts").alias("n_facts"))
    )


def reconcile_batches(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Count orphan facts and empty, duplicate or relisted filings per batch.

    An orphan fact has no filing in its batch. It is misplaced if the filing is in another batch.
    """
    row_counts = count_rows_by_key(facts, filings, *FILING_KEY).toDF(
        *FILING_KEY, "facts", "copies"
    )
    first_batch = expr("min(IF(copies > 0, batch, NULL))").over(
        Window.partitionBy("adsh")
    )
    agg_exprs = (
        "sum(facts) AS n_facts",
        "sum(IF(copies = 0, facts, 0)) AS n_orphan_facts",
        "sum(IF(copies = 0 AND first_listed IS NOT NULL, facts, 0)) AS n_misplaced_facts",
        "count_if(copies > 0) AS n_filings",
        "sum(greatest(copies - 1, 0)) AS n_repeated_filings",
        "count_if(copies > 0 AND facts = 0) AS n_empty_filings",
        "count_if(copies > 0 AND first_listed < batch) AS n_relisted_filings",
    )
    with_first_batch = row_counts.withColumn("first_listed", first_batch)
    return with_first_batch.groupBy("batch").agg(*map(expr, agg_exprs))


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Find facts duplicated within a filing and flag those with conflicting values."""
    repartitioned = repartition_by_size(
        facts.select(*FULL_FACT_KEY, "value"), FULL_FACT_KEY
    )
    grouped = repartitioned.groupBy(*FULL_FACT_KEY).agg(
        count("*").alias("n_rows"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
        count("value").alias("n_filled"),
    )
    has_conflict = expr(
        "n_filled > 0 AND (n_filled < n_rows OR low_value != high_value)"
    )
    return (
        grouped.filter("n_rows > 1")
        .withColumn("conflicting", has_conflict)
        .drop("n_filled")
    )


def audit_period_dates(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Report each filing's period end dates that are ``invalid`` or ``after_filing``."""
    periods = facts.groupBy(*FILING_KEY, "ddate").agg(count("*").alias("n_facts"))
    filing_dates = filings.select(*FILING_KEY, "cik", "filed").distinct()
    period_end = col("ddate")
    problem = when(parse_date(period_end).isNull(), "invalid").when(
        period_end > col("filed"), "after_filing"
    )
    return (
        periods.join(filing_dates, FILING_KEY, "left")
        .select(
            *FILING_KEY, "ddate", problem.alias("problem"), "cik", "filed", "n_facts"
        )
        .filter(isnotnull("problem"))
    )


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all rules."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
