"""Batch jobs that run against a warehouse directory and write to a fresh scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import metrics, series
from tallyhouse.operators.restatements import FIGURE_KEY, latest_figures
from tallyhouse.operators.selection import (
    ALL_TAGS,
    FILING_KEY,
    Selection,
    union_deliveries,
    get_reported_figures,
)
from tallyhouse.plans.incremental import StoredFigures, StoredTotals
from tallyhouse.plans.publishing import publish_company_figures, publish_totals
from tallyhouse.plans.quarantine import quarantine_lines
from tallyhouse.schemas import (
    ASSETS_TAG,
    FILINGS_FILE,
    FILING_SCHEMA,
    LIABILITIES_TAG,
    QUARTER_FILES,
    REPURCHASES_TAG,
    STORED_TABLES,
)
from tallyhouse.sources.landing import LandedStore, open_quarter_files
from tallyhouse.sources.records import split_quarter_file_lines, cast_fields
from tallyhouse.sources.tables import Warehouse
from tallyhouse.storage.scratch import create_scratch_folder

FIRST_NEW_BATCH = "2023_Q1"


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that would silently parse as nulls, each with its rejection reason."""
    warehouse = Warehouse(spark, data_dir)
    target = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    return quarantine_lines(
        warehouse.table("raw_files"), warehouse.table("raw_lines"), target
    ).quarantine


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the annual-report figures from the typed tables and the raw quarter files."""
    warehouse = Warehouse(spark, data_dir)
    files = warehouse.table("raw_files")
    lines = warehouse.table("raw_lines")
    raw_facts, raw_filings = (
        split_quarter_file_lines(files, lines, file_name, schema).select(
            "batch", *cast_fields(schema)
        )
        for file_name, schema in QUARTER_FILES.items()
    )
    return union_deliveries(
        get_reported_figures(warehouse.facts, warehouse.filings),
        get_reported_figures(raw_facts, raw_filings),
    )


def classify_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing with its numeric SIC code and industry."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.scheme.classify(
        warehouse.filings.select(*FILING_KEY, "cik", "sic")
    )


def latest_filed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently filed annual value per company, tag and date, with its filing."""
    warehouse = Warehouse(spark, data_dir)
    latest = latest_figures(
        get_reported_figures(warehouse.facts, warehouse.filings), carry=["batch"]
    )
    return latest.select(*FIGURE_KEY, "value", "filed", "adsh", "batch", "sic")


def preview_company_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the company panel in a deterministic order."""
    warehouse = Warehouse(spark, data_dir)
    top_rows = series.preview(
        latest_figures(get_reported_figures(warehouse.facts, warehouse.filings)),
        FIGURE_KEY,
    )
    return metrics.with_year_and_industry(top_rows, warehouse.scheme).select(
        "row_no", *metrics.PANEL_COLUMNS
    )


def catalog_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute industry totals for the user-defined metric catalog."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.catalog_totals(
        warehouse.facts, warehouse.filings, warehouse.scheme, warehouse.metrics
    )


def industry_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish industry totals for the four built-in metrics as CSV and read them back."""
    warehouse = Warehouse(spark, data_dir)
    totals = metrics.industry_totals(
        warehouse.facts, warehouse.filings, warehouse.scheme
    )
    return publish_totals(totals, create_scratch_folder(spark, "totals"))


def write_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish industry totals for the four built-in metrics as CSV, then append liabilities."""
    warehouse = Warehouse(spark, data_dir)
    inputs = (warehouse.facts, warehouse.filings, warehouse.scheme)
    target = create_scratch_folder(spark, "totals")
    publish_totals(metrics.industry_totals(*inputs), target)
    liability_totals = metrics.industry_totals(
        *inputs, {"liabilities": LIABILITIES_TAG}
    )
    return publish_totals(liability_totals, target, append=True)


def read_output_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's latest figures as CSV and read them back."""
    warehouse = Warehouse(spark, data_dir)
    return publish_company_figures(
        warehouse.facts, warehouse.filings, create_scratch_folder(spark, "figures")
    )


def company_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's time series of assets and stock repurchases from the published CSV."""
    return series.build_numbered_series(
        read_output_parts(spark, data_dir), [ASSETS_TAG, REPURCHASES_TAG]
    )


def upsert_latest_facts(
    spark: SparkSession, data_dir: str, first_new_batch: str = FIRST_NEW_BATCH
) -> DataFrame:
    """Store the latest figures from historical quarters, then upsert the new quarters."""
    historical, incoming = _split_at_batch(
        Warehouse(spark, data_dir), ALL_TAGS, first_new_batch
    )
    figures = StoredFigures(spark, create_scratch_folder(spark, "stored-figures"))
    base_version = figures.merge(historical)
    figures.merge(incoming)
    return figures.read(since=base_version).drop("sic", "first_filed")


def refresh_industry_totals(
    spark: SparkSession, data_dir: str, first_new_batch: str = FIRST_NEW_BATCH
) -> DataFrame:
    """Store the totals for historical quarters, apply the new quarters, and return the changes."""
    warehouse = Warehouse(spark, data_dir)
    totals = StoredTotals(
        spark, create_scratch_folder(spark, "stored-totals"), warehouse.scheme
    )
    historical, incoming = _split_at_batch(warehouse, totals.selection, first_new_batch)
    base_version = totals.refresh(historical)
    totals.refresh(incoming)
    return totals.changes_since(base_version)


def _split_at_batch(
    warehouse: Warehouse, selection: Selection, batch: str
) -> tuple[DataFrame, DataFrame]:
    """Split the reported figures into those before ``batch`` and those from ``batch`` onward.

    The batch predicate is pushed down to both table scans.
    """
    reported = get_reported_figures(warehouse.facts, warehouse.filings, selection)
    return reported.filter(col("batch") < batch), reported.filter(col("batch") >= batch)
