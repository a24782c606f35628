"""Entry points that run a streaming job on a warehouse folder until all files are processed.

With a ``target``, later runs resume from its checkpoint and read only new files. Without one, the
job starts from the beginning in a scratch folder. The number of state store partitions is fixed by
the session's shuffle partition count on the first run.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.selection import ALL_TAGS
from tallyhouse.plans.incremental import StoredFigures, StoredTotals
from tallyhouse.sources.holdings import QuarterStore
from tallyhouse.sources.records import with_sic_code
from tallyhouse.sources.tables import Warehouse
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.streaming.activity import start_activity_stream, read_activity
from tallyhouse.streaming.archives import ArrivalStore, land_arriving_archives
from tallyhouse.streaming.figures import (
    apply_quarters,
    watch_store,
    start_figures_stream,
    start_totals_stream,
)
from tallyhouse.streaming.matching import (
    start_annual_facts_stream,
    read_annual_facts,
    count_dropped_late_rows,
)

_log = logging.getLogger(__name__)


def stream_land_archives(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Ingest each valid archive once and return per-batch ingested, rejected and row counts."""
    target = target or create_scratch_folder(spark, "arrivals")
    archives_df = Warehouse(spark, data_dir).stream("quarter_archives")
    land_arriving_archives(archives_df, target).awaitTermination()
    return ArrivalStore(spark, target).summary()


def stream_archives_to_totals(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Ingest each valid archive as it arrives and incrementally update the industry totals."""
    target = target or create_scratch_folder(spark, "live-store")
    warehouse = Warehouse(spark, data_dir)
    totals = StoredTotals(spark, target, warehouse.scheme)
    refresh = partial(
        apply_quarters, QuarterStore(spark, target), totals.selection, totals.refresh
    )
    land_arriving_archives(
        warehouse.stream("quarter_archives"), target, then=refresh
    ).awaitTermination()
    return totals.read()


def stream_annual_facts(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Join the fact and filing streams into distinct annual-report figures for the four metrics."""
    target = target or create_scratch_folder(spark, "annual-facts")
    warehouse = Warehouse(spark, data_dir)
    facts_df = warehouse.stream("facts")
    filings_df = with_sic_code(warehouse.stream("filings"))
    query = start_annual_facts_stream(facts_df, filings_df, target)
    query.awaitTermination()
    if n_late := count_dropped_late_rows(query):
        _log.warning("dropped %d rows that came after a later quarter", n_late)
    return read_annual_facts(spark, target)


def stream_latest_facts(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Incrementally update and return each company's latest figures; facts may be out of order."""
    target = target or create_scratch_folder(spark, "live-figures")
    warehouse = Warehouse(spark, data_dir)
    if warehouse.holdings:
        query = watch_store(
            warehouse.holdings, ALL_TAGS, StoredFigures(spark, target).merge, target
        )
    else:
        query = start_figures_stream(
            warehouse.stream("facts"), lambda: warehouse.filings, target
        )
    query.awaitTermination()
    return StoredFigures(spark, target).read().drop("sic", "action")


def stream_industry_totals(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Incrementally update and return the industry totals as facts and restatements arrive."""
    target = target or create_scratch_folder(spark, "live-totals")
    warehouse = Warehouse(spark, data_dir)
    totals = StoredTotals(spark, target, warehouse.scheme)
    if warehouse.holdings:
        query = watch_store(
            warehouse.holdings, totals.selection, totals.refresh, target
        )
    else:
        query = start_totals_stream(
            warehouse.stream("facts"),
            lambda: warehouse.filings,
            warehouse.scheme,
            target,
        )
    query.awaitTermination()
    return totals.read()


def stream_filing_activity(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Count filings by week and form, including how many were amended or arrived late."""
    target = target or create_scratch_folder(spark, "activity")
    start_activity_stream(
        Warehouse(spark, data_dir).stream("filings"), target
    ).awaitTermination()
    return read_activity(spark, target)
