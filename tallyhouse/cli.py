"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.errors import InputError
from tallyhouse.operators.calendar import FIRST_DELIVERY_YEAR
from tallyhouse.plans.fundamentals import (
    build_company_figures,
    build_company_panel,
    build_industry_fundamentals,
    build_tag_report,
)
from tallyhouse.plans.incremental import StoredTotals
from tallyhouse.plans.ingest import (
    ingest_archives,
    publish_from_archives,
    quarters_not_held,
    take_inventory,
    withdraw_delivery,
)
from tallyhouse.plans.publishing import company_series
from tallyhouse.plans.quarantine import quarantine_lines
from tallyhouse.reports.deliveries import audit_archives, audit_folders
from tallyhouse.schemas import PROFIT_TAG
from tallyhouse.session import create_session_builder
from tallyhouse.sources.archives import read_archives
from tallyhouse.sources.exports import write_csv
from tallyhouse.sources.folders import list_files, read_lines
from tallyhouse.sources.holdings import QuarterStore, link_extracted
from tallyhouse.sources.scheme import read_scheme
from tallyhouse.streaming.archives import ArrivalStore, land_watched_folder
from tallyhouse.streaming.figures import apply_quarters


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the first rows of its result or write all of them as CSV."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    output = options.pop("output")
    n_rows = options.pop("rows")
    spark = create_session_builder().getOrCreate()
    try:
        result = handler(spark, **options)
    except InputError as error:
        parser.exit(1, f"tallyhouse: {error}\n")
    if output:
        write_csv(result, output)
    else:
        result.show(n_rows, truncate=False)


def _ingest(spark: SparkSession, extracted: str | None, **options) -> DataFrame:
    """Ingest staged ZIP archives for quarters that are not yet in the store."""
    if extracted:
        link_extracted(spark, options["target"], extracted)
    return ingest_archives(spark, **options).orderBy("batch")


def _publish(spark: SparkSession, **options) -> DataFrame:
    """Ingest staged ZIP archives, publish the industry totals, and report on each quarter."""
    _, report = publish_from_archives(spark, **options)
    return report.orderBy("batch")


def _watch(
    spark: SparkSession, archive_folder: str, target: str, interval: str
) -> DataFrame:
    """Watch a staging folder and ingest each valid archive once, as it arrives."""
    land_watched_folder(spark, archive_folder, target, interval).awaitTermination()
    return ArrivalStore(spark, target).summary()


def _live_totals(
    spark: SparkSession,
    archive_folder: str,
    target: str,
    industry_file: str,
    interval: str,
) -> DataFrame:
    """Ingest archives as they arrive and keep the store's industry totals up to date."""
    store = QuarterStore(spark, target)
    totals = StoredTotals(spark, target, read_scheme(spark, industry_file))
    refresh = partial(apply_quarters, store, totals.selection, totals.refresh)
    refresh(list(store.sources()))
    land_watched_folder(
        spark, archive_folder, target, interval, refresh
    ).awaitTermination()
    return totals.read()


def _audit_folders(spark: SparkSession, source: str) -> DataFrame:
    """Check raw folders for unexpected or missing files, missing columns and changed headers."""
    return audit_folders(list_files(spark, source), read_lines(spark, source))


def _audit_archives(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Check which staged archives can be ingested and which are duplicates."""
    return audit_archives(read_archives(spark, archive_folder))


def _quarantine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse raw folders into typed facts and filings, and quarantine invalid lines."""
    return quarantine_lines(
        list_files(spark, source), read_lines(spark, source), target
    ).quarantine


def _query(
    spark: SparkSession, name: str, data_dir: str, end_year: int | None, state: str
) -> DataFrame:
    """Run a report, model or single step on a warehouse folder."""
    if name not in QUERIES:
        raise InputError(f"no query {name!r}; choose from {', '.join(QUERIES)}")
    year = end_year or date.today().year
    settings = {"end_year": year, "last_year": year, "target": state}
    accepted_params = (
        settings.keys() & inspect.signature(QUERIES[name]).parameters.keys()
    )
    return QUERIES[name](
        spark, data_dir, **{key: settings[key] for key in accepted_params}
    )


_ARGUMENTS = {
    "source": {"help": "root of the extracted YYYY_QN folders"},
    "archive_folder": {"help": "folder with staged YYYYqN.zip archives, at any depth"},
    "store_folder": {
        "help": "folder of the landed quarters, or root of extracted ones"
    },
    "figures_folder": {
        "help": "--state of an earlier 'query stream_latest_facts' on the store"
    },
    "batch": {"help": "a delivery quarter, such as 2020_Q1"},
    "target": {"help": "folder that the job writes"},
    "published": {"help": "target of an earlier 'figures' run"},
    "data_dir": {
        "help": "a warehouse folder, or a store that 'ingest' or 'watch' has filled"
    },
    "name": {"help": "name of the query"},
    "cik": {"type": int, "help": "company identifier"},
    "tag": {"help": "accounting concept, such as Assets"},
    "base_url": {"help": "address below which the archives are published"},
    "--industry-file": {
        "help": "industry scheme (default: the standard twelve industries)"
    },
    "--test-mode": {"action": "store_true", "help": "read the deliveries of 2020 only"},
    "--lenient": {
        "action": "store_true",
        "help": "go on past a file with data but no header",
    },
    "--state": {"default": "", "help": "folder in which a streaming query resumes"},
    "--prefix": {
        "default": "",
        "help": "read only the folders whose name starts with this",
    },
    "--tag": {"default": PROFIT_TAG, "help": "concept to sum (default: %(default)s)"},
    "--label": {
        "default": "profit",
        "help": "its name in the result (default: %(default)s)",
    },
    "--start-year": {
        "type": int,
        "default": FIRST_DELIVERY_YEAR,
        "help": "default: %(default)s",
    },
    "--end-year": {"type": int, "help": "default: the current year"},
    "--extracted": {
        "help": "root of raw folders that the store reads in place from now on"
    },
    "--interval": {
        "help": "keep watching, such as every '5 minutes' (default: catch up and stop)"
    },
    "--output": {
        "help": "write the whole result as CSV to this new folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show (default: %(default)s)",
    },
}

_COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "totals": (
        build_industry_fundamentals,
        "source target --industry-file --test-mode --lenient",
    ),
    "panel": (build_company_panel, "source --industry-file --prefix --lenient"),
    "tag-report": (
        build_tag_report,
        "source --industry-file --tag --label --prefix --lenient",
    ),
    "figures": (build_company_figures, "source target --prefix --lenient"),
    "series": (company_series, "published cik tag"),
    "pending": (quarters_not_held, "store_folder base_url --start-year --end-year"),
    "inventory": (take_inventory, "store_folder base_url --start-year --end-year"),
    "ingest": (_ingest, "archive_folder target --start-year --end-year --extracted"),
    "publish": (
        _publish,
        "archive_folder store_folder target --industry-file --start-year --end-year "
        "--extracted --lenient",
    ),
    "watch": (_watch, "archive_folder target --interval"),
    "live-totals": (_live_totals, "archive_folder target --industry-file --interval"),
    "withdraw": (
        withdraw_delivery,
        "store_folder figures_folder batch --industry-file",
    ),
    "audit-folders": (_audit_folders, "source"),
    "audit-archives": (_audit_archives, "archive_folder"),
    "quarantine": (_quarantine, "source target"),
    "query": (_query, "name data_dir --end-year --state"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in (*arguments.split(), "--output", "--rows"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
