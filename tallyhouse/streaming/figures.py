"""Incrementally update the latest figures and industry totals as facts arrive in any order.

A restatement may arrive years late, so no watermark could safely evict a key. The stored table is
therefore the only state, and each micro-batch is reduced to its latest row per key before merging.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.selection import (
    ALL_TAGS,
    Selection,
    eligible_facts,
    eligible_filings,
    get_reported_figures,
    join_filings,
)
from tallyhouse.plans.incremental import StoredFigures, StoredTotals
from tallyhouse.sources.holdings import QuarterStore
from tallyhouse.streaming.runner import for_each_delivery

# Called for each micro-batch, so that a long-running job picks up newly added filings.
FilingsLoader = Callable[[], DataFrame]


def start_figures_stream(
    facts_df: DataFrame,
    load_filings: FilingsLoader,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed keys into the ``StoredFigures`` at ``target``."""
    figures = StoredFigures(facts_df.sparkSession, target)
    return _start_reported_figures_stream(
        facts_df, load_filings, ALL_TAGS, figures.merge, target, interval
    )


def start_totals_stream(
    facts_df: DataFrame,
    load_filings: FilingsLoader,
    scheme: IndustryScheme,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a new version of the ``StoredTotals`` at ``target`` after each micro-batch."""
    totals = StoredTotals(facts_df.sparkSession, target, scheme)
    return _start_reported_figures_stream(
        facts_df, load_filings, totals.selection, totals.refresh, target, interval
    )


def watch_store(
    holdings: QuarterStore,
    selection: Selection,
    apply: Callable[[DataFrame], object],
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_quarters`` whenever ingestion, a watcher or extraction adds rows to a store."""

    def process_micro_batch(micro_batch_df: DataFrame) -> None:
        apply_quarters(holdings, selection, apply, _collect_batches(micro_batch_df))

    return for_each_delivery(
        holdings.changed_batches(), process_micro_batch, target, interval
    )


def apply_quarters(
    holdings: QuarterStore,
    selection: Selection,
    apply: Callable[[DataFrame], object],
    batches: Sequence[str],
) -> None:
    """Pass the given quarters' figures to a merge function, such as ``StoredTotals.refresh``.

    Each quarter is rejoined in full, since a fact's filing may arrive in a later archive.
    """
    if batches:
        batch_filter = col("batch").isin(batches)
        facts_df = holdings.facts.filter(batch_filter)
        filings_df = holdings.filings.filter(batch_filter)
        apply(get_reported_figures(facts_df, filings_df, selection))


def _collect_batches(micro_batch_df: DataFrame) -> list[str]:
    """Collect the distinct batch labels. The result is small: at most one per calendar quarter."""
    return [row.batch for row in micro_batch_df.select("batch").distinct().collect()]


def _start_reported_figures_stream(
    facts_df: DataFrame,
    load_filings: FilingsLoader,
    selection: Selection,
    apply: Callable[[DataFrame], object],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    def join_and_apply(micro_batch_df: DataFrame) -> None:
        filings_df = load_filings().filter(
            col("batch").isin(_collect_batches(micro_batch_df))
        )
        apply(join_filings(micro_batch_df, eligible_filings(filings_df, selection)))

    return for_each_delivery(
        eligible_facts(facts_df, selection), join_and_apply, target, interval
    )
