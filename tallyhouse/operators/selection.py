"""Filter facts and filings by eligibility rules and join them.

String comparisons are exact. A row fails any rule that evaluates to null.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from tallyhouse.operators.membership import prefilter_by_keys
from tallyhouse.operators.sizing import with_lookup_join_hint, is_broadcast
from tallyhouse.schemas import METRICS

FILING_KEY = ["batch", "adsh"]


@dataclass(frozen=True)
class Selection:
    """Eligibility criteria for facts and filings.

    The defaults select company-wide US-GAAP figures in USD from unamended annual reports.
    ``tags=None`` selects all tags. ``durations`` are in quarters, where 0 is a point-in-time
    balance and 4 is a full year.
    """

    tags: Collection[str] | None = None
    taxonomy: str = "us-gaap"
    unit: str = "USD"
    durations: Collection[int] = (0, 4)
    keep_segments: bool = False
    forms: Collection[str] = ("10-K",)
    keep_amended: bool = False
    require_sic: bool = False

    def fact_rules(self) -> dict[str, Column]:
        """Return the ordered predicates a fact must satisfy, keyed by rejection reason."""
        rules = {
            "taxonomy": col("version").startswith(self.taxonomy),
            "no_value": isnotnull("value"),
            "segment": None if self.keep_segments else isnull("segments"),
            "coregistrant": isnull("coreg"),
            "unit": col("uom") == self.unit,
            "duration": col("qtrs").isin(list(self.durations)),
            "tag": None if self.tags is None else col("tag").isin(list(self.tags)),
        }
        return {reason: rule for reason, rule in rules.items() if rule is not None}

    def filing_rules(self) -> dict[str, Column]:
        """Return the ordered predicates a filing must satisfy, keyed by rejection reason."""
        rules = {
            "amended": None if self.keep_amended else col("prevrpt") == 0,
            "form": col("form").isin(list(self.forms)),
            "no_sic": isnotnull("sic") if self.require_sic else None,
        }
        return {reason: rule for reason, rule in rules.items() if rule is not None}

    def accepts_fact(self) -> Column:
        """Return a predicate that is true when a fact satisfies all ``fact_rules``."""
        return reduce(and_, self.fact_rules().values())

    def accepts_filing(self) -> Column:
        """Return a predicate that is true when a filing satisfies all ``filing_rules``."""
        return reduce(and_, self.filing_rules().values())


def company_selection(tags: Iterable[str]) -> Selection:
    """Build a company-level selection, which includes filings without a SIC code."""
    return Selection(tags=tuple(tags))


def industry_selection(tags: Iterable[str]) -> Selection:
    """Build an industry-level selection, which requires filings to have a SIC code."""
    return Selection(tags=tuple(tags), require_sic=True)


ALL_TAGS = Selection()
INDUSTRY_METRICS = industry_selection(METRICS.values())


def filter_by_batch_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Return rows whose batch starts with ``prefix``. Enables partition pruning on landed data."""
    return df.filter(col("batch").startswith(prefix))


def eligible_facts(
    facts: DataFrame, selection: Selection = ALL_TAGS, extra: Iterable[str] = ()
) -> DataFrame:
    """Select ``(batch, adsh, tag, ddate, value)`` and any ``extra`` columns from eligible facts."""
    eligible = facts.filter(selection.accepts_fact())
    return eligible.select(*FILING_KEY, "tag", "ddate", "value", *extra)


def eligible_filings(filings: DataFrame, selection: Selection = ALL_TAGS) -> DataFrame:
    """Select ``(batch, adsh, cik, sic, filed)`` from eligible filings."""
    return filings.filter(selection.accepts_filing()).select(
        *FILING_KEY, "cik", "sic", "filed"
    )


def join_filings(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Inner join facts to their filing in the same batch, dropping unmatched rows on both sides.

    Duplicate filing rows are removed first to prevent join fan-out. Filings grow with the data, so
    a broadcast is not forced: when they are too large, each task holds one partition of filings
    and streams the facts. Spark splits the facts of a heavily skewed filing across tasks.
    """
    return facts.join(with_lookup_join_hint(filings.distinct()), FILING_KEY)


def get_reported_figures(
    facts: DataFrame,
    filings: DataFrame,
    selection: Selection = ALL_TAGS,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Join eligible facts to eligible filings, adding the company, SIC code and filing date."""
    return join_filings(
        eligible_facts(facts, selection, extra), eligible_filings(filings, selection)
    )


def get_prefiltered_figures(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Run ``get_reported_figures`` for all tags without shuffling facts from ineligible filings.

    There are many such facts, because balances in quarterly reports pass every fact rule.
    """
    annual_reports = eligible_filings(filings)
    candidates = (
        facts
        if is_broadcast(annual_reports)
        else prefilter_by_keys(facts, annual_reports, FILING_KEY)
    )
    return get_reported_figures(candidates, filings)


def union_deliveries(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames from several batches or stores by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_by_key(facts: DataFrame, filings: DataFrame, *keys: str) -> DataFrame:
    """Return the row counts ``n_facts`` and ``n_filings`` for each key found in either table."""
    combined = union_deliveries(
        facts.selectExpr(*keys, "true AS is_fact"),
        filings.selectExpr(*keys, "false AS is_fact"),
    )
    return combined.groupBy(*keys).agg(
        expr("count_if(is_fact) AS n_facts"), expr("count_if(NOT is_fact) AS n_filings")
    )
