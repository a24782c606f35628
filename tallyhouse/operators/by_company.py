"""Reports on every figure of every company, in a single shuffle after facts meet their filings.

A shuffle by company serves all groupings and windows within one. It also keeps the rows of a
filing together, and those compress far better than rows that are scattered by figure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.selection import (
    eligible_filings,
    union_deliveries,
    get_prefiltered_figures,
)
from tallyhouse.operators.sizing import (
    with_lookup_join_hint,
    get_max_partitions,
    repartition_by_size,
)

# Tasks stay about even as long as each has room for this many of the largest companies it gets.
_COMPANIES_PER_TASK = 5


def apply_per_company(
    facts: DataFrame, filings: DataFrame, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``report`` of the ``reported_figures``. All its groupings and windows must include ``cik``.

    Companies too large to share a task are left to the report's own shuffles, which reduce a hot
    key before they move it. Finding them runs a job; if there are any, they take a further scan.
    """

    def in_one_shuffle(chosen: DataFrame) -> DataFrame:
        return report(
            repartition_by_size(
                get_prefiltered_figures(facts, chosen), ["cik"], like=facts
            )
        )

    large = _large_companies(facts, filings)
    if not large:
        return in_one_shuffle(filings)
    cik = col("cik")
    is_large = when(cik.isNull(), None in large).otherwise(cik.isin(large - {None}))
    return union_deliveries(
        in_one_shuffle(filings.filter(~is_large)),
        report(get_prefiltered_figures(facts, filings.filter(is_large))),
    )


def _large_companies(facts: DataFrame, filings: DataFrame) -> set[int | None]:
    """The companies with over one in ``n_shares`` of the facts, so fewer than ``n_shares`` ciks.

    No result depends on these sizes, so they are taken from the facts' filing numbers alone.
    """
    n_shares = get_max_partitions(facts) * _COMPANIES_PER_TASK
    filers = eligible_filings(filings).select("adsh", "cik").distinct()
    per_filing = (
        facts.groupBy("adsh").count().join(with_lookup_join_hint(filers), "adsh")
    )
    sizes = per_filing.groupBy("cik").agg(F.sum("count").alias("n_facts"))
    share = sizes.select(F.sum("n_facts") / n_shares).scalar()
    return {row.cik for row in sizes.filter(col("n_facts") > share).collect()}
