"""Monitor filing counts by week and form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, quarter, year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_date, week_start
from tallyhouse.functions.quarters import batch_label
from tallyhouse.operators.selection import FILING_KEY
from tallyhouse.storage.versioned import VersionedTable
from tallyhouse.streaming.runner import for_each_delivery, deduplicate_within_partitions

_ACTIVITY_KEY = ["week_start", "form"]
_ACTIVITY_SCHEMA = (
    "week_start date, form string, n_filings bigint, n_amended bigint, n_late bigint"
)


def start_activity_stream(
    filings_df: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Count filings by UTC acceptance week and form, upserting the counts that change.

    A filing is late if its batch is a later quarter than the one it was accepted in. The job must
    count late filings, so it has no watermark and keeps one state key for every filing seen.
    """
    accepted_date = utc_date(col("accepted"))
    is_late = col("batch") > batch_label(year(accepted_date), quarter(accepted_date))
    counts_df = (
        deduplicate_within_partitions(
            filings_df.select(*FILING_KEY, "form", "accepted", "prevrpt")
        )
        .dropDuplicates(FILING_KEY)
        .groupBy(week_start(accepted_date).alias("week_start"), "form")
        .agg(
            count("*").alias("n_filings"),
            count_if(col("prevrpt") != 0).alias("n_amended"),
            count_if(is_late).alias("n_late"),
        )
    )
    return for_each_delivery(
        counts_df, _table(filings_df.sparkSession, target).upsert, target, interval
    )


def read_activity(spark: SparkSession, target: str) -> DataFrame:
    """Read the current weekly filing counts."""
    return _table(spark, target).read().drop("version")


def _table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/weeks", _ACTIVITY_SCHEMA, _ACTIVITY_KEY)
