"""Stream-stream join of facts and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.quarters import batch_start
from tallyhouse.operators.selection import (
    FILING_KEY,
    Selection,
    eligible_facts,
    eligible_filings,
    company_selection,
)
from tallyhouse.schemas import METRICS
from tallyhouse.streaming.runner import start, deduplicate_within_partitions

METRICS_SELECTION = company_selection(METRICS.values())

_MATCHED_SCHEMA = (
    "batch string, adsh string, tag string, ddate int, value decimal(28,4), "
    "cik bigint, filed int, sic int"
)


def start_annual_facts_stream(
    facts_df: DataFrame,
    filings_df: DataFrame,
    target: str,
    interval: str | None = None,
    selection: Selection = METRICS_SELECTION,
    lanes: int = 8,
) -> StreamingQuery:
    """Append each distinct eligible fact once, as soon as both it and its filing have arrived.

    Quarterly batches must arrive in ascending order; within one, either side may arrive first. A
    quarter's state is evicted once both streams have advanced to a later quarter. Rows that arrive
    for it after that are dropped and counted by ``count_dropped_late_rows``. The join key is salted
    into ``lanes`` buckets to avoid skew from very large filings; this number must not change when
    resuming from a checkpoint.
    """
    salted_facts_df = _deduplicate_per_quarter(
        eligible_facts(facts_df, selection)
    ).withColumn("lane", pmod(F.hash("tag", "ddate", "value"), lit(lanes)))
    salted_filings_df = _deduplicate_per_quarter(
        eligible_filings(filings_df, selection)
    ).withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    joined_df = salted_facts_df.join(
        salted_filings_df, ["quarter_start", *FILING_KEY, "lane"]
    ).select(*FILING_KEY, "tag", "ddate", "value", "cik", "filed", "sic")
    writer = joined_df.writeStream.format("parquet").option(
        "path", f"{target}/annual_facts"
    )
    return start(writer, target, interval)


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the eligible rows dropped by the watermark in the query's recent micro-batches."""
    operators = (
        state for progress in query.recentProgress for state in progress.stateOperators
    )
    return sum(state.numRowsDroppedByWatermark for state in operators)


def read_annual_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by ``start_annual_facts_stream``."""
    return spark.read.schema(_MATCHED_SCHEMA).parquet(f"{target}/annual_facts")


def _deduplicate_per_quarter(df: DataFrame) -> DataFrame:
    """Deduplicate rows, using the start of the batch's quarter as event time."""
    # The initial watermark is the epoch, so clamp invalid or earlier quarters to just after it.
    quarter_start = greatest(batch_start(col("batch")), timestamp_seconds(lit(1)))
    timestamped_df = deduplicate_within_partitions(df).withColumn(
        "quarter_start", quarter_start
    )
    return timestamped_df.withWatermark("quarter_start", "1 day").dropDuplicates()
