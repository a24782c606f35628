"""Shared checkpointing, trigger and deduplication helpers for the streaming jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint under ``target`` if there is one."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_delivery(
    stream_df: DataFrame,
    apply: Callable[[DataFrame], object],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``apply`` with the new or updated rows of each micro-batch.

    The last micro-batch may be replayed after a restart, so ``apply`` must be idempotent.
    """

    def process_micro_batch(micro_batch_df: DataFrame, _batch_id: int) -> None:
        apply(micro_batch_df)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_micro_batch),
        target,
        interval,
    )


def deduplicate_within_partitions(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow record batch, ahead of a streaming deduplication.

    Unlike its batch equivalent, streaming deduplication has no map-side aggregation: it shuffles
    every row and would send all duplicates of a row to a single task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
