"""Ingest each valid archive exactly once, as it arrives."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.selection import union_deliveries
from tallyhouse.sources import archives as zips
from tallyhouse.sources.landing import BOTH_MEMBERS, LandedStore, parse_archive_tables
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.versioned import VersionedTable
from tallyhouse.streaming.runner import for_each_delivery

_LEDGER_SCHEMA = (
    "batch string, digest string, archive_id string, status string, load string"
)
_LEDGER_KEY = ["batch", "digest"]

# Called after each micro-batch with the quarters it contained rows for. Must be idempotent.
LandingCallback = Callable[[Sequence[str]], object]


def land_arriving_archives(
    archives_df: DataFrame,
    target: str,
    interval: str | None = None,
    then: LandingCallback | None = None,
) -> StreamingQuery:
    """Ingest a stream of archives into the ``ArrivalStore`` at ``target``."""
    store = ArrivalStore(archives_df.sparkSession, target)
    return for_each_delivery(
        archives_df, lambda df: store.receive(df, then), target, interval
    )


def land_watched_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    interval: str | None = None,
    then: LandingCallback | None = None,
) -> StreamingQuery:
    """Ingest files as they are moved into a staging folder, recording empty ones as rejected."""
    store = ArrivalStore(spark, target)

    def process_micro_batch(micro_batch_df: DataFrame) -> None:
        empty_files_df = zips.read_archives(micro_batch_df.sparkSession, folder).filter(
            "n_bytes = 0"
        )
        store.receive(micro_batch_df.unionByName(empty_files_df), then)

    return for_each_delivery(
        zips.watch_archives(spark, folder), process_micro_batch, target, interval
    )


class ArrivalStore(LandedStore):
    """A ``LandedStore`` that also keeps a ledger of every distinct archive and its status.

    Each micro-batch writes a load, records it in the ledger and then writes its commit markers. A
    retry before the ledger entry writes a new load, and the orphaned one is never read. A retry
    after the entry only repeats the marker step.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._ledger = VersionedTable(
            spark, f"{root}/ledger", _LEDGER_SCHEMA, _LEDGER_KEY
        )

    def receive(
        self, archives_df: DataFrame, then: LandingCallback | None = None
    ) -> None:
        """Store the rows of new, valid archives and record the rejected archives.

        Archives are deduplicated by digest first, so a duplicate is never decompressed.
        """
        labeled_df = zips.with_batch(archives_df).filter(isnotnull("batch"))
        by_digest = zips.with_digest(labeled_df).groupBy(*_LEDGER_KEY)
        with materialized(
            by_digest.agg(F.min("archive_id").alias("archive_id")), "seen"
        ) as distinct_df:
            new_df = distinct_df.join(self.ledger, _LEDGER_KEY, "left_anti")
            if not new_df.isEmpty():
                self._enter(new_df, labeled_df.join(new_df, "archive_id", "left_semi"))
            entries = (
                self._ledger.read(keys=distinct_df)
                .select("batch", "load")
                .distinct()
                .collect()
            )

        self.note_rejected(batch for batch, load_id in entries if not load_id)
        for batch, load_id in entries:
            if load_id:
                self.add_part([batch], load_id)
        if then:
            then(sorted({batch for batch, load_id in entries if load_id}))

    @property
    def ledger(self) -> DataFrame:
        """One ``(batch, digest, archive_id, status, load)`` row per distinct archive received."""
        return self._ledger.read().drop("version")

    def summary(self) -> DataFrame:
        """Return per-batch counts of ingested archives, rejected archives and stored rows."""
        status_counter = when(col("status") == zips.SOUND, "n_landed").otherwise(
            "n_rejected"
        )
        entries_df = union_deliveries(
            self.ledger.select("batch", status_counter.alias("counted_in")),
            self.facts.select("batch", lit("n_facts").alias("counted_in")),
            self.filings.select("batch", lit("n_filings").alias("counted_in")),
        )
        count_columns = ("n_landed", "n_rejected", "n_facts", "n_filings")
        return entries_df.groupBy("batch").agg(
            *(count_if(col("counted_in") == name).alias(name) for name in count_columns)
        )

    def _enter(self, new_df: DataFrame, archives_df: DataFrame) -> None:
        with materialized(
            zips.inflated(archives_df, BOTH_MEMBERS), "inflated"
        ) as chunks_df:
            load_id = self.write_load(
                parse_archive_tables(zips.of_sound_archives(chunks_df))
            )
            status_df = new_df.join(zips.statuses(chunks_df), ["archive_id", "batch"])
            is_valid = col("status") == zips.SOUND
            self._ledger.upsert(status_df.withColumn("load", when(is_valid, load_id)))
