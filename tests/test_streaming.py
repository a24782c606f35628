"""Test that streaming jobs stay correct across multiple micro-batches, interruptions and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from tallyhouse.plans.incremental import StoredTotals
from tallyhouse.sources.records import with_sic_code
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming import queries
from tallyhouse.streaming.archives import ArrivalStore, land_watched_folder
from tallyhouse.streaming.figures import start_totals_stream
from tallyhouse.streaming.matching import start_annual_facts_stream, read_annual_facts
from tallyhouse.streaming.runner import for_each_delivery, deduplicate_within_partitions
from tests.support import (
    assert_rows,
    append_table_file,
    make_fact,
    make_filing,
    make_df,
    make_unreadable,
    filter_by_batch,
    stopped_at,
    write_files,
    make_zip,
)
from tests.worked_example import (
    FACTS,
    FILINGS,
    MEMBERS,
    NEXT_BATCH,
    TOTALS,
    TOTALS_DELIVERED_IN_2020,
)


def remove_last_commit(target: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a micro-batch."""
    commits_dir = target / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_running_stream_publishes_after_each_micro_batch_and_reads_new_filings(
    spark, scheme, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    target = str(tmp_path / "target")
    append_table_file(tmp_path, "filings", filter_by_batch(FILINGS, "2020_Q1"))
    append_table_file(tmp_path, "facts", filter_by_batch(FACTS, "2020_Q1"))
    query = start_totals_stream(
        warehouse.stream("facts"), lambda: warehouse.filings, scheme, target, "1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            StoredTotals(spark, target, scheme).read(), TOTALS_DELIVERED_IN_2020
        )
        append_table_file(tmp_path, "filings", filter_by_batch(FILINGS, NEXT_BATCH))
        append_table_file(tmp_path, "facts", filter_by_batch(FACTS, NEXT_BATCH))
        query.processAllAvailable()
        assert_rows(StoredTotals(spark, target, scheme).read(), TOTALS)
    finally:
        query.stop()


def test_micro_batch_prunes_filing_partitions_of_other_quarters(
    spark, scheme, tmp_path
):
    filings_dir = str(tmp_path / "by-quarter")
    target = str(tmp_path / "target")
    make_df(spark, "filings", FILINGS).write.parquet(filings_dir, partitionBy="batch")
    filings = spark.read.parquet(filings_dir)
    make_unreadable(tmp_path.glob(f"by-quarter/batch={NEXT_BATCH}/*.parquet"))
    append_table_file(tmp_path, "facts", filter_by_batch(FACTS, "2020_Q1"))
    facts = Warehouse(spark, str(tmp_path)).stream("facts")
    start_totals_stream(facts, lambda: filings, scheme, target).awaitTermination()
    assert_rows(StoredTotals(spark, target, scheme).read(), TOTALS_DELIVERED_IN_2020)


def test_stream_join_handles_either_arrival_order_and_evicts_old_quarters(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    warehouse = Warehouse(spark, str(tmp_path))
    target = tmp_path / "target"

    def append_and_process(facts, filings):
        append_table_file(tmp_path, "facts", facts)
        append_table_file(tmp_path, "filings", filings)
        streams = warehouse.stream("facts"), with_sic_code(warehouse.stream("filings"))
        query = start_annual_facts_stream(*streams, str(target), lanes=2)
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    append_and_process(
        [make_fact("early", 1), make_fact("never", 9)],
        [make_filing("late", 2, sic=None)],
    )
    assert read_annual_facts(spark, str(target)).isEmpty()

    append_and_process(
        [make_fact("late", 2), make_fact("late", 3), make_fact("early", 1, qtrs=4)],
        [make_filing("early", 1)] * 2,
    )
    remove_last_commit(target)
    n_state_rows = append_and_process(
        [make_fact("late", 2), make_fact("new", 4, batch=NEXT_BATCH)],
        [
            make_filing("new", 3, batch=NEXT_BATCH),
            make_filing("never", 4, batch=NEXT_BATCH),
        ],
    )
    expected = [
        ("early", 1, 2834),
        ("late", 2, None),
        ("late", 3, None),
        ("new", 4, 2834),
    ]
    assert_rows(
        read_annual_facts(spark, str(target)).select("adsh", "value", "sic"), expected
    )
    # Deduplication and join state each hold 1 fact and 2 filings; the join replicates filings per salt (lane).
    assert n_state_rows == 3 + 1 + 2 * 2


def test_watched_folder_ingests_each_archive_exactly_once(spark, tmp_path):
    first_zip, second_zip = (make_zip(members) for members in MEMBERS.values())
    staging = tmp_path / "staging"
    target = tmp_path / "target"
    store = ArrivalStore(spark, str(target))

    def ingest_files(files):
        land_watched_folder(
            spark, write_files(staging, files), str(target)
        ).awaitTermination()

    ingest_files(
        {
            "a/2020q1.zip": first_zip,
            "b/2020q1.zip": first_zip,
            "2021q1.zip": b"junk",
            "x.zip": first_zip,
        }
    )
    with stopped_at("ledger/commits"):
        ingest_files({"c/2020q1.zip": first_zip, "c/2021q1.zip": second_zip})
    assert_rows(store.summary(), [("2020_Q1", 1, 0, 16, 9), (NEXT_BATCH, 0, 1, 0, 0)])

    ingest_files({})
    remove_last_commit(target)
    ingest_files({"d/2021q1.zip": b"junk"})
    assert_rows(store.summary(), [("2020_Q1", 1, 0, 16, 9), (NEXT_BATCH, 1, 1, 7, 3)])
    assert store.facts.count() == store.facts.distinct().count() == 23

    load_dirs = sorted(target.glob("facts/*"))
    ingest_files({"e/2020q1.zip": first_zip})
    assert sorted(target.glob("facts/*")) == load_dirs

    ingest_files({"2020q2.zip": b""})
    assert_rows(store.summary().filter("batch = '2020_Q2'"), [("2020_Q2", 0, 1, 0, 0)])


def test_files_with_old_modification_time_are_not_skipped(spark, tmp_path):
    micro_batch_sizes = []

    def process_available_files():
        stream = Warehouse(spark, str(tmp_path)).stream("facts", files_per_delivery=1)
        query = for_each_delivery(
            stream, lambda df: micro_batch_sizes.append(df.count()), str(tmp_path), None
        )
        query.awaitTermination()

    append_table_file(tmp_path, "facts", FACTS[:1])
    append_table_file(tmp_path, "facts", FACTS[:2])
    process_available_files()
    append_table_file(tmp_path, "facts", FACTS[:3])
    os.utime(tmp_path / "facts.parquet" / "part-2.parquet", (1, 1))
    process_available_files()
    assert sorted(micro_batch_sizes) == [1, 2, 3]


def test_small_input_keeps_configured_state_store_partition_count(
    spark, tmp_path, settings
):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    settings({"spark.sql.shuffle.partitions": n_partitions})
    append_table_file(tmp_path, "filings", FILINGS[:1])
    queries.stream_filing_activity(spark, str(tmp_path), str(tmp_path / "target"))
    assert len(list(tmp_path.glob("target/checkpoint/state/0/[0-9]*"))) == n_partitions


def test_rows_dropped_by_watermark_are_logged(spark, tmp_path, settings, caplog):
    settings({"spark.sql.shuffle.partitions": 1})
    for batch in (NEXT_BATCH, "2020_Q1"):
        assert "dropped" not in caplog.text
        append_table_file(
            tmp_path,
            "facts",
            [make_fact("a", 1, batch=batch), make_fact("a", 2, batch=batch)],
        )
        append_table_file(tmp_path, "filings", [make_filing("a", 1, batch=batch)])
        queries.stream_annual_facts(spark, str(tmp_path), str(tmp_path / "target"))
    assert "dropped 3 rows" in caplog.text


def test_deduplicates_within_partitions_before_shuffle(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "nullif(id % 2, 0) AS a", "'x' AS b"
    )
    deduplicated_df = deduplicate_within_partitions(df)
    assert_rows(deduplicated_df.distinct(), [(None, "x"), (1, "x")])
    assert deduplicated_df.count() <= 8


def test_missing_source_path_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_filing_activity(spark, str(tmp_path))
