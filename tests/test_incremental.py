import pytest

from tallyhouse.crosscheck import get_statement
from tallyhouse.operators.selection import get_reported_figures
from tallyhouse.plans.incremental import StoredFigures, StoredTotals
from tallyhouse.sources.tables import Warehouse
from tallyhouse.storage.versioned import VersionedTable
from tests.messy import BATCHES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_fact,
    make_filing,
    make_df,
    make_unreadable,
    filter_by_batch,
    stopped_at,
)
from tests.worked_example import (
    FACTS,
    FILINGS,
    NEXT_BATCH,
    TOTALS,
    TOTALS_DELIVERED_IN_2020,
)


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    schema = "key string, amount int"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], max_change_sets=3)
    assert table.read().isEmpty()

    expected_states = [{}]
    for changes in (
        {"a": 9, None: 9},
        {"a": 5, "b": 1},
        {"a": 2, None: 3},
        {},
        {"b": None},
    ):
        version = table.upsert(spark.createDataFrame(list(changes.items()), schema))
        expected_states.append(expected_states[-1] | changes)
        assert_rows(table.read().drop("version"), expected_states[version].items())

    assert len(table.read().inputFiles()) < len(table.changes_after(0).inputFiles())
    assert_rows(table.read(version=2).drop("version"), expected_states[2].items())
    assert_rows(table.changes_after(2), [("a", 2, 3), (None, 3, 3), ("b", None, 5)])


def test_compacts_only_partitions_with_too_many_change_sets(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id int, amount int", ["id"], "id % 2", 2
    )
    for amount, n_keys in enumerate([4, 1, 1]):
        table.upsert(spark.range(n_keys).selectExpr("id", f"{amount} AS amount"))
    assert [path.name for path in tmp_path.glob("data/*-fold-*/part=*")] == ["part=0"]
    assert_rows(table.read(), [(0, 2, 3), (1, 0, 1), (2, 0, 1), (3, 0, 1)])


def test_merge_reads_only_affected_year_partitions(spark, tmp_path):
    figures = StoredFigures(spark, str(tmp_path))

    def merge(adsh, value, ddates):
        facts = make_df(
            spark, "facts", [make_fact(adsh, value, ddate=ddate) for ddate in ddates]
        )
        figures.merge(
            get_reported_figures(
                facts, make_df(spark, "filings", [make_filing(adsh, 1)])
            )
        )

    merge("a", 1, [20101231, 20191231])
    make_unreadable(tmp_path.glob("data/*/part=2010/*.parquet"))
    merge("b", 2, [20191231])
    assert_rows(figures.movements_after(1).select("value", "n"), [(2, 1), (-1, -1)])


def test_late_arriving_older_filing_only_updates_first_filed(spark, tmp_path):
    figures = StoredFigures(spark, str(tmp_path))

    def merge(adsh, value, filed):
        facts = make_df(
            spark, "facts", [make_fact(adsh, value), make_fact(adsh, value, ddate=None)]
        )
        filings = make_df(spark, "filings", [make_filing(adsh, 1, filed=filed)])
        version = figures.merge(get_reported_figures(facts, filings))
        return figures.read(since=version - 1).select("value", "first_filed", "action")

    assert_rows(merge("b", 2, 20210101), [(2, 20210101, "inserted")] * 2)
    assert_rows(merge("a", 1, 20200101), [(2, 20200101, "kept")] * 2)
    assert_rows(merge("c", 2, 20220101), [(2, 20200101, "updated")] * 2)
    assert_rows(merge("c", 2, 20220101), [(2, 20200101, "kept")] * 2)
    assert figures.movements_after(3).isEmpty()


def test_out_of_order_refreshes_match_full_recompute(spark, messy_warehouse, tmp_path):
    warehouse = Warehouse(spark, messy_warehouse)
    totals = StoredTotals(spark, str(tmp_path), warehouse.scheme)
    reported_df = get_reported_figures(
        warehouse.facts, warehouse.filings, totals.selection
    )
    for batches in (BATCHES[3:], BATCHES[1:4], BATCHES[:1]):
        totals.refresh(reported_df.filter(reported_df.batch.isin(batches)))
    reference_sql = get_statement("tallyhouse.operators", "sum_all_metrics")
    assert_matches_sql(totals.read(), messy_warehouse, reference_sql)


@pytest.mark.parametrize("unfinished", ["figures/commits", "totals/commits"])
def test_refresh_is_idempotent_after_interruption_or_rerun(
    spark, scheme, tmp_path, unfinished
):
    def refresh(batch):
        totals = StoredTotals(spark, str(tmp_path), scheme)
        facts = make_df(spark, "facts", filter_by_batch(FACTS, batch))
        filings = make_df(spark, "filings", FILINGS)
        totals.refresh(get_reported_figures(facts, filings, totals.selection))
        return totals

    totals = refresh("2020_Q1")
    with stopped_at(unfinished):
        refresh(NEXT_BATCH)
    assert_rows(totals.read(), TOTALS_DELIVERED_IN_2020)

    for _ in range(2):
        assert_rows(refresh(NEXT_BATCH).read(), TOTALS)
    assert_rows(
        totals.changes_since(1).filter("action != 'kept'"),
        [
            ("2019", "Healthcare", "assets", 165, 160, "updated"),
            ("2020", "Healthcare", "assets", None, 125, "inserted"),
            ("2019", "Healthcare", "capital_expenditures", 3, None, "deleted"),
            ("2019", "Technology", "capital_expenditures", None, 4, "inserted"),
        ],
    )
