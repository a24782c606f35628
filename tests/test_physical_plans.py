"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import CodeRange, IndustryScheme
from tallyhouse.operators.metrics import industry_totals
from tallyhouse.operators.selection import INDUSTRY_METRICS, filter_by_batch_prefix
from tallyhouse.operators.series import filter_company_series
from tallyhouse.sources.folders import count_by_batch, read_facts, read_for_selection
from tests.support import (
    make_fact,
    make_filing,
    get_executed_plan,
    make_df,
    write_files,
)
from tests.worked_example import FILES


@pytest.fixture
def too_large_to_broadcast(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to fit the test data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
        }
    )


def test_main_job_scans_each_file_once_without_python_udfs(spark, scheme, tmp_path):
    tables = read_for_selection(spark, write_files(tmp_path, FILES), INDUSTRY_METRICS)
    plan = get_executed_plan(industry_totals(*tables, scheme))
    assert plan.count("FileScan") == 2
    assert len(re.findall(r"\w+Join", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_max" in plan and "partial_sum" in plan
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


def test_codegen_methods_stay_under_jit_size_limit(spark, tmp_path, settings, capsys):
    settings({"spark.sql.adaptive.enabled": False})
    ranges = [CodeRange(f"I{n // 2}", n // 2, 20 * n, 20 * n + 9) for n in range(1000)]
    large_scheme = IndustryScheme(spark.createDataFrame(ranges), ranges)
    tables = read_for_selection(spark, write_files(tmp_path, FILES), INDUSTRY_METRICS)
    industry_totals(*tables, large_scheme).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    latest_df = QUERIES["latest_filed_facts"](spark, sample_warehouse)
    plan = get_executed_plan(
        filter_company_series(
            latest_df, latest_df.filter("tag = 'Assets'").first().cik, "Assets"
        )
    )
    for pushed_filter in (
        "EqualTo(tag,Assets)",
        "EqualTo(cik,",
        "IsNull(segments)",
        "EqualTo(uom,USD)",
    ):
        assert pushed_filter in plan
    assert "footnote" not in plan and "aciks" not in plan


@pytest.mark.parametrize("name", ["label_metric", "catalog_metric_totals"])
def test_metric_tag_filter_is_pushed_down(spark, messy_warehouse, settings, name):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    assert "In(tag, [" in get_executed_plan(QUERIES[name](spark, messy_warehouse))


def test_each_input_is_scanned_once(spark, messy_warehouse, tmp_path):
    root = write_files(tmp_path, FILES)
    assert get_executed_plan(read_facts(spark, root)).count("FileScan") == 1
    assert get_executed_plan(count_by_batch(spark, root)).count("FileScan") == 2
    plan = get_executed_plan(QUERIES["filter_company_tag"](spark, messy_warehouse))
    assert plan.count("FileScan") == 2 and "Reused" not in plan


def test_industry_leaders_applies_group_limit_before_shuffle(spark, sample_warehouse):
    plan = get_executed_plan(QUERIES["industry_leaders"](spark, sample_warehouse))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_filing_join_splits_skewed_partition(spark, scheme, too_large_to_broadcast):
    facts = make_df(
        spark, "facts", [make_fact("huge", n, ddate=n) for n in range(20_000)]
    )
    filings = make_df(spark, "filings", [make_filing("huge", 1)] * 1000)
    assert "skew=true" in get_executed_plan(industry_totals(facts, filings, scheme))


def test_group_summary_join_splits_skewed_partition(spark, too_large_to_broadcast):
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "kind", least("id", lit(100))
    )
    summary_df = skewed_df.groupBy("kind").agg(F.sum("id"))
    assert "skew=true" in get_executed_plan(
        join_group_summary(skewed_df, summary_df, ["kind"])
    )
