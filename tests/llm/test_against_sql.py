import pytest

from tallyhouse.llm import crosscheck, queries
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.url_verdicts: crosscheck.URL_VERDICTS,
    queries.benchmark_contamination: crosscheck.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_classes: crosscheck.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_warehouse, query):
    assert_matches_sql(
        query(spark, sample_warehouse), sample_warehouse, REFERENCE_SQL[query]
    )
