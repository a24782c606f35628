"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a join key for documents whose ids may be null or duplicated.

    Rows share a key only if both id and text match, so duplicate texts do not create a hot key.
    """
    text_hash = xxhash64(sanitize_text(docs["text"]))
    return struct(docs["doc_id"].alias("doc_id"), text_hash.alias("text_hash"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents on ``key`` against a materialized table, keeping all their columns."""
    keys = broadcast_if_small(exclusions.select("key"))
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and ignores row size, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if df.count() <= max_rows else df


def bounded_sample(df: DataFrame, max_rows: int, key_column: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by the hash of ``key_column``."""
    normalized_hash = xxhash64(key_column) / 2.0**64 + 0.5
    # Pre-filter so that each task does not contribute up to max_rows rows to the global limit.
    prefiltered = df.filter(normalized_hash <= 2 * max_rows / max(df.count(), 1))
    return prefiltered.orderBy(normalized_hash, *df.columns).limit(max_rows)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without the optimiser inlining them into later filters and lambdas."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Embed a small config table in the query plan as literals, avoiding Python on the executors."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))
