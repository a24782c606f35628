"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba re mon ti sul ka ver do lin fa pre gu sto nel wi cor".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text that varies by seed, with one sentence per line."""
    rng = Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Null, empty, blank, punctuation-only, very long and non-Latin texts; a duplicate row;
# null and duplicate IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\n"),
    (904, "?! ..."),
    (905, generate_text(905, 30_000)),
    (906, "x" * 50_000),
    (907, "İstanbul ΣΑΣ 東京 😀 e\u0301\u00a0\u2028 \x00\x1c end"),
    (908, generate_text(908)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (None, generate_text(911)),
]


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, with ``extra`` columns to test name collisions."""
    return with_extra_columns(table(spark, "doc_id bigint, text string", rows), extra)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in names.split()})


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return all shingles of ``width`` words, or an empty set if the text is shorter."""
    words = tokenize_words(text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
