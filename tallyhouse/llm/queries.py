"""Report queries that run the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import (
    bpe,
    decontamination,
    licenses,
    pii,
    quality_classifier,
    quality_rules,
)
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.urls import apply_url_rules
from tallyhouse.llm.vocabulary import Vocabulary, read_vocabulary

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

N_FOLDS = 5
MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    model = quality_classifier.fit(docs, labels.filter(~is_held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return tokens_with_digests(docs, read_vocabulary()).drop("ids")


def tokens_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode documents, hashing both results. Ids are hashed as little-endian uint32."""

    def hash_token_ids(id_lists: pa.ListArray) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array((hashlib.sha256(ids).digest() for ids in packed), pa.binary())

    derived = {
        "digest": hash_token_ids,
        "decoded": bpe.make_decoder(docs.sparkSession, vocabulary),
    }
    return bpe.encode(docs, vocabulary, derived=derived).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        lower(F.hex("digest")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    licenses_df = licenses.detect_licenses(read_table(spark, folder, "documents"))
    return licenses_df.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = apply_url_rules(
        read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return pages.select("page_id", "host", "path", "rule", "verdict")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality filter, with its main quality signals."""
    return quality_rules.score_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain text from benchmark items."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(docs, items)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the standard spans."""
    docs = read_table(spark, folder, "documents")
    standard_spans = F.filter("spans", lambda span: span["is_standard"])

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(standard_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.detect_pii(docs, pii.fit(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(format_spans(standard_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
