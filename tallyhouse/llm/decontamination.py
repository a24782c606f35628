"""Detect benchmark contamination in documents using only DataFrame expressions.

A short item has near-zero Jaccard similarity with a long document that quotes it, so matching uses
containment: the fraction of the item's word shingles that appear in the document.

1. Items are partitioned by size, which determines the length of their bottom-k MinHash sketches.
   Shingles shared between items, such as "which of the following is", rank last so that a common
   phrase does not pair every document that uses it with all of those items.
2. A document's sketch contains all its shingle hashes up to the maximum MinHash value of the
   partitions whose items are small enough to match it. The sketch therefore grows with the
   document, and recall does not depend on document length.
3. A document and an item that share a MinHash value form a candidate pair. Exact containment is
   then computed from the shingle text.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    broadcast_if_small,
    with_columns_evaluated_once,
    document_key,
    sanitize_text,
    exclude_documents,
)
from tallyhouse.llm.words import (
    index_range,
    extract_normalized_words,
    required_overlap,
    ngram_to_text,
    word_ngrams,
)
from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.storage.scratch import materialize

# Maximum ratio between the largest and smallest shingle counts in a size partition.
_PARTITION_RATIO = 1.25
_MAX_BROADCAST_HASHES = 4_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    miss_probability: float = 1e-9,
) -> DataFrame:
    """Return ``(key, item_id, containment)`` for document-item pairs that reach ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text``, and ``key.doc_id`` identifies the document.
    Matching ignores case and punctuation. An item with fewer than ``width`` words is a single
    shingle, and an item with no words never matches. Duplicate rows on either side do not produce
    duplicate pairs. There are no false positives, and the false negative probability per pair is at
    most ``miss_probability`` (zero for short items).
    """
    items = materialize(
        _with_minhash_sketch(
            _rank_item_shingles(benchmark, width), threshold, miss_probability
        ),
        "items",
    )
    # Safe to collect: sizes are 32-bit, so there are at most about a hundred size partitions.
    partitions = (
        items.groupBy("width", "partition")
        .agg(
            F.min("required").alias("required"),
            F.max(array_max("sketch")).alias("cutoff"),
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [width]
    texts = docs.select(document_key(docs).alias("key"), sanitize_text().alias("text"))

    inverted_index = items.select("item", "required", explode("sketch").alias("hash"))
    doc_sketches = _explode_shingles(texts, widths).filter(
        col("hash") <= _sketch_hash_cutoff(partitions)
    )
    candidates = materialize(
        _filter_known_hashes(doc_sketches, inverted_index)
        .join(broadcast_if_small(inverted_index), "hash")
        .filter("required <= n_shingles")
        .select("key", "item")
        .distinct(),
        "leak-candidates",
    )
    return _verified(candidates, texts, items, widths)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment)`` for every row of ``docs``.

    ``containment`` is the maximum over the matched items, or 0 for a clean document. Null and
    empty texts are clean, as are all documents if the benchmark is empty. Other columns of either
    table are ignored. ``options`` are passed to ``find_leaks``.
    """
    leak_stats = (
        find_leaks(docs, benchmark, **options)
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    keys = docs.select(document_key(docs).alias("key"))
    return keys.join(leak_stats, "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0) AS containment",
    )


def keep_clean(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``find_leaks`` does not match, keeping all columns."""
    return exclude_documents(
        docs, materialize(find_leaks(docs, benchmark, **options), "leaks")
    )


def _rank_item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct item with its shingles sorted by item frequency, then by hash."""
    words, item_width = col("words"), col("width")
    tokenized = (
        benchmark.select(
            "item_id", extract_normalized_words(sanitize_text()).alias("words")
        )
        .filter(F.size(words) > 0)
        .distinct()
        .withColumn("width", least(F.size(words), lit(width)))
    )
    shingles = transform(
        index_range(F.size(words) - item_width + 1),
        lambda i: array_join(F.slice(words, i + 1, item_width), " "),
    )
    item_shingles = tokenized.select(
        struct("item_id", xxhash64(words).alias("words_hash")).alias("item"),
        "width",
        explode(array_distinct(shingles)).alias("shingle"),
    )
    shingle_counts = item_shingles.groupBy("shingle").agg(count("*").alias("n_items"))
    entry = struct("n_items", xxhash64("shingle").alias("hash"), "shingle")
    by_item = join_group_summary(item_shingles, shingle_counts, ["shingle"]).groupBy(
        "item", "width"
    )
    return by_item.agg(sort_array(collect_list(entry)).alias("ranked"))


def _with_minhash_sketch(
    items: DataFrame, threshold: float, miss_probability: float
) -> DataFrame:
    """Compute each item's size partition and MinHash sketch from its ranked shingles."""
    size = F.size("ranked")
    min_overlap = required_overlap(size, threshold)
    partition = floor(log(_PARTITION_RATIO, size))
    # Ranking shared shingles last is not random, so such items use a length that guarantees recall.
    length = when(array_max("ranked.n_items") > 1, size - min_overlap + 1).otherwise(
        _sketch_length(partition, threshold, miss_probability)
    )
    return items.select(
        "item",
        "width",
        col("ranked.shingle").alias("shingles"),
        min_overlap.alias("required"),
        partition.alias("partition"),
        F.slice("ranked.hash", 1, length).alias("sketch"),
    )


def _sketch_length(
    partition: Column, threshold: float, miss_probability: float
) -> Column:
    """Return the sketch length a size partition needs to share a hash with a matching document.

    One more than the number of shingles its largest item may leave unmatched guarantees this. Long
    items need fewer, as each hash is in a matching document with probability at least ``threshold``.
    """
    max_size = ceil(F.pow(_PARTITION_RATIO, partition + 1)).cast("int")
    full_recall_length = max_size - required_overlap(max_size, threshold) + 1
    if threshold == 1 or miss_probability == 0:
        return full_recall_length
    return least(
        full_recall_length, lit(math.ceil(math.log(miss_probability, 1 - threshold)))
    )


def _sketch_hash_cutoff(partitions: Sequence[Row]) -> Column:
    """Return the maximum sketch hash for a document, or null if it is too short to match any item."""
    cutoffs = (
        when((col("width") == p.width) & (col("n_shingles") >= p.required), p.cutoff)
        for p in partitions
    )
    null_cutoff = lit(None).cast("long")
    return greatest(null_cutoff, *cutoffs) if partitions else null_cutoff


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return ``(key, width, n_shingles, shingle, hash)`` per word n-gram of the given widths."""
    words = col("words")
    tokenized = with_columns_evaluated_once(
        texts, words=extract_normalized_words(col("text"))
    )

    def explode_for_width(width: int) -> DataFrame:
        ngrams = tokenized.select(
            "key",
            lit(width).alias("width"),
            (F.size(words) - (width - 1)).alias("n_shingles"),
            "words",
        ).withColumn("run", explode(word_ngrams(words, width)))
        return ngrams.withColumn("shingle", ngram_to_text(col("run"), width)).drop(
            "words", "run"
        )

    return reduce(DataFrame.union, map(explode_for_width, widths)).withColumn(
        "hash", xxhash64("shingle")
    )


def _filter_known_hashes(shingles: DataFrame, benchmark_hashes: DataFrame) -> DataFrame:
    """Filter shingles map-side so that only those in the benchmark are shuffled."""
    hashes = broadcast_if_small(benchmark_hashes.select("hash"), _MAX_BROADCAST_HASHES)
    return shingles.join(hashes, "hash", "left_semi")


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    item_shingles = items.select(
        "item",
        "required",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    doc_shingles = _filter_known_hashes(
        _explode_shingles(candidate_texts, widths),
        item_shingles.withColumn("hash", xxhash64("shingle")),
    )
    return (
        candidates.join(broadcast_if_small(item_shingles), "item")
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "required", "size")
        .agg(count("*").alias("shared"))
        .filter("shared >= required")
        .selectExpr("key", "item.item_id", "shared / size AS containment")
    )
