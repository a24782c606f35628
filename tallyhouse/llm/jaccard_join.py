"""A Jaccard self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

Identical texts are deduplicated first. Texts that share a band of MinHash values become candidate
pairs. Their values are compared incrementally, a pair is pruned as soon as the posterior
probability that it reaches the threshold falls below the tolerance, and the remaining pairs are
verified on their shingles.

Candidate pairs are never materialized as rows. Each text is assigned to a size-bounded *block* of
similar texts (the ``home`` column), and each pair is evaluated in the *tile* for its two blocks. A
text is always sent to its own block's tile, and is replicated to a cross-block tile only if it has
a candidate there after signature-based pruning. A typical group of near-duplicates is therefore
one small task, while a very large group is distributed across many.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.llm.batches import values_of
from tallyhouse.llm.frames import broadcast_if_small, sanitize_text
from tallyhouse.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    prune_candidate_pairs,
    compute_signatures,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import join_group_summary, top_n_per_key
from tallyhouse.storage.scratch import materialize

BLOCK_TEXTS = 512
_BLOCK_BYTES = 2 << 20


class JaccardJoin:
    """Finds near-duplicate pairs in ``docs`` and groups them into classes (connected components).

    Every row counts as a document, including duplicate rows and rows with a null id. A text with
    no words matches only its exact duplicates, and null text is treated as empty. Only ``doc_id``
    and ``text`` are used for matching. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_texts: int = BLOCK_TEXTS,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_texts = block_texts

        @arrow_udf("array<bigint>")
        def signature_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(compute_signatures(values_of(texts), similarity)),
                pa.list_(pa.int64()),
            )

        signatures = docs.select(
            "doc_id",
            _fingerprint(docs).alias("fingerprint"),
            octet_length(sanitize_text()).alias("n_bytes"),
            signature_udf(sanitize_text()).alias("signature"),
        )
        self._rows = materialize(signatures, "signatures")
        deduplicated = self._rows.groupBy("fingerprint", "n_bytes", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
        )
        self._texts = materialize(
            deduplicated.withColumn("text_id", monotonically_increasing_id()),
            "distinct-texts",
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id, class_size, n_links, n_similar_texts)`` for every document.

        ``class_id`` is the minimum id in the class. ``n_links`` counts the other documents that
        reach the similarity threshold with this one, including exact duplicates, and
        ``n_similar_texts`` counts the other distinct texts that do.
        """
        return self._rows.join(self._grouped_texts, "fingerprint", "left").selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(n_similar_texts, 0) AS n_similar_texts",
        )

    def pairs(self) -> DataFrame:
        """Return ``(left_id, right_id, jaccard)`` for every matching pair of distinct texts.

        Each text is identified by the minimum id among its exact duplicates. Unlike ``classes``,
        the output grows quadratically with the size of a near-duplicate group.
        """
        id_type = self._texts.schema["doc_id"].dataType.simpleString()
        schema = f"one {id_type}, other {id_type}, jaccard double"
        matches = self._per_tile(self._travellers(), _build_tile_pairs, schema)
        is_swapped = "one IS NULL OR one > other"
        return matches.selectExpr(
            f"IF({is_swapped}, other, one) AS left_id",
            f"IF({is_swapped}, one, other) AS right_id",
            "jaccard",
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate to the row with the minimum id per class (nulls last), keeping all columns."""
        docs, grouped = self._docs, self._grouped_texts
        rows = docs.select(
            _fingerprint(docs).alias("fingerprint"), struct("*").alias("row")
        )
        singletons = rows.join(
            broadcast_if_small(grouped.select("fingerprint")), "fingerprint", "anti"
        )
        canonical_texts = broadcast_if_small(
            grouped.filter("leads").select("fingerprint", "class_id")
        )
        canonical_rows = rows.join(canonical_texts, "fingerprint").filter(
            "row.doc_id <=> class_id"
        )
        # Break ties between rows with the same id and text by hashing the full row.
        deduplicated = top_n_per_key(
            canonical_rows, ["fingerprint"], [xxhash64(to_json("row"))], 1, "place"
        )
        return singletons.select("row.*").union(deduplicated.select("row.*"))

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        """The class and match counts of each text that has an exact or near duplicate."""
        schema = "text_id bigint, root bigint, n_texts bigint, n_documents bigint"
        tile_summaries = materialize(
            self._per_tile(self._travellers(), _summarize_tile, schema), "links"
        )
        match_counts = tile_summaries.groupBy("text_id").agg(
            F.sum("n_texts").alias("n_texts"), F.sum("n_documents").alias("n_documents")
        )
        components = connected_components(tile_summaries, "text_id", "root")
        members = materialize(
            self._texts.join(match_counts, "text_id", "left")
            .filter("n_copies > 1 OR n_texts > 0")
            .join(components, expr("text_id = node"), "left")
            .selectExpr(
                "fingerprint",
                "doc_id",
                "n_copies",
                "coalesce(component, text_id) AS component",
                "n_copies - 1 + coalesce(n_documents, 0) AS n_links",
                "coalesce(n_texts, 0) AS n_similar_texts",
            ),
            "class-members",
        )
        classes = members.groupBy("component").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "fingerprint")).alias("leader"),
            F.sum("n_copies").alias("class_size"),
        )
        grouped = join_group_summary(members, classes, ["component"]).selectExpr(
            "fingerprint",
            "leader.doc_id AS class_id",
            "leader.fingerprint = fingerprint AS leads",
            "class_size",
            "n_links",
            "n_similar_texts",
        )
        return materialize(grouped, "classes")

    def _travellers(self) -> DataFrame:
        """Replicate each text once per block it may match (``other``). ``side`` is its own block."""
        collisions = self._collisions()
        block_assignments = self._residents(collisions)
        target_blocks = block_assignments.select(
            "text_id", col("home").alias("other")
        ).union(self._visits_abroad(collisions, block_assignments))
        fingerprint = _fingerprint(self._docs).alias("fingerprint")
        candidate_texts = (
            self._docs.select(fingerprint, sanitize_text().alias("text"))
            .join(
                broadcast_if_small(block_assignments.select("fingerprint")),
                "fingerprint",
                "left_semi",
            )
            .dropDuplicates(["fingerprint"])
        )
        replicated = block_assignments.join(target_blocks, "text_id").join(
            candidate_texts, "fingerprint"
        )
        return replicated.drop("fingerprint").withColumnRenamed("home", "side")

    def _collisions(self) -> DataFrame:
        """Return one row per text and shared LSH bucket, with the bucket's size and minimum text id."""
        members = self._texts.select(
            "text_id", posexplode("signature").alias("band", "bucket")
        )
        buckets = members.groupBy("band", "bucket").agg(
            count("*").alias("bucket_size"), F.min("text_id").alias("least")
        )
        collisions = join_group_summary(
            members, buckets.filter("bucket_size > 1"), ["band", "bucket"]
        )
        return materialize(collisions, "collisions")

    def _residents(self, collisions: DataFrame) -> DataFrame:
        """Assign each text that has a candidate to a block. The assignment does not affect matches.

        Texts are grouped by their minimum candidate id, which near-duplicates usually share. A
        group that is too large for one block is salted across as many blocks as it needs.
        """
        anchors = collisions.groupBy("text_id").agg(F.min("least").alias("anchor"))
        with_anchor = self._texts.join(anchors, "text_id")
        load_factor = greatest(
            count("*") / self._block_texts, F.sum("n_bytes") / _BLOCK_BYTES
        )
        block_counts = with_anchor.groupBy("anchor").agg(
            ceil(load_factor).alias("n_homes")
        )
        block_id = xxhash64("anchor", pmod(xxhash64("text_id"), col("n_homes")))
        block_assignments = join_group_summary(
            with_anchor, block_counts, ["anchor"]
        ).withColumn("home", block_id)
        return materialize(
            block_assignments.drop("anchor", "n_homes", "n_bytes"), "homes"
        )

    def _visits_abroad(
        self, collisions: DataFrame, block_assignments: DataFrame
    ) -> DataFrame:
        """Return ``(text_id, other)`` for each other block where a text has an unpruned candidate."""
        with_block = collisions.join(
            block_assignments.select("text_id", "home"), "text_id"
        )
        buckets = with_block.groupBy("band", "bucket").agg(
            (F.min("home") != F.max("home")).alias("spans_homes")
        )
        n_salts = ceil(col("bucket_size") / self._block_texts)
        salted = (
            join_group_summary(
                with_block, buckets.filter("spans_homes"), ["band", "bucket"]
            )
            .join(block_assignments.select("text_id", "signature"), "text_id")
            .select(
                "band",
                "bucket",
                "text_id",
                "home",
                "signature",
                n_salts.alias("n_sides"),
            )
            .withColumn("side", pmod(xxhash64("home"), col("n_sides")))
            .withColumn("other", explode(sequence(lit(0), col("n_sides") - 1)))
        )
        schema = "text_id bigint, other bigint"
        return self._per_tile(
            salted, _find_cross_block_candidates, schema, "band", "bucket"
        ).distinct()

    def _per_tile(
        self,
        df: DataFrame,
        tile_func: Callable[[SimilarityConfig, pa.Table], pa.Table],
        schema: str,
        *keys: str,
    ) -> DataFrame:
        """Group by ``keys`` and the unordered ``(side, other)`` pair, then apply ``tile_func``."""
        similarity = self._similarity

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_func(similarity, tile)

        tile_keys = {"low": least("side", "other"), "high": greatest("side", "other")}
        return (
            df.withColumns(tile_keys)
            .groupBy(*keys, *tile_keys)
            .applyInArrow(process_tile, schema)
        )


def _fingerprint(docs: DataFrame) -> Column:
    return unhex(substring(sha2(sanitize_text(docs["text"]), 256), 1, 32))


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of row pairs to compare: cross-side pairs, or all pairs in a single-side tile."""
    side = tile["side"].to_numpy()
    other = tile["other"].to_numpy()
    return np.triu(side[:, None] == other, 1)


def _signature_matrix(tile: pa.Table) -> np.ndarray:
    return (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )


def _find_cross_block_candidates(
    similarity: SimilarityConfig, tile: pa.Table
) -> pa.Table:
    """Prune a bucket's cross-block pairs. Each pair is evaluated only in its first shared band."""
    signatures = _signature_matrix(tile)
    block_ids, block_indices = np.unique(tile["home"].to_numpy(), return_inverse=True)
    is_candidate = _candidate_pair_mask(tile) & (
        block_indices[:, None] != block_indices
    )
    for earlier_band in signatures.T[: tile["band"][0].as_py()].copy():
        is_candidate &= earlier_band[:, None] != earlier_band
    pairs = prune_candidate_pairs(
        signatures, np.argwhere(is_candidate), similarity.least_matches
    )

    is_target_block = np.zeros((len(tile), len(block_ids)), bool)
    is_target_block[pairs, block_indices[pairs[:, ::-1]]] = True
    row_indices, target_indices = np.nonzero(is_target_block)
    return pa.table(
        {
            "text_id": tile["text_id"].take(row_indices),
            "other": block_ids[target_indices],
        }
    )


def _find_similar_pairs(
    similarity: SimilarityConfig, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's row index pairs that reach the threshold, and their Jaccard similarities."""
    pairs = prune_candidate_pairs(
        _signature_matrix(tile),
        np.argwhere(_candidate_pair_mask(tile)),
        similarity.least_matches,
    )
    jaccard = exact_jaccard(tile["text"].to_pylist(), pairs, similarity.width)
    return (
        pairs[jaccard >= similarity.threshold],
        jaccard[jaccard >= similarity.threshold],
    )


def _build_tile_pairs(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    pairs, jaccard = _find_similar_pairs(similarity, tile)
    left_ids, right_ids = (tile["doc_id"].take(row_indices) for row_indices in pairs.T)
    return pa.table({"one": left_ids, "other": right_ids, "jaccard": jaccard})


def _summarize_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return each matched text's match counts and its connected component root within the tile."""
    pairs, _ = _find_similar_pairs(similarity, tile)
    src, dst = pairs.ravel(), pairs[:, ::-1].ravel()
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]

    text_ids = tile["text_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_texts = np.bincount(src, minlength=len(tile))
    n_documents = np.bincount(src, n_copies[dst], len(tile)).astype(np.int64)
    summary = {"root": text_ids[root], "n_texts": n_texts, "n_documents": n_documents}
    return pa.table({"text_id": text_ids} | summary).filter(n_texts > 0)
