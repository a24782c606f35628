"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into words (pre-tokens). Each block of texts is dictionary-encoded: it stores
   its distinct words and, for every position, the word's dictionary index (slot).
2. The words are hash-partitioned, so all copies of a word reach one shard and are encoded once.
3. The token ids are joined back to the blocks that requested them.
4. Each block reassembles the token ids of its texts by position.

A word is shuffled once per block rather than once per occurrence, so frequent words do not become
hot keys. Each request from a block to a shard is a single compressed row. The blocks are written
to a bucketed table by the tasks that create them, so the positions are never shuffled.
"""

import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tallyhouse.llm.batches import sizes_to_offsets, chunk_by_weight, iter_rows
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.vocabulary import Vocabulary, merge_word
from tallyhouse.storage.scratch import create_scratch_folder

BLOCK_BYTES = 16 << 20

_ROW_BYTES = 256
_WORDS_PER_SHARD = 250_000
_WORDS_PER_OUTPUT_BATCH = 250_000

TokenDecoder = Callable[[pa.ListArray], pa.Array]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
    derived: Mapping[str, TokenDecoder] | None = None,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``keep_cols`` plus the token ``ids``.

    Special tokens are never emitted. Null or empty text produces an empty array, and duplicate
    rows are preserved. A text larger than ``block_bytes`` gets its own block.

    ``derived`` maps extra binary column names to functions of the ids, such as one returned by
    ``make_decoder``. They run in the reassembly task, which avoids serializing the ids from the
    JVM to Python a second time.
    """
    spark = docs.sparkSession
    derived = dict(derived or {})
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(struct(*keep_cols).alias("kept"), sanitize_text().alias("text"))
    passthrough_type = texts.schema["kept"].dataType
    block_schema = StructType.fromDDL(
        "n_words array<int>, positions binary, words array<binary>"
    )
    pretokenized = texts.mapInArrow(
        partial(
            _pretokenize_blocks, pattern=vocabulary.pattern, block_bytes=block_bytes
        ),
        block_schema.add("kept", ArrayType(passthrough_type)),
    )
    blocks = _materialize_bucketed(
        pretokenized.withColumn("block", monotonically_increasing_id()), n_partitions
    )

    words = blocks.select(explode("words").alias("word"))
    n_distinct = words.agg(approx_count_distinct("word")).first()[0]
    n_shards = max(
        spark.sparkContext.defaultParallelism, n_distinct // _WORDS_PER_SHARD + 1
    )
    ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    responses = (
        blocks.select("block", "words")
        .mapInArrow(
            partial(_build_shard_requests, n_shards=n_shards),
            "shard int, block bigint, slots binary, sizes binary, words binary",
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(
            partial(_encode_shard_requests, ranks=ranks),
            "block bigint, slots binary, sizes binary, ids binary",
        )
        .repartition(n_partitions, "block")
        .groupBy("block")
        .agg(collect_list(struct("slots", "sizes", "ids")).alias("answers"))
    )

    schema = StructType().add("kept", blocks.schema["kept"].dataType.elementType)
    new_cols = {"ids": ArrayType(IntegerType())} | dict.fromkeys(derived, BinaryType())
    for name, data_type in new_cols.items():
        schema.add(name, data_type)
    joined = blocks.drop("words").join(responses.hint("merge"), "block", "left")
    encoded = joined.mapInArrow(partial(_reassemble_blocks, derived=derived), schema)
    return encoded.select(
        *(col("kept")[c].alias(c) for c in keep_cols if c not in new_cols), *new_cols
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing it if it already exists.

    The result is null if the array is null or contains an out-of-vocabulary id.
    """
    decoder = make_decoder(encoded.sparkSession, vocabulary)

    @arrow_udf(BinaryType())
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoder(id_lists[i : i + 256]) for i in range(0, len(id_lists), 256)]
        )

    return encoded.withColumn("decoded", decode_udf("ids"))


def make_decoder(spark: SparkSession, vocabulary: Vocabulary) -> TokenDecoder:
    """Build a decoder that looks up token bytes in a broadcast table, preserving token order."""
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array(vocabulary.token_bytes(), pa.binary())
    )

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        tokens = broadcast_tokens.value
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        token_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            tokens.take(pc.if_else(in_vocabulary, flat_ids, None)),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(token_lists, b"")

    return decode_ids


def _materialize_bucketed(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Materialize a scratch table bucketed by ``block``, so joins on that key do not shuffle it."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'word-blocks')}/rows"
    writer = blocks.write.bucketBy(n_buckets, "block")
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry, which can be dropped once the plan has the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pretokenize = regex.compile(pattern).findall
    rows = (row for batch in batches for row in zip(batch["kept"], batch["text"]))
    for block in chunk_by_weight(
        rows, lambda row: row[1].as_buffer().size + _ROW_BYTES, block_bytes
    ):
        slot_by_word = defaultdict(count().__next__)
        positions = array("i")
        n_words = []
        for _, text in block:
            words = pretokenize(text.as_py())
            positions.extend(map(slot_by_word.__getitem__, words))
            n_words.append(len(words))
        yield pa.record_batch(
            {
                "n_words": _to_singleton_list_array(pa.array(n_words, pa.int32())),
                "positions": [_pack(positions)],
                "words": _to_singleton_list_array(
                    pa.array(list(slot_by_word), pa.binary())
                ),
                "kept": _to_singleton_list_array(
                    pa.array([passthrough for passthrough, _ in block])
                ),
            }
        )


def _build_shard_requests(
    blocks: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(blocks):
        words, slots_by_shard = block["words"], defaultdict(list)
        for slot, word in enumerate(words):
            slots_by_shard[zlib.crc32(word) % n_shards].append(slot)
        words_by_shard = [
            [words[slot] for slot in slots] for slots in slots_by_shard.values()
        ]
        if words_by_shard:
            yield pa.record_batch(
                {
                    "shard": pa.array(list(slots_by_shard), pa.int32()),
                    "block": [block["block"]] * len(words_by_shard),
                    "slots": [_pack(slots) for slots in slots_by_shard.values()],
                    "sizes": [
                        _pack(list(map(len, shard_words)))
                        for shard_words in words_by_shard
                    ],
                    "words": [
                        zstandard.compress(b"".join(shard_words))
                        for shard_words in words_by_shard
                    ],
                }
            )


def _encode_shard_requests(
    requests: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's words. Memory scales with its distinct words, not the request count."""
    cache: dict[bytes, bytes] = {}
    for request in iter_rows(requests):
        word_buffer = zstandard.decompress(request["words"])
        offsets = sizes_to_offsets(_unpack(request["sizes"])).tolist()
        words = [word_buffer[start:end] for start, end in zip(offsets, offsets[1:])]
        for word in words:
            if word not in cache:
                cache[word] = array("i", merge_word(word, ranks.value)).tobytes()
        ids = [cache[word] for word in words]
        yield pa.record_batch(
            {
                "block": [request["block"]],
                "slots": [request["slots"]],
                "sizes": [_pack([len(id_bytes) // 4 for id_bytes in ids])],
                "ids": [_pack(np.frombuffer(b"".join(ids), np.int32))],
            }
        )


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch], derived: Mapping[str, TokenDecoder]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        responses = block["answers"].as_py() or []
        slots, sizes, ids = (
            np.concatenate(
                [
                    np.empty(0, np.int32),
                    *(_unpack(response[field]) for response in responses),
                ]
            )
            for field in ("slots", "sizes", "ids")
        )
        ids_by_slot = pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids).take(
            np.argsort(slots)
        )
        positions = _unpack(block["positions"].as_py())
        n_words = block["n_words"].as_py()
        word_offsets = sizes_to_offsets(n_words)
        for row_indices in chunk_by_weight(
            range(len(n_words)), n_words.__getitem__, _WORDS_PER_OUTPUT_BATCH
        ):
            bounds = word_offsets[row_indices[0] : row_indices[-1] + 2]
            ids_by_word = ids_by_slot.take(positions[bounds[0] : bounds[-1]])
            text_offsets = ids_by_word.offsets.take(bounds - bounds[0])
            ids_by_text = pa.ListArray.from_arrays(text_offsets, ids_by_word.values)
            columns = {
                "kept": block["kept"].values.take(row_indices),
                "ids": ids_by_text,
            }
            yield pa.record_batch(
                columns | {name: fn(ids_by_text) for name, fn in derived.items()}
            )


def _to_singleton_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack(values: Sequence[int]) -> bytes:
    """Split int32 values into byte planes before compressing, as the high bytes are mostly zero."""
    return zstandard.compress(
        np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4")
