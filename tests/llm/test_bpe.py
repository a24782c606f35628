import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import bpe
from tallyhouse.llm.queries import token_round_trip
from tallyhouse.llm.vocabulary import Vocabulary, merge_word
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text, table
from tests.support import assert_rows, get_executed_plan, read_table_rows

EDGE_CASE_TEXTS = [
    "it's I'LL  we've\n\n\n x",
    "<|endoftext|>",
    "a" * 777,
    "1234567 ²½ ٣٤",
    "  ",
    "👩‍👩‍👧 ",
]


def test_merge_word_matches_tiktoken(vocabulary, library_encoder):
    rng = Random(3)
    for alphabet in ("ab", "aeinrst", "éàßøñ東京语", "абвгде"):
        for _ in range(300):
            word = "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
            assert merge_word(
                word.encode(), vocabulary.ranks
            ) == library_encoder.encode(word)


@pytest.mark.parametrize("block_bytes", [1, 3000, bpe.BLOCK_BYTES])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library_encoder, block_bytes
):
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS))
    docs = make_documents_df(spark, rows, "block ids words kept decoded")
    encoded = bpe.encode(docs, vocabulary, docs.columns, block_bytes)
    expected = [
        (
            doc_id,
            "mine",
            library_encoder.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    decoded = bpe.decode(encoded, vocabulary)
    assert_rows(decoded.select("doc_id", "block", "ids", "decoded"), expected)


def test_corpus_digests_match_reference(spark, data_root, library_encoder):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = np.array(library_encoder.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(token_round_trip(spark, data_dir), expected)


def test_word_shared_across_blocks_is_merged_once(spark, vocabulary, monkeypatch):
    merged = []
    monkeypatch.setattr(
        bpe, "merge_word", lambda word, ranks: merged.append(word) or [0]
    )
    blocks = pa.record_batch(
        {"block": [0, 1], "words": [[b"a", b"b", b"c"], [b"d", b"c", b"a"]]}
    )
    requests = pa.Table.from_batches(bpe._build_shard_requests([blocks], n_shards=2))
    ranks = spark.sparkContext.broadcast({})
    for shard in range(2):
        shard_requests = requests.filter(requests["shard"].to_numpy() == shard)
        list(bpe._encode_shard_requests(shard_requests.to_batches(), ranks))
    assert sorted(merged) == [b"a", b"b", b"c", b"d"]


def test_encode_shuffles_twice_and_leaves_no_temp_views(spark, vocabulary):
    encoded = bpe.encode(
        make_documents_df(spark, [(n, generate_text(n)) for n in range(9)]), vocabulary
    )
    assert get_executed_plan(encoded).count("Exchange") == 2
    assert not spark.catalog.listTables(pattern="word_blocks*")


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    id_lists = [None, [], [token_id] * 2, [token_id, -1], [10**6], [None]]
    decoded = bpe.decode(
        table(spark, "n int, ids array<int>", enumerate(id_lists)), vocabulary
    )
    assert_rows(decoded.drop("ids"), enumerate([None, b"", b"aa", None, None, None]))


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
