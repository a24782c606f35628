from random import Random

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_leaks, flag_contaminated, keep_clean
from tallyhouse.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents_df,
    replace_random_words,
    tokenize_words,
    generate_text,
    get_shingles,
    table,
    with_extra_columns,
)
from tests.support import assert_rows, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items, threshold):
    items_with_width = [
        (item_id, text, min(len(tokenize_words(text)), 5)) for item_id, text in items
    ]
    shingled_items = [
        (item_id, width, get_shingles(text, width))
        for item_id, text, width in items_with_width
        if width
    ]
    for doc_id, text in docs:
        doc_shingles = {
            width: get_shingles(text, width)
            for width in {width for _, width, _ in shingled_items}
        }
        for item_id, width, item_shingles in shingled_items:
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                yield doc_id, item_id, containment


@pytest.mark.parametrize(
    ("threshold", "broadcast"), [(0.5, True), (0.8, False), (1.0, True)]
)
def test_finds_edited_and_truncated_items(
    spark, monkeypatch, settings, threshold, broadcast
):
    if not broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(
            decontamination, "broadcast_if_small", lambda df, *limit: df
        )
    rng = Random(4)
    items = [
        (n, generate_text(5000 + n, n)) for n in (3, 5, 6, 9, 14, 15, 24, 40, 90, 400)
    ]
    docs = []
    for doc_id in range(200):
        n_words, text = rng.choice(items)
        edited = replace_random_words(text, doc_id, rng.randint(0, n_words // 12 + 1))
        truncated = edited[: int(len(edited) * rng.choice([0.55, 0.85, 1, 1]))]
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 30, 1500]))} {truncated.upper()}",
            )
        )

    expected = list(brute_force_contamination(docs, items, threshold))
    assert 20 < len(expected) < 180
    leaks = find_leaks(
        make_documents_df(spark, docs), table(spark, ITEMS_SCHEMA, items), threshold
    )
    assert_rows(leaks.select("key.doc_id", "item_id", "containment"), expected)


def test_prefix_shared_by_all_items_produces_no_candidates(spark, monkeypatch):
    prefix = "which of the following statements is true about"
    candidate_counts = []
    items = [(n, f"{prefix} {generate_text(n, 14)}") for n in range(100)]
    docs = [
        (n, f"{generate_text(200 + n, 30)} {prefix} us {generate_text(300 + n, 30)}")
        for n in range(100)
    ]
    original_verify = decontamination._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    leaks = find_leaks(
        make_documents_df(spark, [*docs, (-1, items[7][1])]),
        table(spark, ITEMS_SCHEMA, items),
    )
    assert_rows(leaks.select("key.doc_id", "item_id"), [(-1, 7)])
    assert candidate_counts == [1]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(generate_text(905, 30_000).split()[-15:])
    prefix = generate_text(908, 24)
    items = [
        (1, suffix),
        (1, suffix),
        (None, prefix),
        (2, prefix),
        (3, None),
        (4, "?!"),
    ]
    benchmark = with_extra_columns(table(spark, ITEMS_SCHEMA, items), "key item words")
    docs = make_documents_df(spark, EDGE_CASE_ROWS, "key hash item_id contaminated")

    n_items = {generate_text(905, 30_000): 1, generate_text(908): 2}
    expected = [
        (i, t in n_items, n_items.get(t, 0), float(t in n_items))
        for i, t in EDGE_CASE_ROWS
    ]
    assert_rows(flag_contaminated(docs, benchmark), expected)
    clean_rows = [
        (*row, *["mine"] * 4) for row in EDGE_CASE_ROWS if row[1] not in n_items
    ]
    assert_rows(keep_clean(docs, benchmark), clean_rows)


def test_handles_empty_input(spark):
    rows = [(1, generate_text(1))]
    assert_rows(
        keep_clean(make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, [])), rows
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, rows)
        ).collect()
        == []
    )


def test_flags_sample_corpus_without_python_udfs(spark, sample_warehouse):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_warehouse, "documents")
    ]
    items = [
        tuple(row.values()) for row in read_table_rows(sample_warehouse, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, _, _ in brute_force_contamination(docs, items, 0.5)
    }
    flags = benchmark_contamination(spark, sample_warehouse)
    assert_native_plan(flags)
    assert contaminated_ids
    assert_rows(
        flags.select("doc_id", "contaminated"),
        [(i, i in contaminated_ids) for i, _ in docs],
    )
