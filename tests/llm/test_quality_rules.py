import re
from collections import Counter

import numpy as np

from tallyhouse.llm import quality_rules
from tallyhouse.llm.queries import read_table, rule_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import assert_rows, read_table_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def test_edge_case_counts_match_reference(spark):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(15), *range(100, 130), *range(15)]
    )
    edge_cases = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n \n<#>",
        half_repeated,
        f"{half_repeated} w100",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*edge_cases, generate_text(1, 49), generate_text(1, 50)])
    )
    scored = quality_rules.score_documents(
        make_documents_df(spark, rows, "key words n_words votes kept")
    )
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert_rows(scored.select("doc_id", *COUNT_COLUMNS), expected)
    assert scored.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.97, 0.95, 0.9, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.7, 0.8, 0.5, 0.45])
    is_good = rng.random((20_000, 1)) < 0.6
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    rows = [((n,), row) for n, row in enumerate(votes.tolist())]
    duplicates = [((-1,), [-1, 1, -1, 1, -1])] * 10_000
    votes_df = table(
        spark, "key struct<text_hash bigint>, votes array<int>", rows + duplicates
    )

    model = quality_rules.fit_label_model(votes_df, 5)
    np.testing.assert_allclose(model.share_good, 0.6, atol=0.03)
    np.testing.assert_allclose(model.accuracy_on_good, accuracy_on_good, atol=0.03)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.06)


def test_filter_tolerates_one_failed_rule_but_not_several(spark):
    good_rows = [(n, generate_text(n)) for n in range(60)]
    repetitive_row = (
        60,
        generate_text(60) + "\nSing." * 7 + "\n" + generate_text(61, 24),
    )
    bad_rows = [
        (70, generate_text(70).replace(" ", "$$$ ")),
        (71, generate_text(71).upper().replace(" ", " | ")),
    ]
    docs = make_documents_df(
        spark, [*good_rows, repetitive_row, *bad_rows, *EDGE_CASE_ROWS], "key"
    )

    scored_row = quality_rules.score_documents(docs).filter("doc_id = 60").first()
    assert scored_row.votes.count(quality_rules.BAD) == 1
    retained_edge_cases = [row for row in EDGE_CASE_ROWS if row[0] in (905, 908, None)]
    expected = [
        (*row, "mine") for row in [*good_rows, repetitive_row, *retained_edge_cases]
    ]
    assert_rows(quality_rules.filter_by_quality(docs), expected)


def test_clean_or_empty_corpus_is_unchanged(spark):
    for rows in (
        [(n, generate_text(n, 50 + 9 * n)) for n in range(200)],
        [(1, generate_text(1))],
        [],
    ):
        assert_rows(
            quality_rules.filter_by_quality(make_documents_df(spark, rows)), rows
        )


def test_verdicts_agree_with_unseen_labels(spark, sample_warehouse):
    assert_native_plan(
        quality_rules.measure(read_table(spark, sample_warehouse, "documents"))
    )
    verdicts = rule_verdicts(spark, sample_warehouse)
    assert_native_plan(verdicts)
    rows = read_table_rows(sample_warehouse, "documents")
    expected = [(row["doc_id"], *reference_quality_counts(row["text"])) for row in rows]
    assert_rows(verdicts.select("doc_id", *COUNT_COLUMNS), expected)

    predictions = dict(
        verdicts.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_table_rows(sample_warehouse, "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels])
        >= 0.99
    )
