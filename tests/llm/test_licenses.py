import re
from random import Random

import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, read_table_rows

MIT_NOTICE = """ * Permission is hereby granted, free of charge, to any human
 * obtaining a copy of this software and associated documentation files"""


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_license_matches(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in licenses.PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts or [None]),
        max(starts or [None]),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_block_filters_have_no_false_negatives(spark, threshold):
    rng = Random(1)

    def make_random_text(n_words):
        return " ".join(rng.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=n_words))

    def get_bigrams(text):
        return set(zip(tokenize_words(text), tokenize_words(text)[1:]))

    templates = [(f"t{n}", make_random_text(n)) for n in (1, 2, 3, 4, 6, 6, 11, 16, 25)]
    doc_blocks = [
        [make_random_text(rng.randint(1, 60)) for _ in range(3)] for _ in range(80)
    ]
    expected = [
        (doc_id, block, n, containment)
        for doc_id, blocks in enumerate(doc_blocks)
        for block, text in enumerate(blocks)
        for n, (_, template) in enumerate(templates)
        if (
            containment := len(get_bigrams(text) & get_bigrams(template))
            / max(len(get_bigrams(template)), 1)
        )
        >= threshold
    ]
    assert 50 < len(expected) < 80 * 3 * 8
    docs = make_documents_df(
        spark, enumerate("\n\n".join(blocks) for blocks in doc_blocks)
    )
    result = licenses.find_matching_blocks(docs, templates, threshold)
    assert_rows(
        result.select("key.doc_id", "block", "template", "containment"), expected
    )


def test_combines_notice_matches_with_license_name_matches(spark):
    texts = [
        f"{generate_text(1)}\n{MIT_NOTICE}\n{generate_text(2)}",
        "Under the GNU Lesser General Public License.\nAll rights reserved.",
        "Released under the Apache License.",
        "Licensed under CC BY-NC 4.0.",
        "A license to admit is granted to any person, free of charge.",
    ]
    result = licenses.detect_licenses(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        result.select("doc_id", "base_labels", "labels", "score"),
        [
            (0, [], ["mit"], 17 / 19),
            (1, ["gpl"], ["all-rights-reserved", "gpl", "lgpl"], 1.0),
            (2, ["apache"], ["apache"], 1.0),
            (3, [], ["cc-by-nc"], 1.0),
            (4, [], [], 0.0),
        ],
    )


def test_matches_phrases_in_edge_case_rows(spark):
    edge_cases = [
        "MIT\nlicense_mit-LICENSE",
        "mit licensé submit license MİT LICENSE",
        "mit",
    ]
    rows = (
        EDGE_CASE_ROWS
        + list(enumerate(edge_cases))
        + [(None, f"{generate_text(1, 20_000)} Apache License")] * 2
    )
    result = licenses.detect_licenses(
        make_documents_df(spark, rows, "key words block token label labels score")
    )
    assert_rows(
        result.drop("labels", "score"),
        [reference_license_matches(*row) for row in rows],
    )
    assert licenses.detect_licenses(make_documents_df(spark, [])).collect() == []


def test_labels_sample_corpus_without_python_udfs(spark, sample_warehouse):
    rows = read_table_rows(sample_warehouse, "documents")
    expected = [reference_license_matches(row["doc_id"], row["text"]) for row in rows]
    result = license_labels(spark, sample_warehouse)
    assert_native_plan(result)
    assert_rows(
        result.drop("labels", "score"),
        [(*row[:5], ",".join(row[5])) for row in expected],
    )
