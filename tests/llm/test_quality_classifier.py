import zlib

import numpy as np
from pyspark.sql.functions import expr

from tallyhouse.llm import quality_classifier
from tallyhouse.llm.additive_model import fit_additive_model
from tallyhouse.llm.queries import quality_scores, read_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text, table
from tests.support import assert_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_an_interaction_requires_a_pairwise_term():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 5))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(rows[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(rows[:3000], labels[:3000], n_pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.93
    assert (
        held_out_accuracy(fit_additive_model(rows[:3000], labels[:3000], n_pairs=0))
        < 0.6
    )


def test_score_is_sigmoid_of_summed_term_contributions():
    rows = np.random.default_rng(2).normal(size=(500, 3))
    model = fit_additive_model(rows, (np.abs(rows[:, 0]) < 1).astype(float))
    for row in np.array([[0.0, 9, -9], [3, 0, 0], [-3, 0, 0]]):
        contributions = [
            term.table[
                tuple(
                    (edges < row[f]).sum()
                    for f, edges in zip(term.features, term.edges)
                )
            ]
            for term in model.terms
        ]
        expected = 1 / (1 + np.exp(-model.intercept - sum(contributions)))
        np.testing.assert_allclose(model.probabilities(row[None]), expected)
        assert (expected > 0.5) == (row[0] == 0)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_warehouse, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_warehouse, "labels")
    }
    scores = quality_scores(spark, sample_warehouse).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    corrupted_labels = read_table(spark, sample_warehouse, "labels").withColumn(
        "quality", flipped
    )
    corrupted_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, sample_warehouse, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(quality_scores(spark, str(tmp_path)), scores)


def test_handles_edge_case_rows_and_labels(spark):
    bad_rows = [(n, "BUY!! NOW!! " * (30 + n)) for n in range(20)]
    good_rows = [(n, generate_text(n)) for n in range(20, 40)]
    docs = make_documents_df(
        spark, bad_rows + good_rows + EDGE_CASE_ROWS, "score target features"
    )
    edge_case_labels = [(901, 0), (908, 1), (908, 0), (905, None), (None, 1), (777, 1)]
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(n >= 20)) for n in range(40)] + edge_case_labels
    )

    scored = quality_classifier.score(
        docs, quality_classifier.fit(docs, labels)
    ).collect()
    assert len(scored) == 40 + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.target == "mine" for row in scored)
    score_by_id = {row.doc_id: row.score for row in scored}
    assert score_by_id[901] == score_by_id[902]
    assert score_by_id[0] < 0.3 and score_by_id[None] > 0.7


def test_training_rows_are_capped_and_empty_training_set_gives_neutral_scores(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 10)) for n in range(50)])
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    assert quality_classifier.fit(
        docs, labels, max_training_rows=9
    ).intercept == np.log(10)

    empty_docs = make_documents_df(spark, [])
    for model in (
        quality_classifier.fit(*args)
        for args in ((empty_docs, labels), (docs, labels.limit(0)))
    ):
        assert_rows(
            quality_classifier.score(docs, model).select("score").distinct(), [(0.5,)]
        )
        assert quality_classifier.score(empty_docs, model).isEmpty()
