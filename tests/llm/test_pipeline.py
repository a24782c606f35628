import hashlib

import corpus_pipeline
from pyspark.sql.functions import length

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import assert_rows

QUESTION = generate_text(500, 20)


def write_corpus(spark, data_dir, rows) -> str:
    docs = make_documents_df(spark, rows, "key row ids").withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = table(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path, monkeypatch, library_encoder):
    clean_rows = [(n, generate_text(n)) for n in range(30)]
    # The email address is synthetic.
    dirty_rows = [
        (40, generate_text(40).replace(" ", "### ")),
        (41, generate_text(3)),
        (42, replace_random_words(generate_text(4), 1, 1)),
        (43, f"{generate_text(43)}\n{QUESTION}"),
        (44, f"{generate_text(44)} Ask ann@example.org first."),
    ]
    data_dir = write_corpus(spark, tmp_path, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    dirty_ids_by_stage = []

    def spy_on(stage):
        def run(spark, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "key", "row", "ids", "n_chars"]
            assert docs.filter("n_chars != length(text)").isEmpty()
            dirty_ids_by_stage.append(
                sorted(row.doc_id for row in docs.filter("doc_id div 10 = 4").collect())
            )
            return stage(spark, docs, data_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = corpus_pipeline.run(spark, data_dir)
    assert dirty_ids_by_stage == [
        [40, 41, 42, 43, 44],
        [41, 42, 43, 44],
        [43, 44],
        [44],
        [44],
    ]

    retained_edge_cases = {row for row in EDGE_CASE_ROWS if row[0] in (905, 908, None)}
    retained_rows = [
        *clean_rows,
        (44, f"{generate_text(44)} Ask [EMAIL] first."),
        *retained_edge_cases,
    ]
    expected = [
        (
            doc_id,
            library_encoder.encode(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in retained_rows
    ]
    assert_rows(result.select("doc_id", "ids", "decoded_sha256"), expected)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
