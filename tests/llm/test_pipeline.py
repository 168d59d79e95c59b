from collections import Counter

import corpus_pipeline
from noticemart.session import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table


def run_stages_separately(spark, docs_df) -> dict[str, list]:
    results, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    return results


def test_each_stage_applies_its_transformation(spark):
    footer = generate_text("footer", 12)
    original = generate_text("original", 300)
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10, 30)} | {
        **{
            1: None,
            2: "",
            3: "12 34 !!",
            4: f"{original}\n{footer}",
            5: f"{original}\n{footer}",
        },
        **{
            6: f"{generate_text(6, 80)}\n{footer}",
            7: f"{original} and more",
            None: generate_text(0, 90),
            8: generate_text(8, 5000),
        },
    }
    rows = [
        (doc_id, text, "xx", ("web", "books", None)[(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    russian_row = (9, "Совсем другой язык", None, "web", 1)
    results = run_stages_separately(
        spark, table(spark, [*rows, rows[0], russian_row], DOCUMENTS_SCHEMA)
    )

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert (
        id_counts["language_id"].keys() == texts.keys() - {1, 2, 3}
        and id_counts["language_id"][10] == 2
    )
    assert id_counts["language_id"] - id_counts["line_dedup"] == {5: 1}
    [cleaned_row] = [row for row in results["line_dedup"] if row.doc_id == 6]
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        generate_text(6, 80),
        len(generate_text(6, 80)),
    )
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == {7: 1, 10: 1}
    assert (
        id_counts["mixing"].keys() <= id_counts["jaccard_join"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_each_stage_handles_empty_corpus(spark):
    assert not any(
        run_stages_separately(spark, table(spark, [], DOCUMENTS_SCHEMA)).values()
    )


def test_pipeline_retains_most_sample_documents(spark, sample_dir):
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    input_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert (
        0.7 * input_count < pieces_df.select("doc_id").distinct().count() < input_count
    )
