"""Tests for the corpus pipeline, using synthetic documents that trigger each stage's filter."""

import random

import corpus_pipeline
from sqlinlay.sources.scratch import materialize
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text


def write_tables(spark, output_dir, docs_df, benchmark_rows):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 0) AS toxic")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [(n, generate_text(rng, 150), f"source {n % 4}") for n in range(100)]
    lines = "\n".join(generate_text(rng, 10) for _ in range(4))
    benchmark_text = generate_text(rng, 40)
    rows = [
        *clean_rows,
        *(
            (-n, f"{generate_text(rng, 50)} stupid worthless idiot")
            for n in range(1, 21)
        ),
        *[(200, lines), (201, lines), (202, f"own line\n{lines}")],
        (300, clean_rows[0][1] + " more"),
        (400, f"{generate_text(rng, 50)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    write_tables(spark, tmp_path, docs_df, [(1, benchmark_text)])
    removed_ids_by_stage = [set(range(-20, 0)), {201}, {300}, {400}]
    expected_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in rows}
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    assert tuple(docs_df.filter("doc_id = 202").select("text", "n_chars").first()) == (
        "own line",
        8,
    )
    assert docs_df.filter("doc_id = 9004").count() == 2

    assert (
        corpus_pipeline.mix_sources(spark, docs_df.drop("epoch"), "").columns[-1]
        == "epoch"
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*docs_df.columns, "epoch_"]
    assert mixed_df.drop("epoch_").subtract(docs_df).isEmpty()
    assert mixed_df.filter("source LIKE 'source %'").count() == 2 * len(clean_rows)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, create_documents_df(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
