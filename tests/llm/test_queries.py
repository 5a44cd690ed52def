"""Tests that every document query handles a table containing only null or empty text."""

import pytest

from sqlinlay.llm import queries
from tests.llm.support import create_documents_df

QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.personal_data,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.license_labels,
    queries.near_duplicates,
]


@pytest.fixture(scope="module")
def wordless(spark, samples, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("wordless")
    docs_df = create_documents_df(spark, [(1, None, None), (2, ""), (3, None), (4, "")])
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 2) AS toxic"
    )
    labels_df.write.parquet(str(input_dir / "labels.parquet"))
    (input_dir / "benchmark.parquet").symlink_to(samples / "sf0.001/benchmark.parquet")
    return str(input_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_empty_document(spark, wordless, query):
    assert sorted(row.doc_id for row in query(spark, wordless).collect()) == [
        1,
        2,
        3,
        4,
    ]
