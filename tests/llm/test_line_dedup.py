"""Tests for line deduplication against a sequential reference implementation and SQL."""

import random

import duckdb
import pytest

from sqlinlay.llm import corpus, queries, sql
from sqlinlay.llm.line_dedup import remove_repeated_lines
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, get_query_plan, settings


def reference_line_dedup(rows, window=3):
    seen = set()
    for doc_id, text in rows:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                duplicate_indices.update(range(start, start + window))
            seen.add(window_lines)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in duplicate_indices
        )


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_matches_reference_with_skewed_window(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    lines = ["", " ", "a", "b", "c", "é", "A", "b\r", *map(str, range(12))]
    footer = ["home", "about", "contact"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)) + footer * (n % 3)))
        for n in range(400)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = remove_repeated_lines(create_documents_df(spark, rows[::-1]))
        assert_rows_equal(
            deduped_df.select("doc_id", "text"), reference_line_dedup(rows)
        )
        assert ("Broadcast" in get_query_plan(deduped_df)) == (broadcast_rows > 0)


def test_merges_overlapping_and_adjacent_windows_into_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd\n-\nx\ny\nz"),
        (2, "new\na\nb\nc\nd\nx\ny\nz\nown\nb\nc\nd"),
    ]
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, rows), cuts_column="cuts"
    )
    second_doc = deduped_df.filter("doc_id = 2").first()
    assert (second_doc.text, [tuple(cut) for cut in second_doc.cuts]) == (
        "new\nown",
        [(1, 8), (9, 12)],
    )


def test_preserves_edge_case_rows_and_columns(spark):
    long_text = "\n".join(map(str, range(100_000)))
    shared_text = "x\ny\nz"
    rows = [
        (5, shared_text),
        (5, shared_text),
        (None, shared_text),
        (6, long_text),
        (7, long_text + "\nend"),
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    expected = [
        (5, shared_text),
        (5, shared_text),
        (None, ""),
        (6, long_text),
        (7, "end"),
    ]
    assert_rows_equal(
        remove_repeated_lines(docs_df),
        create_documents_df(spark, expected + make_edge_case_rows()).collect(),
    )
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, samples):
    sample_dir = samples / "sf0.001"
    conn = duckdb.connect()
    conn.read_parquet(str(sample_dir / "documents.parquet")).create_view("documents")
    expected = conn.sql(sql.DEDUPLICATED_LINES).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows_equal(queries.deduplicated_lines(spark, str(sample_dir)), expected)
