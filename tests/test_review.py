"""Tests for line diffs and three-way merges."""

import random

from sqlinlay.operators import review
from sqlinlay.queries import editing
from tests import made_up
from tests.brute_force import text


def run_three_way_merge(spark, merge_inputs):
    df = spark.createDataFrame(
        merge_inputs, "base_sql string, query_sql string, model_sql string"
    )
    return review.three_way_merge(df).collect()


def canonicalize_without_whitespace(sql):
    return "".join(text.canonical(sql).split())


def test_line_diffs_are_minimal(spark, data_dir, expected):
    drifted_pairs = {
        path: pair for path, pair in expected.stored.pairs.items() if pair.drifted
    }
    rows = editing.drift_line_diff(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (q, p.path) for q, p in drifted_pairs.items()
    )
    for row in rows:
        old_lines = text.split_nonblank_lines(drifted_pairs[row.query_path].call["sql"])
        new_lines = text.split_nonblank_lines(expected.stored.queries[row.query_path])
        diff_lines, n_common = row.diff.split("\n"), text.lcs_length(
            old_lines, new_lines
        )
        assert [line[1:] for line in diff_lines if line[0] in "=-"] == old_lines
        assert [line[1:] for line in diff_lines if line[0] in "=+"] == new_lines
        assert sum(line[0] == "=" for line in diff_lines) == n_common
        assert row[2:5] == (
            n_common,
            len(old_lines) - n_common,
            len(new_lines) - n_common,
        )


def test_non_overlapping_edits_merge_and_keep_query_file_formatting(spark):
    base_sql = "select a, b from t where c > 1"
    query_sql = "SELECT\n    a,\n    b,\n    d\nFROM t\nWHERE c > 1\n"
    cases = {
        "select a, b from t where c >= 2": query_sql.replace("> 1", ">= 2"),
        "select a, b, d from t where c > 1 limit 5": query_sql.replace(
            "> 1", "> 1 limit 5"
        ),
        "select a, b from t -- why\nwhere c > 1": query_sql.replace(
            "t\nWHERE", "t -- why\nwhere"
        ),
    }
    rows = run_three_way_merge(
        spark, [(base_sql, query_sql, model_sql) for model_sql in cases]
    )
    assert [row[3:] for row in rows] == [
        ("merged", 0, merged_sql) for merged_sql in cases.values()
    ]


def test_conflict_markers_wrap_only_overlapping_edits(spark):
    base_sql = "SELECT a FROM t LIMIT 1"
    query_sql = "SELECT b FROM t LIMIT 1"
    model_sql = "SELECT c FROM t"
    [row] = run_three_way_merge(spark, [(base_sql, query_sql, model_sql)])
    assert (row.status, row.n_conflicts) == ("conflict", 1)
    assert (
        row.merged_sql
        == "SELECT" + review.CONFLICT_TEMPLATE % ("b", "a", "c") + " FROM t\n"
    )


def test_one_sided_and_identical_edits_merge_cleanly(spark):
    rng = random.Random(9)
    merge_inputs = []
    expected_sqls = []
    balanced_fragments = [
        part
        for part in made_up.SQL_FRAGMENTS
        if part not in ("'", '"', "{{", "{", "/*")
    ]
    for _ in range(300):
        base_sql, edited_sql = (
            " ".join(rng.choices(balanced_fragments, k=15)) for _ in range(2)
        )
        merge_inputs += [
            (base_sql, edited_sql, base_sql),
            (base_sql, base_sql, edited_sql),
            (base_sql, edited_sql, edited_sql),
        ]
        expected_sqls += [edited_sql] * 3
    for row, edited_sql in zip(run_three_way_merge(spark, merge_inputs), expected_sqls):
        assert row.status == "merged"
        assert canonicalize_without_whitespace(
            row.merged_sql
        ) == canonicalize_without_whitespace(edited_sql)


def test_every_conflicting_pair_is_merged_or_has_conflict_markers(
    spark, data_dir, expected
):
    rows = editing.merge_concurrent_edits(spark, data_dir).collect()
    conflicts = [row[:2] for row in expected.concurrent_edits() if row[2] == "conflict"]
    assert sorted(row[:2] for row in rows) == sorted(conflicts)
    assert all(
        row.merged_sql.count("<<<<<<< query file") == row.n_conflicts for row in rows
    )
