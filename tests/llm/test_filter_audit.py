"""Test the audit's tensor contractions against running every filter order on every document."""

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from sqlinlay.llm import filter_audit, queries, sql
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        other_id
        for other_id, other_text, _ in rows
        if None not in (other_id, doc_id) and (other_text or "") == text
    ]
    conditions = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(other_id < doc_id for other_id in duplicate_ids),
    }
    return {name for name, failed in conditions.items() if failed}


def reference_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[col] == 1} - {None} for col in (1, 2)
    )
    evaluated = [
        (source or "", n, get_failed_filters(n, text or "", rows))
        for n, text, source in rows
    ]
    steps, shapley = [], Counter()
    for group in {row[0] for row in evaluated}:
        group_rows = [row[1:] for row in evaluated if row[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining, all_removed = group_rows, []
            for step, name in enumerate(order, 1):
                n_redundant = sum(name in failures for _, failures in all_removed)
                removed = [row for row in remaining if name in row[1]]
                remaining, all_removed = [
                    row for row in remaining if name not in row[1]
                ], all_removed + removed
                n_unique = sum(failures == {name} for _, failures in group_rows)
                removed_by_label = (
                    sum(n in ids for n, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[group, name] += len(removed)
    return [(*x, shapley[x[0], x[1][x[2] - 1]], x[1][x[2] - 1]) for x in steps]


def run_filter_audit(spark, data_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return queries.filter_interactions(spark, str(data_dir))


def test_query_matches_reference_for_all_filter_orders(spark, tmp_path):
    rng, texts = random.Random(1), []
    for _ in range(60):
        text = " ".join(
            [generate_text(rng, rng.choice([10, 49, 50, 80]))] * rng.choice([1, 2])
        )
        texts.append(rng.choice([str, str.title])(text) + rng.choice(["", "|", " É😀"]))
    boundary_texts = [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        " ".join("abcdefghijklm" + "a" * 7),
        "a\x0bA",
    ]
    sources = ["web", "Web", "", None]
    rows = [(n, rng.choice(texts), rng.choice(sources)) for n in range(150)]
    rows += [
        (*row, "web")[:3]
        for row in [*enumerate(boundary_texts, 200), *make_edge_case_rows()]
    ]
    labels = [
        (rng.choice(rows)[0], *rng.choices([0, 1, None], k=2)) for _ in range(200)
    ]
    assert_rows_equal(
        run_filter_audit(spark, tmp_path, rows, labels), reference_audit(rows, labels)
    )


def test_query_matches_reference_sql(spark, samples):
    sample_dir = samples / "sf0.01"
    conn = duckdb.connect()
    for name in "documents", "labels":
        conn.read_parquet(str(sample_dir / f"{name}.parquet")).create_view(name)
    expected = conn.sql(sql.FILTER_INTERACTIONS).fetchall()
    assert_rows_equal(queries.filter_interactions(spark, str(sample_dir)), expected)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []).collect() == []


def test_handles_custom_filters_and_null_conditions(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "pattern int")
    fail_conditions = {"even": F.col("pattern") % 2 == 0, "big": F.col("pattern") > 3}
    assert_rows_equal(
        filter_audit.audit_filters(df, fail_conditions, F.lit(7), separator=">"),
        [
            ("7", "even>big", 1, "even", 3, 2, 0, 1, 3),
            ("7", "even>big", 2, "big", 2, 1, 1, 1, 3),
            ("7", "big>even", 1, "big", 3, 2, 0, 1, 3),
            ("7", "big>even", 2, "even", 2, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="1 to 7"):
        filter_audit.audit_filters(df, {}, F.lit(7))


def test_distributes_many_groups_across_partitions(spark):
    fail_conditions = {
        name: F.bit_get("id", F.lit(bit)) == 1 for bit, name in enumerate("ABCDE")
    }
    audit_df = filter_audit.audit_filters(
        spark.range(32_000), fail_conditions, F.shiftright("id", 5)
    )
    is_correct = F.col("kept") == F.expr("shiftright(32, step)")
    partition_counts = (
        audit_df.groupBy(F.spark_partition_id()).agg(F.count_if(is_correct)).collect()
    )
    assert sum(n for _, n in partition_counts) == 600_000 and len(partition_counts) > 1
