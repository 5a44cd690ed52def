"""Tests for top-k search against brute-force scoring of every pair."""

import math
import random

import duckdb
import numpy as np
import pytest

from sqlinlay.llm import queries, sql, top_k
from tests.support import assert_rows_equal

SCHEMA = "id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = (
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, query_vectors, vectors, k, **options):
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (query_vectors, vectors))
    return top_k.top_k_inner_products(*dfs, k, skip_own_id=True, **options)


@pytest.mark.parametrize("block_rows", [17, 10_000])
def test_matches_brute_force_with_ties_and_skewed_vectors(spark, block_rows):
    rng = random.Random(1)
    vectors = [
        (n, [rng.randint(-3, 3) for _ in range(4)] if n % 3 else [3, 3, 0, -3])
        for n in range(400)
    ]
    query_vectors = [*vectors[::10], (1000, [0, 0, 0, 0])]
    result_df = search(spark, query_vectors, vectors, 5, block_rows=block_rows)
    assert_rows_equal(result_df, brute_force_top_k(query_vectors, vectors, 5))


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        rng.integers(-999, 999, (n, 3)).astype(float) for n in (20_000, 1)
    )
    top_scores, n_scored = top_k.threshold_search(query_vectors, vectors, 5)
    encoded_scores = (query_vectors @ vectors.T)[0] * len(vectors) - np.arange(
        len(vectors)
    )
    assert top_scores[0].tolist() == np.sort(encoded_scores)[-5:].tolist()
    assert n_scored < len(vectors) / 4


def test_handles_edge_case_vectors(spark):
    valid_vectors = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**40, 1, 5]),
        (5, [2**40 + 1, -(2**20)]),
    ]
    vectors = [
        *valid_vectors,
        valid_vectors[0],
        (2, [1]),
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
    ]
    assert_rows_equal(
        search(spark, vectors, vectors, 9),
        brute_force_top_k(valid_vectors, valid_vectors, 9),
    )
    assert (
        search(spark, [], vectors, 3).isEmpty()
        and search(spark, vectors, [], 3).isEmpty()
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, math.nan, -math.inf, None, 3e38]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    quantized = df.select(top_k.quantize("embedding", 256)).first()[0]
    assert quantized == [128, -1, None, None, None, 2**63 - 1]


def test_sample_embeddings_match_sql(spark, samples):
    sample_dir = samples / "sf0.001"
    conn = duckdb.connect()
    conn.read_parquet(str(sample_dir / "embeddings.parquet")).create_view("embeddings")
    expected = conn.sql(sql.NEAREST_VECTORS).fetchall()
    assert_rows_equal(queries.nearest_vectors(spark, str(sample_dir)), expected)
