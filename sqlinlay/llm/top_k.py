"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of a configurable size, and each pair of
blocks is cogrouped into a task. The task sorts its candidates once per dimension, scans each sorted
list from its highest-scoring end and fully scores every row it encounters. A query terminates early
once its k-th best score exceeds the upper bound for any unseen row. Spark then merges the per-block
results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.llm.batches import distinct

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_MAX_SCORES_PER_BATCH = 1 << 20
_EXACT_DOUBLE_LIMIT = 2**52


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null,
    and out-of-range values are clamped to the range of a long."""

    def quantize_component(x: Column) -> Column:
        value = x.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs have two columns: an integer ID and an integer vector. Ties are broken by lowest ID,
    and ``skip_own_id`` excludes candidates with the same ID as the query.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by ID, keeping the greatest vector. Scores are clamped to the range of a long. The
    result is empty if either input is empty.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(parallelism / n_query_blocks),
        math.ceil(candidates.count() / block_rows),
    )

    def hash_to_block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def replicate_to_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def group_by_blocks(df: DataFrame, query_block: Column, block: Column):
        with_blocks = df.select(
            "*", query_block.alias("query_block"), block.alias("block")
        )
        return with_blocks.groupBy("query_block", "block")

    search = partial(_search_block, k=k, skip_own_id=skip_own_id)
    block_results = (
        group_by_blocks(
            queries, hash_to_block(n_query_blocks), replicate_to_blocks(n_blocks)
        )
        .cogroup(
            group_by_blocks(
                candidates, replicate_to_blocks(n_query_blocks), hash_to_block(n_blocks)
            )
        )
        .applyInArrow(
            lambda left, right: search(left, right),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = block_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def threshold_search(
    queries: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` rows and the number of scores computed.

    Results are encoded as ``score * len(rows) - row``, so one comparison orders by score and breaks
    ties by lowest row index. They are sorted in ascending order, with the best last. Queries share
    the scan: a row reached by any query is scored for all active queries.
    """
    n_rows = len(rows)
    dimensions = np.arange(rows.shape[1])
    sorted_idx = np.argsort(rows, axis=0)
    top_k = np.full((len(queries), min(k, n_rows)), -math.inf, rows.dtype)
    is_seen = np.zeros(n_rows, bool)
    active = np.arange(len(queries))
    depth, n_scored = 0, 0
    while len(active) and not is_seen.all():
        weights = queries[active]
        start = depth
        depth = min(n_rows, depth + depth // 2 + 1)
        highest_idx = sorted_idx[::-1][start:depth, (weights >= 0).any(axis=0)]
        lowest_idx = sorted_idx[start:depth, (weights < 0).any(axis=0)]
        scanned = distinct(np.concatenate([highest_idx.ravel(), lowest_idx.ravel()]))
        new_rows = scanned[~is_seen[scanned]]
        is_seen[new_rows] = True
        n_scored += len(new_rows) * len(active)
        for batch in np.array_split(
            new_rows, 1 + len(new_rows) * len(active) // _MAX_SCORES_PER_BATCH
        ):
            encoded_scores = weights @ (rows[batch].T * n_rows) - batch.astype(
                rows.dtype
            )
            is_improved = (encoded_scores > top_k[active, :1]).any(axis=1)
            merged = np.hstack(
                [top_k[active[is_improved]], encoded_scores[is_improved]]
            )
            top_k[active[is_improved]] = np.sort(merged, axis=1)[:, -top_k.shape[1] :]
        upper = rows[sorted_idx[-depth], dimensions]
        lower = rows[sorted_idx[depth - 1], dimensions]
        threshold = np.maximum(weights * upper, weights * lower).sum(axis=1)
        active = active[top_k[active, 0] < threshold * n_rows]
    return top_k, n_scored


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.toDF("id", "vector").dropna().filter(F.forall("vector", F.isnotnull))
    return df.groupBy(F.col("id").cast("long").alias("id")).agg(
        F.max("vector").alias("vector")
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    top_k, _ = threshold_search(query_matrix, candidate_matrix, k + skip_own_id)
    negated_scores = -top_k // len(candidate_matrix)
    row_idx = (-top_k % len(candidate_matrix)).astype(np.int64)
    columns = (
        np.repeat(queries["id"].to_numpy(), top_k.shape[1]),
        candidates["id"].to_numpy()[row_idx.ravel()],
        np.clip(-negated_scores.ravel(), -(2**63), 2**63 - 1).astype(np.int64),
    )
    results = pa.table(list(columns), schema=_RESULT_SCHEMA)
    return (
        results.filter(pc.field("query_id") != pc.field("vec_id"))
        if skip_own_id
        else results
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return zero-padded matrices of equal width: float64 if scores stay exact, else Python ints."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices = []
    max_encoded_score = width * len(columns[-1])
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
        max_encoded_score *= max(1, int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    dtype = np.float64 if max_encoded_score < _EXACT_DOUBLE_LIMIT else object
    return [matrix.astype(dtype) for matrix in matrices]
