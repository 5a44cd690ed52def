"""Test k-means on VA-file quantized vectors against a reference that uses the full vectors."""

import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from sqlinlay.llm import queries, va_file
from sqlinlay.llm.clustering import k_means
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, k, dimensions, scale, n_iterations, seed):
    """Return the centroids and ``(vec_id, cluster, squared distance)`` for each valid row."""
    points = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        points, key=lambda p: ("~" if p[0] is None else sha256(f"{seed}:{p[0]}"), p[1])
    )
    centroids = [vector for _, vector in shuffled[:k]]

    def find_nearest(vector):
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in points:
            clusters[find_nearest(vector)[0]].append(vector)
        means = [
            [sum(column) // len(members) for column in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return centroids, [(vec_id, *find_nearest(vector)) for vec_id, vector in points]


def test_query_matches_reference_k_means(spark, samples):
    sample_dir = samples / "sf0.001"
    table = pq.read_table(
        sample_dir / "embeddings.parquet", columns=["vec_id", "embedding"]
    )
    centroids, members = reference_k_means(
        zip(*table.to_pydict().values()), 8, 64, 1024, 10, seed=3
    )
    inertias = [sum(d for _, c, d in members if c == cluster) for cluster in range(8)]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert_rows_equal(queries.centroid_clusters(spark, str(sample_dir)), expected)


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_ties_duplicates_and_invalid_rows_match_reference_at_any_bit_width(spark, bits):
    rng = random.Random(bits)
    rows = [(n, [rng.randint(-3, 3) / 2, rng.uniform(-2, 2), 7.0]) for n in range(120)]
    rows += [(200 + n, [0.5, 0.5, 7.0]) for n in range(60)]
    rows += [rows[0], (1, [9.0, 9.0, 7.0]), (None, [-1e6, 0.0, 7.0])]
    invalid = (
        None,
        [],
        [1.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [-math.inf, 0.0, 0.0],
    )
    rows += list(enumerate(invalid, 300))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS cells"
    )
    result = k_means(df.coalesce(3), 6, dimensions=3, scale=2, n_rounds=4, bits=bits)
    centroids, members = reference_k_means(rows, 6, 3, 2, 4, seed=0)
    assert result.centroids.tolist() == centroids
    assert_rows_equal(result.members, members)


def test_well_separated_clusters_fetch_few_full_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 16)) + 8 * rng.integers(0, 2, (2000, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    result = k_means(df, 2, dimensions=16, scale=100, bits=4)
    assert result.n_fetched[0] == 2000 and result.n_fetched[-1] < 20


def test_distance_bounds_contain_exact_distances():
    vectors = np.random.default_rng(2).integers(-500, 900, (300, 13))
    stats = vectors.min(0), vectors.max(0), vectors.mean(0), vectors.std(0)
    grid = va_file.Grid.around(*stats, bits=3)
    centroids = vectors[:5]
    compressed = grid.compress(vectors)
    lower, upper = va_file.compute_distance_bounds(
        grid.lookup_table(centroids), grid.cells(compressed)
    )
    distance_to_mean = ((vectors - centroids.mean(0).astype(int)) ** 2).sum(
        1, keepdims=True
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(2) - distance_to_mean
    assert compressed.shape == (300, 6)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_handles_fewer_vectors_than_k_and_empty_cluster(spark):
    duplicates_df = spark.createDataFrame([(1, [1.0, -1.5]), (2, [1.0, -1.5])], SCHEMA)
    result = k_means(duplicates_df, 8, dimensions=2, scale=1)
    assert result.centroids.tolist() == [[1, -2], [1, -2]] and result.inertias() == [
        0,
        0,
    ]
    assert_rows_equal(result.members, [(1, 0, 0), (2, 0, 0)])


def test_empty_table_returns_no_clusters(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.centroid_clusters(spark, str(tmp_path)).collect() == []


def test_raises_on_distance_overflow(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        k_means(
            spark.createDataFrame([(1, [1e30]), (2, [0.0])], SCHEMA),
            2,
            dimensions=1,
            scale=1,
        )
