"""Exact k-means on integer vectors, using a vector approximation file (VA-file).

Each vector is stored once alongside its quantized cell codes. In each iteration, lookup tables map
the codes to distance bounds for each centroid. Cluster sums are updated incrementally, so a vector
is skipped if its bounds prove that its assignment is unchanged. Only the remaining vectors are
fetched in full, to resolve their assignments and update the sums.

Vectors are never shuffled, and an iteration keeps no state on the executors: it returns one sum per
centroid and dimension. Parquet reads whole column chunks, so skipping a vector saves the transfer
to Python, decoding and arithmetic, but not the read itself.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.functions.text import make_struct
from sqlinlay.llm import batches, va_file
from sqlinlay.llm.va_file import UNDECIDED, Grid
from sqlinlay.sources.scratch import materialize

_MEMBER_SCHEMA = "vec_id long, cluster int, distance long"
_DELTA_SCHEMA = "cluster int, n_fetched long, n_members long, sums array<long>"
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


class KMeansResult(NamedTuple):
    """The result of :func:`k_means`.

    ``members`` has columns ``(vec_id, cluster, distance)``, with squared distances. ``n_fetched``
    holds the number of full vectors fetched in each iteration.
    """

    centroids: np.ndarray
    members: DataFrame
    n_fetched: list[int]

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        sums = self.members.groupBy("cluster").agg(
            F.sum(F.col("distance").cast(_EXACT_DECIMAL_TYPE))
        )
        totals = dict(sums.collect())
        return [int(totals.get(cluster, 0)) for cluster in range(len(self.centroids))]


def k_means(
    df: DataFrame,
    k: int,
    *,
    dimensions: int,
    scale: float,
    n_rounds: int = 10,
    seed: int = 0,
    bits: int = 6,
    vector: str = "embedding",
) -> KMeansResult:
    """Cluster rows of ``vec_id`` and a vector, converting each component to ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    or to all vectors if there are fewer than ``k``. Each iteration assigns every vector to its
    nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of its
    members' mean. Empty clusters keep their centroid. ``bits``, the width of a cell code, affects
    the fraction of vectors fetched but not the result.

    Vectors are skipped if they are null, do not have ``dimensions`` components, or contain a null
    or non-finite value. Duplicate rows and ids are kept, null ids sort last during initialization,
    other columns are ignored, and an empty input yields no centroids. Raises ``OverflowError`` if
    ``scale`` is so large for the data that a distance could overflow 64 bits.
    """
    if k < 1 or dimensions < 1 or not 1 <= bits <= 8:
        raise ValueError("k and dimensions must be positive, and bits between 1 and 8")
    points = _scale_vectors(df, F.col(vector), dimensions, scale)
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        points.orderBy(sample_hash.asc_nulls_last(), "vector").limit(k).collect()
    )
    if not initial_rows:
        empty_members = df.sparkSession.createDataFrame([], _MEMBER_SCHEMA)
        return KMeansResult(np.empty((0, dimensions), np.int64), empty_members, [])

    grid = _fit_grid(points, bits)
    index_schema = "vec_id long, cells binary, vector binary"
    index = materialize(
        batches.map_batches(partial(_compress_vectors, grid), index_schema, points)
    )
    centroids = np.array([row.vector for row in initial_rows]).astype(np.int64)
    prev_centroids = None
    # Sums are relative to the grid's lower corner. Use Python ints, as they may overflow 64 bits.
    sizes = np.zeros(len(initial_rows), object)
    sums = np.zeros(centroids.shape, object)
    n_fetched = []
    while len(n_fetched) < n_rounds and not np.array_equal(centroids, prev_centroids):
        deltas = _compute_cluster_deltas(index, grid, prev_centroids, centroids)
        n_fetched.append(deltas[:, 0].sum())
        sizes = sizes + deltas[:, 1]
        sums = sums + deltas[:, 2:]
        prev_centroids = centroids
        centroids = centroids.copy()
        centroids[sizes > 0] = grid.corner + sums[sizes > 0] // sizes[sizes > 0, None]

    preassigned = index.select(
        "vec_id", _nearest_centroid_by_cells(grid, centroids).alias("now"), "vector"
    )
    members = batches.map_batches(
        partial(_assign_clusters, grid, centroids), _MEMBER_SCHEMA, preassigned
    )
    return KMeansResult(centroids, materialize(members), n_fetched)


def _scale_vectors(
    df: DataFrame, vector: Column, dimensions: int, scale: float
) -> DataFrame:
    """Scale and floor the valid vectors. Values remain doubles until their range is validated."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))

    def floor(x: Column) -> Column:
        return F.rint(x) - (F.rint(x) > x).cast("int")

    valid_df = df.filter((F.size(components) == dimensions) & is_finite)
    valid_df = valid_df.select(F.col("vec_id").cast("long"), components.alias("given"))
    scaled = make_struct(vector=F.transform("given", lambda x: floor(x * scale)))
    return with_struct_fields(valid_df, scaled).drop("given")


def _fit_grid(points: DataFrame, bits: int) -> Grid:
    values = points.select(F.posexplode("vector").alias("dimension", "x"))
    stats = values.groupBy("dimension").agg(
        F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x")
    )
    _, low, high, mean, stddev = np.array(sorted(stats.collect())).T
    if not (
        np.abs([low, high]).max() < 2**53 and ((high - low + 1) ** 2).sum() < 2**62
    ):
        raise OverflowError("distances would not fit 64 bits; choose a smaller scale")
    return Grid.around(low.astype(np.int64), high.astype(np.int64), mean, stddev, bits)


def _compute_cluster_deltas(
    index: DataFrame, grid: Grid, earlier: np.ndarray | None, centroids: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: fetched vector count, size delta and per-dimension sum deltas."""
    prev_cluster = (
        F.lit(UNDECIDED)
        if earlier is None
        else _nearest_centroid_by_cells(grid, earlier)
    )
    preassigned = with_struct_fields(
        index,
        make_struct(
            before=prev_cluster, now=_nearest_centroid_by_cells(grid, centroids)
        ),
    )
    is_unchanged = (F.col("before") == F.col("now")) & (F.col("now") != UNDECIDED)
    candidates = preassigned.filter(~is_unchanged).select("before", "now", "vector")
    partition_deltas = batches.map_batches(
        partial(_reassign_vectors, grid, earlier, centroids), _DELTA_SCHEMA, candidates
    )
    exploded_values = F.posexplode(F.concat(F.array("n_fetched", "n_members"), "sums"))
    grouped = partition_deltas.select(
        "cluster", exploded_values.alias("place", "x")
    ).groupBy("cluster", "place")
    deltas = np.zeros((len(centroids), 2 + centroids.shape[1]), object)
    for cluster, position, total in grouped.agg(
        F.sum(F.col("x").cast(_EXACT_DECIMAL_TYPE))
    ).collect():
        deltas[cluster, position] = int(total)
    return deltas


def _nearest_centroid_by_cells(grid: Grid, centroids: np.ndarray) -> Column:
    def find_nearest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = grid.lookup_table(centroids)
        for batch in parts:
            yield pa.array(
                va_file.nearest_by_cells(
                    table, grid.cells(_binary_to_matrix(batch, np.uint8))
                )
            )

    return F.arrow_udf(find_nearest, "int")("cells")


def _compress_vectors(
    grid: Grid, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        vectors = (
            batch["vector"]
            .flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(len(batch), -1)
        )
        offsets = (vectors - grid.corner).astype(_storage_dtype(grid))
        columns = [
            batch["vec_id"],
            _matrix_to_binary(grid.compress(vectors)),
            _matrix_to_binary(offsets),
        ]
        yield pa.record_batch(columns, ["vec_id", "cells", "vector"])


def _reassign_vectors(
    grid: Grid,
    earlier: np.ndarray | None,
    centroids: np.ndarray,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector to its new cluster's sums and subtract it from its previous cluster's."""
    k = len(centroids)
    n_added = np.zeros(k, np.int64)
    n_removed = np.zeros(k, np.int64)
    sums = np.zeros_like(centroids)
    for batch in parts:
        vectors = _decode_vectors(grid, batch)
        new_clusters = va_file.resolve_undecided(
            batch["now"].to_numpy(), vectors, centroids
        )
        n_added += np.bincount(new_clusters, minlength=k)
        np.add.at(sums, new_clusters, vectors - grid.corner)
        if earlier is not None:
            prev_clusters = va_file.resolve_undecided(
                batch["before"].to_numpy(), vectors, earlier
            )
            n_removed += np.bincount(prev_clusters, minlength=k)
            np.subtract.at(sums, prev_clusters, vectors - grid.corner)
    columns = [
        np.arange(k, dtype=np.int32),
        n_added,
        n_added - n_removed,
        sums.tolist(),
    ]
    yield pa.record_batch(columns, ["cluster", "n_fetched", "n_members", "sums"])


def _assign_clusters(
    grid: Grid, centroids: np.ndarray, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        vectors = _decode_vectors(grid, batch)
        clusters = va_file.resolve_undecided(
            batch["now"].to_numpy(), vectors, centroids
        )
        distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
        columns = [batch["vec_id"], clusters, distances]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def _storage_dtype(grid: Grid) -> np.dtype:
    """Return the smallest dtype that can store vectors as offsets from the grid's lower corner."""
    return np.min_scalar_type(np.ptp(grid.marks, axis=1).max())


def _decode_vectors(grid: Grid, batch: pa.RecordBatch) -> np.ndarray:
    return _binary_to_matrix(batch["vector"], _storage_dtype(grid)) + grid.corner


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(pa.binary(width), len(matrix), [None, data]).cast(
        pa.binary()
    )


def _binary_to_matrix(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Rebuild a matrix from the output of :func:`_matrix_to_binary`."""
    fixed_size = values.cast(pa.binary(len(values[0].as_py())))
    width = fixed_size.type.byte_width
    data = fixed_size.buffers()[1].slice(
        fixed_size.offset * width, len(fixed_size) * width
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_size), -1)
