"""Helpers for evaluating expensive columns once per row and in parallel across all cores."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The minimum compressed input that justifies a task, and the size that guarantees a row group per
# core. Input with at least that much per core is already read in parallel.
MIN_BYTES_PER_TASK = 128 << 10
TARGET_BYTES_PER_CORE = 4 << 20
MAX_BYTES_PER_TASK = 256 << 20

# The size Spark reports for a table with no statistics.
_UNKNOWN_SIZE = 2**63 - 1


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    Predicate pushdown duplicates the expression of an ordinary derived column into the filter.
    The generator used here blocks that pushdown.
    """
    return df.select("*", F.inline(F.array(struct)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize text parsing; return a large one unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = input_bytes(df)
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    should_repartition = n_tasks > 1 and n_bytes < n_cores * TARGET_BYTES_PER_CORE
    return df.repartition(n_tasks) if should_repartition else df


def estimate_task_count(df: DataFrame, n_bytes: int | None = None) -> int:
    """Estimate the task count for expensive per-row work, such as opening a file for each row.

    Uses at least one task per core and scales up to the session's shuffle partition count, or
    beyond it if tasks would otherwise be too large. ``n_bytes`` defaults to the input size.
    """
    spark = df.sparkSession
    n_bytes = input_bytes(df) if n_bytes is None else n_bytes
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_base_tasks = min(n_partitions, n_bytes // MIN_BYTES_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism, n_base_tasks, count_full_tasks(n_bytes)
    )


def count_full_tasks(n_bytes: int) -> int:
    """Return the number of maximum-size tasks that ``n_bytes`` fills, or 0 if the size is unknown."""
    return n_bytes // MAX_BYTES_PER_TASK if n_bytes < _UNKNOWN_SIZE else 0


def append_result_columns(
    batch: pa.RecordBatch, results: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    """Append one result per row to the batch as new columns, for use in ``mapInArrow``."""
    result_batch = pa.RecordBatch.from_pylist(results, schema)
    return pa.record_batch(
        batch.columns + result_batch.columns,
        batch.column_names + result_batch.column_names,
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, according to Spark's statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
