"""Intermediate tables, written to the cluster's shared folder so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sqlinlay.session import run_concurrently
from sqlinlay.sources.storage import Folder, literal_path

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the scope or application ends."""
    return f"{_scope.get() or _get_run_folder(spark)}/{_make_unique_name(prefix)}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, optionally with a compatible ``schema``.

    This truncates the lineage. Unlike a checkpoint, it lets later steps prune columns and choose
    join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(schema or rows.schema).parquet(literal_path(path))


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames, preserving input order."""
    spark = dfs[0].sparkSession
    indices = range(len(dfs))
    materialized = dict(
        run_concurrently(spark, lambda i: (i, materialize(dfs[i])), indices)
    )
    return [materialized[i] for i in indices]


def materialize_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return global aggregates over the result."""
    materialized_df = materialize(rows)
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    run_folder = Folder(spark, _get_run_folder(spark))
    name = _make_unique_name("scope")
    token = _scope.set(f"{run_folder.location}/{name}")
    try:
        yield
    finally:
        _scope.reset(token)
        run_folder.remove(name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sqlinlay-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        folder = Folder(spark, shared_folder)
        name = _make_unique_name("sqlinlay")
        folder.make(name)
        folder.remove_at_exit(name)
        _run_folders[shared_folder] = f"{folder.location}/{name}"
    return _run_folders[shared_folder]


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
