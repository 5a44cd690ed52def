"""Distributed listing and reading of directory trees on the executors.

Spark's built-in file readers skip empty files and names that start with ``_`` or ``.``. That would
drop table files such as ``_Measures.tmdl``, so the tasks use Arrow's file systems instead.
"""

import os
import posixpath
import time
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sqlinlay.distributed.evaluation import estimate_task_count
from sqlinlay.sources.scratch import materialize_and_measure
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.tables import UnknownReportError

# A task walks a directory until it has seen this many entries, then defers the unvisited
# subdirectories to the next pass. This spreads the listing of a very large report across tasks.
MAX_ENTRIES_PER_WALK = 10_000
BYTES_PER_BATCH = 16 << 20

# A file rewritten within one tick of the storage clock keeps the same mtime. These are the assumed
# clock resolutions for whole-second and sub-second timestamps.
_NANOS_PER_SECOND = 10**9
_COARSE_TICK_NS = 2 * _NANOS_PER_SECOND
_FINE_TICK_NS = _NANOS_PER_SECOND // 50

_PATH_FIELDS = {"path": pa.string(), "is_dir": pa.bool_()}
_ENTRY_SCHEMA = pa.schema(
    _PATH_FIELDS | {"n_bytes": pa.int64(), "time": pa.int64(), "unopened": pa.bool_()}
)
_FILE_SCHEMA = pa.schema(_PATH_FIELDS | {"stamp": pa.int64(), "content": pa.binary()})


def list_entries(
    spark: SparkSession,
    base: str,
    report: str | None = None,
    entries_per_descent: int = MAX_ENTRIES_PER_WALK,
) -> DataFrame:
    """Recursively list ``base``, or one report in it, as ``(path, is_dir, n_bytes, stamp)``.

    A file's ``stamp`` is a hash of the base location, file size and mtime, for change detection. It
    is null if the mtime is unreliable: the storage has none, or the file was only just modified.
    """
    require_folder(spark, base, report)
    base = Folder(spark, base).location
    unvisited_df = spark.range(1, numPartitions=1).select(
        F.lit(report or "").alias("path")
    )
    # The first pass lists only the top-level directory, to distribute its reports across tasks.
    listing_dfs, budget = [], 0
    while True:
        listing_df = unvisited_df.mapInArrow(
            partial(_list_partition, base, budget), from_arrow_schema(_ENTRY_SCHEMA)
        )
        listing_df, metrics = materialize_and_measure(
            listing_df, n_unopened=F.count_if("unopened")
        )
        listing_dfs.append(listing_df)
        if not metrics["n_unopened"]:
            break
        unvisited_df = (
            listing_df.filter("unopened")
            .select("path")
            .repartition(estimate_task_count(listing_df), "path")
        )
        budget = entries_per_descent
    entries = reduce(DataFrame.union, listing_dfs).filter(
        ~F.col("unopened") & (F.col("path") != "")
    )
    stamp = F.when(
        F.col("time").isNotNull(), F.xxhash64(F.lit(base), "n_bytes", "time")
    )
    return entries.select("path", "is_dir", "n_bytes", stamp.alias("stamp"))


def require_folder(spark: SparkSession, base: str, report: str | None = None) -> None:
    """Raise unless ``base`` is a directory and ``report``, if given, is a subdirectory of it."""
    filesystem, folder = resolve(Folder(spark, base).location)
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        raise FileNotFoundError(f"no such folder: {base}")
    if report is not None and (
        report in ("", ".", "..")
        or "/" in report
        or filesystem.get_file_info(f"{folder}/{report}").type != fs.FileType.Directory
    ):
        raise UnknownReportError(report)


def read_files(
    entries: DataFrame, base: str, wanted: Column | bool = True
) -> DataFrame:
    """Return ``(path, is_dir, stamp, content)`` per entry, reading only the ``wanted`` files."""
    base = Folder(entries.sparkSession, base).location
    should_read = ~F.col("is_dir") & wanted
    flagged_df = entries.select(
        "path", "is_dir", "n_bytes", "stamp", should_read.alias("wanted")
    )
    n_bytes = flagged_df.filter("wanted").agg(F.sum("n_bytes")).first()[0]
    repartitioned_df = flagged_df.repartition(
        estimate_task_count(entries, n_bytes), "path"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_partition, base), from_arrow_schema(_FILE_SCHEMA)
    )


def read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_file(path) as file:
        size = file.size()
        for offset in range(0, size, BYTES_PER_BATCH):
            yield file.read(min(BYTES_PER_BATCH, size - offset))


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop location to an Arrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _list_partition(
    base: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve(base)
    start_dirs = (path for batch in batches for path in batch["path"].to_pylist())
    entries = (
        entry
        for start in start_dirs
        for entry in _walk(filesystem, folder, start, budget)
    )
    for chunk in batched(entries, MAX_ENTRIES_PER_WALK):
        yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def _walk(
    filesystem: fs.FileSystem, folder: str, start: str, budget: int
) -> Iterator[tuple[str, bool, int, int | None, bool]]:
    stack = [start]
    while stack and budget >= 0:
        current = stack.pop()
        yield current, True, 0, None, False
        for name, is_dir, n_bytes, mtime_ns in _list_children(
            filesystem, posixpath.join(folder, current)
        ):
            budget -= 1
            if is_dir:
                stack.append(posixpath.join(current, name))
            else:
                yield posixpath.join(current, name), False, n_bytes, _get_stable_mtime(
                    mtime_ns
                ), False
    yield from ((path, True, 0, None, True) for path in stack)


def _get_stable_mtime(saved_ns: int | None) -> int | None:
    if not saved_ns:
        return None
    tick_ns = _FINE_TICK_NS if saved_ns % _NANOS_PER_SECOND else _COARSE_TICK_NS
    return saved_ns if abs(time.time_ns() - saved_ns) > tick_ns else None


def _list_children(filesystem: fs.FileSystem, folder: str) -> Iterator[tuple]:
    """Yield ``(name, is_dir, size, mtime_ns)`` per entry, lazily where the storage supports it."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, not info.is_file, info.size or 0, info.mtime_ns
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            # Don't follow directory symlinks, as they could form a cycle.
            if entry.is_dir(follow_symlinks=False):
                yield entry.name, True, 0, None
            elif entry.is_file():
                yield entry.name, False, entry.stat().st_size, entry.stat().st_mtime_ns


def _read_partition(
    base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve(base)
    rows, n_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["wanted"]:
            row["content"] = b"".join(
                read_chunks(filesystem, f"{folder}/{row['path']}")
            )
            n_bytes += len(row["content"])
        rows.append(row)
        n_bytes += len(row["path"])
        if n_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
