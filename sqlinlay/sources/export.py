"""Incremental export of directory trees, written from the executors.

Each file gets a manifest entry with its checksum. The next export joins to that manifest on path
and reuses unchanged files: by hard link on a mounted file system, or by server-side copy on an
object store. Nothing is ever deleted; stale files are simply left out of the new tree.
"""

import errno
import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, suppress
from functools import lru_cache, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sqlinlay.distributed.evaluation import append_result_columns, estimate_task_count
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.tree import read_chunks, resolve

# Errors caused by an invalid path. Any other error fails the task, so that Spark retries it.
_INVALID_PATH_ERRNOS = {
    errno.EEXIST,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
}

# These need no staging: their writes are already atomic, and a rename would cost a second copy.
_OBJECT_STORES = {"s3", "gcs", "abfs"}

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "content_md5": pa.string(),
        "written_ns": pa.int64(),
        "action": pa.string(),
        "error": pa.string(),
    }
)
_PREVIOUS_FILE_TYPE = (
    "struct<location: string, n_bytes: long, content_md5: string, written_ns: long>"
)


def write_files(
    files: DataFrame, base: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Return a manifest that, when evaluated, writes each row's ``content`` to ``base/path``.

    A row with null content is a folder if its path ends in ``/``. Otherwise the file is copied from
    the same path under ``source``, a fully qualified location where it was listed with ``stamp``.
    ``earlier`` is a manifest of reusable files, each with the ``location`` of its tree.

    A manifest entry is the input row without content and source, plus ``n_bytes``, ``content_md5``,
    the modification time as ``written_ns``, the ``action`` (``written``, ``copied`` or ``reused``)
    and an ``error`` if the path is invalid for the storage. Each write is atomic, so a retried or
    killed task never leaves a partial file in the tree.
    """
    base = Folder(files.sparkSession, base).location
    filesystem, folder = resolve(base)
    filesystem.create_dir(folder)

    content = F.col("content").cast("binary")
    default_columns = {
        name: F.lit(None) for name in ("source", "stamp") if name not in files.columns
    }
    typed_columns = {
        "content": content,
        "source": F.col("source").cast("string"),
        "stamp": F.when(content.isNull(), F.col("stamp")).cast("long"),
    }
    df = (
        files.withColumns(default_columns)
        .withColumns(typed_columns)
        .repartition(estimate_task_count(files), "path")
    )
    schema = StructType(
        [*df.drop("content", "source").schema, *from_arrow_schema(_WRITE_RESULT_SCHEMA)]
    )
    reusable_file = F.lit(None)
    if earlier is not None:
        previous_df = earlier.dropna(subset="content_md5").select(
            "path", F.struct("*").alias("twin")
        )
        df = df.join(previous_df, "path", "left")
        previous = F.col("twin")
        is_unchanged = (F.md5("content") == previous["content_md5"]) | (
            F.col("stamp") == previous["stamp"]
        )
        fields = (
            previous[name]
            for name in ("location", "n_bytes", "content_md5", "written_ns")
        )
        reusable_file = F.when(is_unchanged, F.struct(*fields))
    sorted_df = df.withColumn(
        "twin", reusable_file.cast(_PREVIOUS_FILE_TYPE)
    ).sortWithinPartitions("path")
    return sorted_df.mapInArrow(partial(_write_partition, base), schema)


def write_files_or_raise(
    files: DataFrame, base: str, earlier: DataFrame | None = None
) -> None:
    """Run :func:`write_files` eagerly, raising ``OSError`` if any file could not be written."""
    if error := write_files(files, base, earlier).agg(F.max("error")).first()[0]:
        raise OSError(error)


def _write_partition(
    base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(_StagedFileWriter(base)) as writer:
        for batch in batches:
            rows = zip(*batch.select(["path", "content", "source", "twin"]).columns)
            results = [
                writer.receipt(*(value.as_py() for value in row)) for row in rows
            ]
            yield append_result_columns(
                batch.drop_columns(["content", "source", "twin"]),
                results,
                _WRITE_RESULT_SCHEMA,
            )


class _StagedFileWriter:
    """Per-task file writer that stages files in its own folder next to the output tree."""

    def __init__(self, base: str):
        self._filesystem, self._folder = resolve(base)
        self._resolve = lru_cache(maxsize=64)(resolve)
        self._create_folder = lru_cache(maxsize=64)(self._filesystem.create_dir)
        self._staging = None
        if self._filesystem.type_name not in _OBJECT_STORES:
            self._staging = f"{self._folder}.{uuid.uuid4().hex}.partial"
            self._filesystem.create_dir(self._staging)

    def close(self) -> None:
        if self._staging:
            self._filesystem.delete_dir(self._staging)

    def receipt(
        self, path: str, content: bytes | None, source: str, previous: dict | None
    ) -> dict:
        try:
            return self._place(path, content, source, previous)
        except OSError as error:
            if error.errno not in _INVALID_PATH_ERRNOS:
                raise
            return {"error": str(error)}

    def _place(
        self, path: str, content: bytes | None, source: str, previous: dict | None
    ) -> dict:
        if "\0" in path or {"", ".", ".."} & set(path.removesuffix("/").split("/")):
            raise OSError(errno.EINVAL, "the path is not a plain relative one")
        target = f"{self._folder}/{path}"
        self._create_folder(posixpath.dirname(target))
        if path.endswith("/"):
            return {}
        if previous and self._reuse(previous, path):
            result = previous | {"action": "reused"}
        elif content is None:
            filesystem, folder = self._resolve(source)
            result = self._store(
                read_chunks(filesystem, f"{folder}/{path}"), target, "copied"
            )
        else:
            result = self._store([content], target, "written")
        return result | {"written_ns": self._filesystem.get_file_info(target).mtime_ns}

    def _reuse(self, previous: dict, path: str) -> bool:
        """Try to link or copy a previously exported file, unless since modified or deleted."""
        previous_path = f"{self._resolve(previous['location'])[1]}/{path}"
        target = f"{self._folder}/{path}"
        file_info = self._filesystem.get_file_info(previous_path)
        if (file_info.size, file_info.mtime_ns) != (
            previous["n_bytes"],
            previous["written_ns"],
        ):
            return False
        if not self._staging:
            self._filesystem.copy_file(previous_path, target)
            return True
        if isinstance(self._filesystem, fs.LocalFileSystem):
            # Not every mount supports hard links, and the target may already exist on a task retry.
            with suppress(OSError):
                os.link(previous_path, target)
                return True
        return False

    def _store(self, chunks: Iterable[bytes], target: str, action: str) -> dict:
        write_path = f"{self._staging}/file" if self._staging else target
        md5 = hashlib.md5(usedforsecurity=False)
        n_bytes = 0
        with self._filesystem.open_output_stream(write_path, compression=None) as file:
            for chunk in chunks:
                n_bytes += file.write(chunk)
                md5.update(chunk)
        if write_path != target:
            self._filesystem.move(write_path, target)
        return {"n_bytes": n_bytes, "content_md5": md5.hexdigest(), "action": action}
