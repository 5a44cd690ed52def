"""Versioned storage for job outputs, with atomic commits of Parquet tables and directory trees.

Every commit writes a new directory ``v000001``, ``v000002``, ... and finishes with a manifest that
records the location of each output. A version without a manifest was interrupted and is ignored.
Nothing is overwritten or deleted, so readers always see a consistent snapshot and an interrupted
job can simply be rerun. If two commits overlap, the one that finishes second fails.

Every table is plain Parquet. Tables that are updated by key are partitioned into buckets (see
:mod:`sqlinlay.sources.buckets`), and an update is an anti-join and a union over the affected ones.
Trees can likewise be updated incrementally by report: each report's directory is stored in full in
the version that last exported it.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlinlay.distributed.lookup import LookupKeys, build_report_key
from sqlinlay.functions import paths
from sqlinlay.session import run_concurrently
from sqlinlay.sources.buckets import StoredTable
from sqlinlay.sources.export import write_files_or_raise, write_files
from sqlinlay.sources.scratch import materialize, new_scratch_path, scratch_scope
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.tables import UnknownReportError

MANIFEST_FILE = "_manifest.json"
_CLAIM_MARKER_FILE = "_started"


class ConcurrentCommitError(RuntimeError):
    """Raised when a commit is aborted because it conflicts with a concurrent commit."""


class UnwrittenFilesError(OSError):
    """Raised when a commit is aborted because some exported files could not be written.

    ``quarantine`` is a Parquet directory with the ``tree``, ``path`` and ``error`` of each failure.
    """

    def __init__(self, n_files: int, sample_error: str, quarantine: str):
        super().__init__(
            f"{n_files} file(s) could not be written ({sample_error}); see {quarantine}"
        )
        self.quarantine = quarantine


class Version:
    """A point-in-time snapshot of a store's tables and trees."""

    def __init__(self, spark: SparkSession, location: str, tables: dict, trees: dict):
        self.spark = spark
        self._location = location
        self._trees = trees
        self._tables = {
            name: StoredTable(**metadata) for name, metadata in tables.items()
        }

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def tree_names(self) -> list[str]:
        return sorted(self._trees)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(self, name: str, only: LookupKeys | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``only``.

        If the keys include the table's bucket columns, only the matching buckets are scanned.
        """
        table = self._table(name)
        if only is None:
            return table.read(self.spark, self._location)
        return only.select_from(
            table.read(self.spark, self._location, table.buckets_of(only.rows))
        )

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up the table, for use by external readers."""
        return self._table(name).paths(self._location)

    def tree(self, name: str, report: str | None = None) -> str:
        """Return a directory containing a full exported tree, or at least all of one ``report``.

        After a partial export, the full tree is assembled from the existing files on first access.
        This is the only case whose cost grows with the total number of files.
        """
        if self.is_whole(name):
            return self.last_export(name)
        receipts_df = self.receipts(name, build_report_key(self.spark, report))
        if report is None:
            return self._gathered(self._trees[name]["folder"], receipts_df)
        if receipt := receipts_df.first():
            return receipt.location
        raise UnknownReportError(report)

    def is_whole(self, name: str) -> bool:
        """Return whether the tree's latest export included all of its reports."""
        return self._trees[name]["is_whole"]

    def last_export(self, name: str) -> str:
        """Return the directory containing the reports from the tree's latest export."""
        return f"{self._location}/{self._trees[name]['folder']}"

    def receipts(self, name: str, only: LookupKeys | None = None) -> DataFrame:
        """Return one row per file and directory in a tree, with its base ``location``."""
        location = F.concat(F.lit(f"{self._location}/"), "folder")
        return self.read(f"{name}_export", only).withColumn("location", location)

    def has_copy_of(self, source_dir: str, name: str) -> bool:
        """Return whether the tree exists and was copied from ``source_dir``."""
        return (
            self._trees.get(name, {}).get("source")
            == Folder(self.spark, source_dir).location
        )

    def needed_versions(self) -> set[str]:
        """Return the names of the versions that hold data referenced by this snapshot."""
        folders = [
            folder for table in self._tables.values() for folder in table.folders
        ]
        for name, tree in self._trees.items():
            folders.append(tree["folder"])
            if not tree["is_whole"]:
                folders += self.receipts(name).agg(F.collect_set("folder")).first()[0]
        return {folder.partition("/")[0] for folder in folders}

    def _gathered(self, export_dir: str, receipts_df: DataFrame) -> str:
        store_dir = Folder(self.spark, self._location)
        pointer_file = f"{export_dir}.whole"
        if not store_dir.has(pointer_file):
            full_tree_dir = f"{pointer_file}-{uuid.uuid4().hex}"
            existing_df = receipts_df.withColumns(
                {"content": F.lit(None), "stamp": F.lit(0)}
            )
            files_df = existing_df.select(
                "path", "content", F.col("location").alias("source"), "stamp"
            )
            write_files_or_raise(
                files_df, f"{self._location}/{full_tree_dir}", earlier=existing_df
            )
            store_dir.write_text(pointer_file, full_tree_dir)
        return f"{self._location}/{store_dir.read_text(pointer_file)}"

    def _table(self, name: str) -> StoredTable:
        return self._tables[name]


class Draft(Version):
    """An uncommitted version. It reads its own writes, which are not yet visible to other readers.

    The write methods return their input rows, read back from storage. ``by`` lists the bucket
    columns of a new table, which every later update must include in its key. Updates are lazy: the
    affected buckets are rewritten when the table is next accessed, or at commit time.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str, tables: dict, trees: dict
    ):
        super().__init__(spark, location, tables, trees)
        self._name = name
        self._pending: dict[str, Callable[[str, str], StoredTable]] = {}
        self._exported: dict[str, LookupKeys | None] = {}
        self._n_writes: Counter[str] = Counter()

    def has(self, name: str) -> bool:
        return name in self._pending or super().has(name)

    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Create or overwrite the table with ``df``."""
        self.attach(by, **{name: df})
        return self.read(name)

    def attach(self, by: Sequence[str] = (), **tables: DataFrame) -> None:
        """Stage full overwrites of tables the job does not read back, to be written in parallel."""
        for name, df in tables.items():
            size_hint = self._tables[name].n_bytes if name in self._tables else 0
            self._pending[name] = partial(
                StoredTable.empty_like(df, by, size_hint).filled, df
            )

    def append(self, name: str, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Append rows to the table, creating it if needed."""
        if not self.has(name):
            return self.write(name, df, by)
        return self._update(name, materialize(df), df.select(*by).limit(0), by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        delete_if: str | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert rows, replacing any existing rows with the same key.

        ``delete_if`` names a flag column, not stored, marking tombstones that delete their key.
        """
        df = upserts_df = materialize(df) if self.has(name) else df
        if delete_if is not None:
            upserts_df = df.filter(~F.col(delete_if).eqNullSafe(True)).drop(delete_if)
        if not self.has(name):
            return self.write(name, upserts_df, by or key_cols)
        return self._update(name, upserts_df, df.select(*key_cols), by or key_cols)

    def replace_groups(
        self, name: str, df: DataFrame, group_keys_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Delete the rows that match ``group_keys_df`` on all its columns, then insert ``df``."""
        if not self.has(name):
            return self.write(name, df, by or group_keys_df.columns)
        return self._update(
            name, materialize(df), group_keys_df, by or group_keys_df.columns
        )

    def renew(
        self,
        name: str,
        df: DataFrame,
        only: LookupKeys | None = None,
        by: Sequence[str] = (),
    ) -> None:
        """Stage an overwrite of the full table, or of just the rows with the keys in ``only``."""
        if only is None:
            self.attach(by, **{name: df})
        else:
            self.replace_groups(name, df, only.rows, by)

    def export(self, name: str, files_df: DataFrame) -> None:
        """Stage a directory tree from a DataFrame whose first two columns are path and content.

        Files already in the tree are reused. The receipts from :func:`write_files` are stored in
        the table ``<name>_export``. If any file cannot be written, the commit fails with
        :class:`UnwrittenFilesError`.
        """
        self._export(name, files_df, only=None, by=[])

    def export_reports(
        self,
        name: str,
        files_df: DataFrame,
        only: LookupKeys | None = None,
        copy_from: str | None = None,
    ) -> None:
        """Like :meth:`export`, for a tree of reports, optionally limited to those in ``only``.

        Other reports are left unchanged. Files without content are copied from ``copy_from``.
        """
        source = copy_from and Folder(self.spark, copy_from).location
        self._export(
            name, files_df.withColumn("source", F.lit(source)), only, by=["report"]
        )
        self._trees[name] |= {"is_whole": only is None, "source": source}

    def new_tree(self, name: str) -> str:
        """Register a tree under ``name`` and return a new directory for the caller to populate."""
        self._trees[name] = {"folder": f"{self._name}/{name}", "is_whole": True}
        return self.last_export(name)

    def flush(self) -> None:
        """Write all pending tables in parallel."""
        run_concurrently(self.spark, self._table, list(self._pending))

    def finish(self) -> str:
        """Flush pending writes, validate the exports and return the manifest as JSON."""
        self.flush()
        if self._exported:
            self._check_receipts()
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"tables": tables, "trees": self._trees})

    def _export(
        self, name: str, files_df: DataFrame, only: LookupKeys | None, by: list[str]
    ) -> None:
        previous_receipts_df = (
            self.receipts(name, only) if self.has(f"{name}_export") else None
        )
        files_df = files_df.toDF("path", "content", *files_df.columns[2:])
        receipts_df = write_files(files_df, self.new_tree(name), previous_receipts_df)
        location_cols = {
            "report": paths.report_name("path"),
            "folder": F.lit(self._trees[name]["folder"]),
        }
        self.renew(f"{name}_export", receipts_df.withColumns(location_cols), only, by)
        self._exported[name] = only

    def _check_receipts(self) -> None:
        receipt_dfs = (
            self.receipts(name, only).select(F.lit(name).alias("tree"), "path", "error")
            for name, only in self._exported.items()
        )
        failures_df = reduce(DataFrame.union, receipt_dfs).dropna(subset="error")
        if n_failures := failures_df.count():
            sample_error = self.write("unwritten_files", failures_df).first().error
            raise UnwrittenFilesError(
                n_failures, sample_error, *self.folders("unwritten_files")
            )

    def _table(self, name: str) -> StoredTable:
        if name in self._pending:
            self._n_writes[name] += 1
            folder = f"{self._name}/{name}.{self._n_writes[name]}.parquet"
            self._tables[name] = self._pending.pop(name)(self._location, folder)
        return super()._table(name)

    def _update(
        self, name: str, df: DataFrame, group_keys_df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        if not self._table(name).by:
            self.write(name, self.read(name), by)
        table = self._table(name)
        if set(StructType.fromJson(table.schema).names) != set(df.columns):
            raise ValueError(f"table {name} already exists with other columns")
        if not set(table.by) <= set(group_keys_df.columns):
            raise ValueError(
                f"table {name} is updated by {table.by}, not by {group_keys_df.columns}"
            )
        self._pending[name] = partial(table.updated, df, group_keys_df)
        return df


class Store:
    """A versioned output store, with one subdirectory per version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        versions = (
            name for name in self._folder.names() if re.fullmatch(r"v\d+", name)
        )
        self._last_seen = max((int(name[1:]) for name in versions), default=0)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create a store in the shared scratch directory, deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest(self) -> Version:
        """Return the latest committed version, which is empty for a new store."""
        return Version(
            self.spark, self.location, **self._manifest(self._last_committed())
        )

    def outdated_versions(self) -> list[str]:
        """Return older version directories that the latest no longer uses and can be deleted."""
        latest = self._last_committed()
        referenced = Version(
            self.spark, self.location, **self._manifest(latest)
        ).needed_versions()
        older = map(_format_version_name, range(1, int(latest[1:]) if latest else 0))
        outdated = sorted(set(self._folder.names()).intersection(older) - referenced)
        return [f"{self.location}/{name}" for name in outdated]

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Yield a draft and commit it as the latest version if the block exits without an error.

        Scratch tables created inside the block are deleted on exit.
        """
        name = _format_version_name(self._last_number() + 1)
        if not self._folder.claim(f"{name}/{_CLAIM_MARKER_FILE}"):
            raise ConcurrentCommitError(
                f"another job has just started {self.location}/{name}"
            )
        base_version = self._last_committed()
        draft = Draft(self.spark, self.location, name, **self._manifest(base_version))
        with scratch_scope(self.spark):
            yield draft
            manifest = draft.finish()
            if self._last_committed() != base_version:
                raise ConcurrentCommitError(
                    f"{self.location} changed while {name} was written"
                )
            self._folder.write_text(f"{name}/{MANIFEST_FILE}", manifest)

    def _last_number(self) -> int:
        while self._folder.has(_format_version_name(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _last_committed(self) -> str | None:
        names = map(_format_version_name, range(self._last_number(), 0, -1))
        return next(
            (name for name in names if self._folder.has(f"{name}/{MANIFEST_FILE}")),
            None,
        )

    def _manifest(self, version: str | None) -> dict:
        if version is None:
            return {"tables": {}, "trees": {}}
        return json.loads(self._folder.read_text(f"{version}/{MANIFEST_FILE}"))


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"
