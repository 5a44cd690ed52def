"""Jobs that ingest a folder of report projects into tables and land tables for repeated reads.

A scan stores the folder's ``listing`` and records the listed ``stamp`` of every file it reads.
Later scans into the same store are incremental: they only read files with a new or changed stamp.
"""

import json
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlinlay.distributed.lookup import LookupKeys, build_report_key
from sqlinlay.functions import paths
from sqlinlay.operators import uploads
from sqlinlay.session import run_concurrently
from sqlinlay.sources import tree
from sqlinlay.sources.landing import Layout
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.store import Draft, Store, Version
from sqlinlay.sources.tables import LANDING_MARKER_FILE, SCHEMAS


class _FileTableSpec(NamedTuple):
    """A file table's name, path filter, decoder and schema. The path must be the first column."""

    table: str
    is_wanted: Callable[[str], Column]
    decode: Callable[[DataFrame], DataFrame]
    schema: str

    def among(self, entries: DataFrame) -> DataFrame:
        return entries.filter(~F.col("is_dir") & self.is_wanted("path"))

    def read(self, entries: DataFrame, folder: str) -> DataFrame:
        return self.decode(tree.read_files(entries, folder)).to(
            StructType.fromDDL(self.schema)
        )


_MODEL_FILES_SPEC = _FileTableSpec(
    "model_files",
    paths.has_model_suffix,
    uploads.as_report_files,
    "path string, report string, is_dir boolean, text string, n_bytes bigint, n_dropped bigint, "
    "stamp bigint",
)
_QUERY_FILES_SPEC = _FileTableSpec(
    "query_files",
    paths.is_query_file,
    lambda raw: uploads.to_query_files(raw, "stamp"),
    "query_path string, report string, report_dir string, query_file string, direct boolean, "
    "sql_text string, stamp bigint",
)


def scan_folder(folder: str, store: Store, report: str | None = None) -> Version:
    """Incrementally update ``listing``, ``model_files`` and ``query_files`` from a folder.

    The result matches a full scan into an empty store. If ``report`` is given, only its folder is
    listed and only its rows are updated. Within the scanned scope, ``changes`` lists the ``added``,
    ``modified`` and ``removed`` files, and ``undecodable`` lists query files that are not UTF-8.
    """
    return _scan(folder, store, report, _MODEL_FILES_SPEC, _QUERY_FILES_SPEC)


def scan_model_files(folder: str, store: Store, report: str | None = None) -> Version:
    """Like :func:`scan_folder`, but skip the query files."""
    return _scan(folder, store, report, _MODEL_FILES_SPEC)


def scan_query_files(folder: str, store: Store, report: str | None = None) -> Version:
    """Like :func:`scan_folder`, but skip the model files."""
    return _scan(folder, store, report, _QUERY_FILES_SPEC)


def load_scanned_tables(
    scanned: Version, report: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the query files and report files from :func:`scan_folder` as inputs for the table jobs.

    The folder is not listed again: the directories and non-model files needed to locate the roots
    come from the stored listing. If ``report`` is given, only its buckets are read.
    """
    report_key = build_report_key(scanned.spark, report)
    models = scanned.read("model_files", report_key).select(
        "path", "report", "is_dir", "text"
    )
    other_entries = scanned.read("listing", report_key).filter(
        F.col("is_dir") | ~_MODEL_FILES_SPEC.is_wanted("path")
    )
    files = models.union(other_entries.select("path", "report", "is_dir", F.lit(None)))
    return scanned.read("query_files", report_key).drop("direct", "stamp"), files


def land_tables(
    queries: DataFrame, files: DataFrame, store: Store, fallback_dir: str | None = None
) -> Version:
    """Write the two large tables to the ``tables`` tree, which any job can use as its input folder.

    See :mod:`sqlinlay.sources.landing` for the layout. ``fallback_dir`` is the folder from which
    jobs read all other tables.
    """
    spark = store.spark
    tables = {"query_files": queries, "report_files": files}
    layouts = {name: Layout.fitting(df) for name, df in tables.items()}
    with store.commit() as draft:
        folder = Folder(spark, draft.new_tree("tables"))

        def write_table(name: str) -> None:
            df = tables[name].to(StructType.fromDDL(SCHEMAS[name]))
            layouts[name].write(df, f"{folder.location}/{name}.parquet")

        run_concurrently(spark, write_table, tables)
        metadata = {
            "layouts": {name: layout._asdict() for name, layout in layouts.items()},
            "others": fallback_dir and Folder(spark, fallback_dir).location,
        }
        folder.write_text(LANDING_MARKER_FILE, json.dumps(metadata))
    return draft


def _scan(
    folder: str, store: Store, report: str | None, *specs: _FileTableSpec
) -> Version:
    tree.require_folder(store.spark, folder, report)
    with store.commit() as draft:
        report_key = build_report_key(store.spark, report)
        entries = tree.list_entries(store.spark, folder, report)
        entries = entries.withColumn("report", paths.report_name("path"))
        draft.renew("listing", entries, report_key, by=["report"])
        changes = [
            _update(draft, spec, spec.among(entries), folder, report_key)
            for spec in specs
        ]
        draft.attach(changes=reduce(DataFrame.union, changes))
        if _QUERY_FILES_SPEC in specs:
            undecodable = draft.read("query_files", report_key).filter(
                F.col("sql_text").isNull()
            )
            draft.attach(undecodable=undecodable.select("query_path"))
    return draft


def _update(
    draft: Draft,
    spec: _FileTableSpec,
    entries: DataFrame,
    folder: str,
    report_key: LookupKeys | None,
) -> DataFrame:
    """Upsert new and modified files and delete removed ones; return ``(path, report, change)``."""
    if not draft.has(spec.table):
        draft.renew(spec.table, spec.read(entries, folder), by=["report"])
        return entries.select("path", "report", F.lit("added").alias("change"))

    stored = draft.read(spec.table, report_key)
    path_col = stored.columns[0]
    stored_stamps = stored.select(
        F.col(path_col).alias("path"), "report", F.struct("stamp").alias("known")
    )
    change_type = (
        F.when(F.col("known").isNull(), "added")
        .when(F.col("is_dir").isNull(), "removed")
        .when(F.col("stamp") == F.col("known.stamp"), None)
        .otherwise("modified")
    )
    joined = entries.join(stored_stamps, ["path", "report"], "full").withColumn(
        "change", change_type
    )
    changed = materialize(joined.dropna(subset="change").drop("known"))
    if not changed.isEmpty():
        upserts = spec.read(changed.filter(F.col("change") != "removed"), folder)
        draft.replace_groups(
            spec.table, upserts, changed.select("report", F.col("path").alias(path_col))
        )
    return changed.select("path", "report", "change")
