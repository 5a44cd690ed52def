"""Queries for processing uploaded report folders and keeping the stored files up to date."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.functions.times import timestamp_literal
from sqlinlay.operators import uploads
from sqlinlay.plans import folders, ingest, scans
from sqlinlay.sources.export import write_files_or_raise
from sqlinlay.sources.scratch import new_scratch_path
from sqlinlay.sources.store import Store, Version
from sqlinlay.sources.tables import Tables

DEFAULT_URLS = {
    "DEV": "dev.example.test",
    "UAT": "uat.example.test",
    "PROD": "prod.example.test",
}
DEFAULT_FIRST_SCAN = datetime(2026, 3, 1)


def scan_model_files(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack the uploads and read their model files, dropping invalid bytes."""
    version = scans.scan_model_files(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return version.read("model_files").drop("is_dir", "stamp")


def scan_query_files(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack the uploads and read their query files, flagging any that cannot be decoded."""
    version = scans.scan_query_files(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return version.read("query_files").drop("stamp")


def rescan_folder_tree(
    spark: SparkSession, data_dir: str, first_scan: datetime = DEFAULT_FIRST_SCAN
) -> DataFrame:
    """Scan the drop folder as of ``first_scan`` and again after all uploads; return the listing.

    ``opened`` flags the files that the second, incremental scan had to read.
    """
    uploaded = Tables(spark, data_dir).uploads
    store = Store.temporary(spark)
    drop_folder = new_scratch_path(spark, "drop")
    is_before_first_scan = F.col("uploaded_at") < timestamp_literal(first_scan)
    for batch in uploaded.filter(is_before_first_scan), uploaded.filter(
        ~is_before_first_scan
    ):
        write_files_or_raise(uploads.get_received_files(batch), drop_folder)
        version = scans.scan_folder(drop_folder, store)
    listing = version.read("listing").join(
        version.read("changes"), ["path", "report"], "left"
    )
    opened = F.col("change").isNotNull().alias("opened")
    return listing.select("path", "report", "is_dir", "n_bytes", opened)


def setup_uploaded_reports(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack, extract, format and sync the uploads; return each query file's outcome."""
    version = folders.setup_reports(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return version.read("query_files")


def extract_folder_tree(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack the uploads and extract them into a new tree; return file sizes and checksums."""
    version = folders.extract_folder_tree(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return _get_exported_files(version)


def format_folder_tree(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack the uploads and format them into a new tree; return file sizes and checksums."""
    version = folders.format_folder_tree(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return _get_exported_files(version)


def sync_folder_tree(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Unpack the uploads and sync them into a new tree; return file sizes and checksums."""
    version = folders.sync_folder_tree(
        _unpack_uploads(spark, data_dir), Store.temporary(spark), report
    )
    return _get_exported_files(version)


def retarget_folder_tree(
    spark: SparkSession,
    data_dir: str,
    env: str = "DEV",
    db_name: str = "tenant_17",
    urls: Mapping[str, str] = DEFAULT_URLS,
) -> DataFrame:
    """Unpack the uploads and retarget the requested reports to one tenant; return file statuses."""
    targets = Tables(spark, data_dir).targets
    store = Store.temporary(spark)
    version = folders.retarget_folder_tree(
        _unpack_uploads(spark, data_dir), store, targets, env, db_name, urls
    )
    files = _get_exported_files(version).join(version.read("outcomes"), "path", "left")
    return files.fillna({"status": "untouched"}).select(
        "path", "status", "n_bytes", "content_md5"
    )


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded reports into the stored model files and return the action for each path."""
    tables = Tables(spark, data_dir)
    version = ingest.merge_uploads(tables.files, tables.uploads, Store.temporary(spark))
    deleted = version.read("deleted").select("path", F.lit("deleted"), F.lit(None))
    return version.read("model_files").select("path", "action", "text").union(deleted)


def apply_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the save and delete events and return the resulting report files."""
    tables = Tables(spark, data_dir)
    version = ingest.apply_file_events(
        tables.files, tables.events, Store.temporary(spark)
    )
    return version.read("files")


def _unpack_uploads(spark: SparkSession, data_dir: str) -> str:
    version = folders.unpack_uploads(
        Tables(spark, data_dir).uploads, Store.temporary(spark)
    )
    return version.tree("reports")


def _get_exported_files(done: Version) -> DataFrame:
    files = done.receipts("reports").dropna(subset="content_md5")
    return files.select("path", "rewritten", "n_bytes", "content_md5")
