"""Convert raw files, from binary rows or a directory tree, to report files and query files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import paths
from sqlinlay.functions.text import (
    decode_utf8_lenient,
    decode_utf8_strict,
    normalize_newlines,
)
from sqlinlay.operators.layout import model_files
from sqlinlay.operators.matching import is_direct_child


def is_text_file() -> Column:
    """Return whether ``path`` is a model or query file, the only files whose content jobs read."""
    return paths.has_model_suffix("path") | paths.is_query_file("path")


def get_received_files(uploads: DataFrame) -> DataFrame:
    """Return the successful uploads as raw files: ``(path, is_dir, content)``."""
    received = uploads.filter(F.col("content").isNotNull())
    return received.select("path", F.lit(False).alias("is_dir"), "content")


def failed_transfers(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose ``content`` is null."""
    return uploads.filter(F.col("content").isNull()).drop("content")


def as_report_files(raw: DataFrame) -> DataFrame:
    """Add the report file columns to raw files.

    Only model files get a ``text``; other rows just describe the directory layout. Invalid bytes
    are dropped and counted in ``n_dropped``, and line endings are normalized to LF.
    """
    decoded = F.when(paths.has_model_suffix("path"), decode_utf8_lenient("content"))
    derived_columns = {
        "report": paths.report_name("path"),
        "text": normalize_newlines("decoded"),
        "n_bytes": F.length("content"),
        "n_dropped": F.length("content") - F.octet_length("decoded"),
    }
    return (
        raw.withColumn("decoded", decoded).withColumns(derived_columns).drop("decoded")
    )


def to_query_files(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and strictly decode the query files. Any invalid byte makes ``sql_text`` null."""
    queries = raw.filter(~F.col("is_dir") & paths.is_query_file("path")).select(
        F.col("path").alias("query_path"),
        normalize_newlines(decode_utf8_strict("content")).alias("sql_text"),
        *extra_columns,
    )
    location_columns = (
        "query_path",
        "report",
        "report_dir",
        "query_file",
        is_direct_child().alias("direct"),
    )
    return with_query_location(queries).select(
        *location_columns, "sql_text", *extra_columns
    )


def with_query_location(df: DataFrame) -> DataFrame:
    """Add ``report``, ``report_dir`` and ``query_file`` columns derived from ``query_path``."""
    return df.withColumns(
        {
            "report": paths.report_name("query_path"),
            "report_dir": paths.report_dir_of_query("query_path"),
            "query_file": paths.file_name("query_path"),
        }
    )


def merge_uploads(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge uploads into the stored model files and return ``(path, action, text)`` for each file.

    An upload is a full snapshot of a report, so stored files missing from it are deleted. A file
    whose transfer failed does not count as missing and is kept.
    """
    uploaded_reports = uploads.select(
        paths.report_name("path").alias("report"), F.lit(True).alias("report_uploaded")
    ).distinct()
    stored = model_files(files).select(
        "path", "report", F.col("text").alias("old_text")
    )
    existing = salted_join(stored, uploaded_reports, ["report"], "left", by="path")
    uploaded_files = model_files(
        as_report_files(uploads.withColumn("is_dir", F.lit(False)))
    )
    incoming = uploaded_files.select("path", "text", F.lit(True).alias("sent"))

    is_stored = F.col("report").isNotNull()
    is_received = F.col("text").isNotNull()
    is_deleted = F.col("sent").isNull() & F.col("report_uploaded").isNotNull()
    action = (
        F.when(~is_stored, "inserted")
        .when(F.col("text") == F.col("old_text"), "unchanged")
        .when(is_received, "updated")
        .when(is_deleted, "deleted")
        .otherwise("kept")
    )
    text = F.when(~is_deleted, F.coalesce("text", "old_text"))
    merged = existing.join(incoming, "path", "full").filter(is_stored | is_received)
    return merged.select("path", action.alias("action"), text.alias("text"))
