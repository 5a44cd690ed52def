"""Overwrite each report's query files with the queries in its catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import salted_semi_join, salted_join
from sqlinlay.functions import paths, sql_text
from sqlinlay.operators.catalog import get_conflict_keys
from sqlinlay.operators.counting import count_rows_by_key
from sqlinlay.operators.matching import is_direct_child

_QUERY_COLUMNS = ("query_path", "report", "report_dir", "query_file", "sql_text")


def get_output_folders(catalog: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(report_dir, n_roots, n_conflicts)`` for the outermost roots.

    A folder with conflicts is not published.
    """
    return count_rows_by_key(
        "report_dir", n_roots=roots, n_conflicts=get_conflict_keys(catalog)
    )


def publish_query_files(
    queries: DataFrame, catalog: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return the query files after an extract, with ``origin`` set to ``written`` or ``kept``.

    In a folder without conflicts, the files directly in ``queries`` are replaced with the catalog's.
    All other files are retained, so a conflict never removes a report's existing queries.
    """
    publishable_dirs = folders.filter(F.col("n_conflicts") == 0).select("report_dir")
    query_path = paths.query_path_in("report_dir", "query_file")
    written_files = salted_semi_join(catalog, publishable_dirs, by="path").withColumns(
        {
            "query_path": query_path,
            "report": paths.report_name(query_path),
            "sql_text": F.concat("sql_text", F.lit("\n")),
        }
    )
    retained_files = salted_join(
        queries.withColumn("direct", is_direct_child()),
        publishable_dirs.withColumn("direct", F.lit(True)),
        ["report_dir", "direct"],
        "left_anti",
        by="query_path",
    )
    written_files = written_files.select(
        *_QUERY_COLUMNS, F.lit("written").alias("origin")
    )
    return written_files.union(mark_query_files_kept(retained_files))


def mark_query_files_kept(queries: DataFrame) -> DataFrame:
    """Convert unmodified query files to the :func:`publish_query_files` schema, marked ``kept``."""
    return queries.select(*_QUERY_COLUMNS, F.lit("kept").alias("origin"))


def queries_folders(folders: DataFrame) -> DataFrame:
    """Return ``(report, report_dir, path)`` for each output folder's ``queries`` folder, even if empty."""
    path = paths.join_path("report_dir", F.lit(paths.QUERIES_FOLDER))
    return folders.select(
        paths.report_name(path).alias("report"), "report_dir", path.alias("path")
    )


def find_empty_folders(folders: DataFrame, published: DataFrame) -> DataFrame:
    """Return the folders from :func:`queries_folders` that contain no query file at any depth."""
    non_empty_folders = published.select(
        F.explode(paths.ancestors("query_path")).alias("path")
    ).distinct()
    return folders.join(non_empty_folders, "path", "left_anti")


def diff_query_files(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(query_path, change, sql_text)`` for the exported files that differ between two snapshots.

    ``change`` is ``added``, ``changed`` or ``removed``. Unreadable files are treated as absent.
    """
    old_hashes = old.select("query_path", F.md5("sql_text").alias("old_md5")).dropna()
    new_files = new.select("query_path", "sql_text").dropna()
    change = (
        F.when(F.col("old_md5").isNull(), "added")
        .when(F.col("sql_text").isNull(), "removed")
        .when(F.col("old_md5") != F.md5("sql_text"), "changed")
    )
    joined = old_hashes.join(new_files, "query_path", "full")
    return joined.select("query_path", change.alias("change"), "sql_text").dropna(
        subset="change"
    )


def preview_extract(queries: DataFrame, published: DataFrame) -> DataFrame:
    """Preview how publishing would change each query file, including manual edits it would overwrite."""
    existing_files = queries.select(
        "query_path",
        F.col("report_dir").alias("old_dir"),
        F.col("sql_text").alias("old_sql"),
    )
    change = (
        F.when(F.col("old_dir").isNull(), "added")
        .when(F.col("origin").isNull(), "removed")
        .when(F.col("origin") == "kept", "kept")
        .when(F.col("old_sql") == F.col("sql_text"), "same")
        .when(
            sql_text.canonical("old_sql") == sql_text.canonical("sql_text"),
            "layout_lost",
        )
        .otherwise("edit_lost")
    )
    report_dir = F.coalesce("report_dir", "old_dir").alias("report_dir")
    joined = existing_files.join(published, "query_path", "full")
    return joined.select("query_path", report_dir, change.alias("change"))
