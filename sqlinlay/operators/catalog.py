"""Build the catalog of distinct read queries per root, each named after its source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import salted_semi_join, with_group_aggregates
from sqlinlay.functions import names, paths, sql_text
from sqlinlay.operators import layout
from sqlinlay.operators.calls import extract_calls
from sqlinlay.operators.counting import count_rows_by_key
from sqlinlay.sources.scratch import materialize


def extract_catalog(files: DataFrame) -> DataFrame:
    """Build the catalog from a DataFrame of report files."""
    return deduplicate(get_reads_with_root(extract_calls(files), files))


def fingerprint() -> Column:
    """Return the hash that identifies a read query within its root, or null for other calls."""
    return F.when(sql_text.is_read_query("sql_text"), F.md5("sql_text"))


def fingerprint_read_queries(calls: DataFrame) -> DataFrame:
    """Return ``(path, call_idx, sql_text, fingerprint)`` for the calls that are read queries."""
    reads = calls.filter(sql_text.is_read_query("sql_text"))
    return reads.select(
        "path", "call_idx", "sql_text", F.md5("sql_text").alias("fingerprint")
    )


def get_reads_with_root(calls: DataFrame, files: DataFrame) -> DataFrame:
    """Return fingerprinted reads under a root of ``files``, adding ``root`` and ``report_dir``."""
    reads = layout.with_root(
        fingerprint_read_queries(calls), layout.find_all_roots(files), listing=files
    )
    return reads.filter(F.col("root").isNotNull())


def select_catalog_reads(reads: DataFrame, roots: DataFrame) -> DataFrame:
    """Select catalog rows from :func:`fingerprint_read_queries` output that is cheap to rescan.

    Rows are deduplicated without their SQL, so :func:`with_sql_text` shuffles it at most once.
    """
    reads_with_root = layout.with_root(reads.drop("sql_text"), roots)
    return deduplicate(reads_with_root.dropna(subset="root"), carried=())


def with_sql_text(catalog: DataFrame, reads: DataFrame) -> DataFrame:
    """Join ``sql_text`` back onto catalog rows that were deduplicated without it."""
    sql_texts = reads.select("path", "call_idx", "sql_text")
    return catalog.join(sql_texts, ["path", "call_idx"]).select(
        *catalog.columns, "sql_text"
    )


def deduplicate(reads: DataFrame, carried: Sequence[str] = ("sql_text",)) -> DataFrame:
    """Return one catalog row per root and exact SQL text, keeping the first call in path order."""
    first_calls = reads.groupBy("root", "fingerprint").agg(
        _first_call(*carried).alias("first")
    )
    path = F.array_join("first.components", "/")
    return first_calls.select(
        "root",
        "fingerprint",
        paths.report_name("root").alias("report"),
        paths.report_dir_of_root("root").alias("report_dir"),
        path.alias("path"),
        "first.call_idx",
        names.query_file_name(path).alias("query_file"),
        *(f"first.{name}" for name in carried),
    )


def find_duplicate_calls(reads: DataFrame) -> DataFrame:
    """Return the calls that :func:`deduplicate` drops, each with the call retained in its place."""
    grouped = with_group_aggregates(
        materialize(reads.select("path", "call_idx", "root", "fingerprint")),
        ["root", "fingerprint"],
        by="path",
        first=_first_call(),
        n_copies=F.count("*"),
    )
    return grouped.select(
        "path",
        "call_idx",
        "root",
        "fingerprint",
        F.array_join("first.components", "/").alias("kept_path"),
        F.col("first.call_idx").alias("kept_call_idx"),
        "n_copies",
    ).filter("n_copies > 1 AND (path != kept_path OR call_idx != kept_call_idx)")


def assign_query_file_names(files: DataFrame) -> DataFrame:
    """Return each model file's query file name and whether its key matches the model stem's key."""
    return (
        layout.model_files(files)
        .select(
            "path",
            names.query_file_name("path").alias("query_file"),
            names.name_key(paths.stem("path")).alias("model_key"),
        )
        .withColumn("query_key", names.query_key("query_file"))
        .withColumn("keys_agree", F.expr("model_key = query_key AND model_key != ''"))
    )


def name_conflicts(catalog: DataFrame) -> DataFrame:
    """Return each query file that multiple catalog rows would be written to, with their paths.

    ``paths`` is one human-readable string per conflict. The jobs use
    :func:`find_conflicting_queries`, whose rows stay small no matter how many files conflict.
    """
    sorted_paths = F.sort_array(F.transform(F.collect_set("path"), paths.components))
    paths_text = F.array_join(
        F.transform(sorted_paths, lambda parts: F.array_join(parts, "/")), "\n"
    )
    query_files = materialize(
        catalog.select("report_dir", "query_file", "report", "root", "path")
    )
    conflict_keys = get_conflict_keys(query_files).drop("report")
    return (
        salted_semi_join(query_files, conflict_keys, by="path")
        .groupBy("report_dir", "query_file")
        .agg(
            F.count("*").alias("n_queries"),
            F.size(F.collect_set("path")).cast("long").alias("n_files"),
            F.size(F.collect_set("root")).cast("long").alias("n_roots"),
            paths_text.alias("paths"),
        )
    )


def find_conflicting_queries(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that share a query file, with the group size in ``n_queries``."""
    query_files = catalog.select(
        "report_dir", "query_file", "report", "root", "path", "call_idx"
    )
    return with_group_aggregates(
        query_files, ["report_dir", "query_file"], by="path", n_queries=F.count("*")
    ).filter(F.col("n_queries") > 1)


def get_conflict_keys(catalog: DataFrame) -> DataFrame:
    """Return one ``(report_dir, query_file, report)`` row per name conflict."""
    return (
        catalog.groupBy("report_dir", "query_file")
        .agg(F.min("report").alias("report"), F.count("*").alias("n_queries"))
        .filter(F.col("n_queries") > 1)
        .drop("n_queries")
    )


def look_up_reports(requested: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(report, found, own_root)`` for each distinct name in ``requested.report``.

    A report that is requested by name but has no model folder is treated as its own root.
    """
    roots = layout.find_all_roots(files).select(
        paths.report_name("root").alias("report")
    )
    found = F.col("n_files") > 0
    return (
        count_rows_by_key("report", n_requests=requested, n_files=files, n_roots=roots)
        .filter(F.col("report").isNotNull() & (F.col("n_requests") > 0))
        .select(
            "report",
            found.alias("found"),
            (found & (F.col("n_roots") == 0)).alias("own_root"),
        )
    )


def get_report_files(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files for :func:`look_up_reports` rows.

    An empty model folder is added for each report with ``own_root`` set.
    """
    report_files = salted_semi_join(files, reports.select("report"), by="path")
    model_folders = reports.filter("own_root").select(
        "report",
        paths.join_path("report", F.lit(paths.PLAIN_MODEL_FOLDER)).alias("path"),
        F.lit(True).alias("is_dir"),
    )
    return report_files.unionByName(model_folders, allowMissingColumns=True)


def _first_call(*carried: str) -> Column:
    return F.min(
        F.struct(paths.components("path").alias("components"), "call_idx", *carried)
    )
