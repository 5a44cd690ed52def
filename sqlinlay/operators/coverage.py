"""Diagnose edits that are not synced: unmatched or competing query files, and uncovered models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import with_struct_fields
from sqlinlay.distributed.skew import salted_join, with_group_aggregates
from sqlinlay.functions import names, paths, sql_text
from sqlinlay.functions.text import make_struct
from sqlinlay.operators import catalog, layout, matching
from sqlinlay.operators.calls import extract_calls
from sqlinlay.sources.scratch import materialize


def find_unmatched_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return query files that match no model file, and files in their report with the same SQL."""
    unmatched = matching.link_queries(queries, files).filter(
        F.col("syncable") & F.col("query_form").isNotNull() & F.col("path").isNull()
    )
    report_dirs = unmatched.select("report_dir").distinct()
    calls = layout.with_ancestor_folders(
        extract_calls(files), report_dirs, listing=files
    )
    digest_struct = make_struct(query_form=sql_text.canonical_digest("sql_text"))
    join_keys = ["report_dir", "query_form"]
    same_sql_files = (
        with_struct_fields(calls.dropna(subset="above"), digest_struct)
        .select(F.explode("above").alias("report_dir"), "query_form", "path")
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("n_same_sql"),
            paths.min_path("path").alias("same_sql_path"),
        )
    )
    return (
        salted_join(
            unmatched, same_sql_files, join_keys, "left", by="query_path", ways=2
        )
        .select("query_path", "report_dir", "n_same_sql", "same_sql_path")
        .fillna({"n_same_sql": 0})
    )


def find_competing_queries(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return readable query files that target the same model file.

    Each row reports which file takes precedence and whether this file's edits are lost.
    """
    matched = matching.link_queries(queries, files).dropna(subset="path")
    grouped = with_group_aggregates(
        matched,
        ["path"],
        by="query_path",
        winner=F.max(F.struct("query_path", "query_form")),
        n_competing=F.count("*"),
    )
    return grouped.filter(F.col("n_competing") > 1).select(
        "query_path",
        "path",
        F.col("winner.query_path").alias("winner_path"),
        (F.col("query_path") != F.col("winner.query_path")).alias("superseded"),
        (F.col("query_form") != F.col("winner.query_form")).alias("edit_lost"),
        "n_competing",
    )


def find_uncovered_models(queries: DataFrame, files: DataFrame) -> DataFrame:
    """Return model files that have a read query but no matching query file, with the reason."""
    reads = materialize(
        catalog.get_reads_with_root(extract_calls(files), files).drop("sql_text")
    )
    deduplicated_paths = (
        reads.groupBy("root", "fingerprint")
        .agg(paths.min_path("path").alias("path"))
        .select("path", F.lit(True).alias("survives"))
        .distinct()
    )
    existing_paths = queries.select(
        F.col("query_path").alias("expected_path"), F.lit(True).alias("taken")
    )
    expected_path = paths.query_path_in("report_dir", names.query_file_name("path"))
    uncovered = (
        reads.groupBy("path", "report_dir")
        .agg(F.count("*").alias("n_reads"))
        .join(
            matching.match_queries(queries, files).select("path").distinct(),
            "path",
            "left_anti",
        )
        .join(deduplicated_paths, "path", "left")
        .withColumn("expected_path", expected_path)
        .join(existing_paths, "expected_path", "left")
    )
    reason = (
        F.when(~F.col("has_model"), "not_syncable")
        .when(F.col("taken"), "name_taken")
        .when(F.col("survives"), "not_exported")
        .otherwise("duplicate")
    )
    return matching.with_has_model(
        uncovered, layout.model_dirs(files), by="path"
    ).select("path", "expected_path", reason.alias("reason"), "n_reads")
