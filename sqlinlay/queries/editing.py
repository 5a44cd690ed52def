"""Queries for formatting query files, matching them to models and syncing edits back."""

from pyspark.sql import DataFrame, SparkSession

from sqlinlay.operators import (
    coverage,
    matching,
    model_columns,
    review,
    summaries,
    sync,
)
from sqlinlay.operators.formatting import Formatter
from sqlinlay.plans import edits, scans
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables


def format_queries(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    formatter: Formatter | None = None,
) -> DataFrame:
    """Run the format job and return each file's status and formatted text.

    Uses the project's default style unless a ``formatter`` is given.
    """
    queries = Tables(spark, data_dir).queries
    version = edits.format_queries(queries, Store.temporary(spark), report, formatter)
    return version.read("outcomes").drop("report")


def canonical_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query file's SQL in the canonical form used for comparison."""
    return sync.canonicalize_queries(Tables(spark, data_dir).queries)


def encode_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each query file as both an inline and a fenced model string."""
    return sync.encode_queries(Tables(spark, data_dir).queries)


def syncable_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the query files that are eligible for sync, with a skip reason for the rest."""
    tables = Tables(spark, data_dir)
    return matching.flag_syncable_queries(tables.queries, tables.files)


def model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aliases used for loose matching of each model file that contains a call."""
    return matching.get_model_aliases(Tables(spark, data_dir).files)


def match_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each query file to a single model file."""
    tables = Tables(spark, data_dir)
    return matching.match_queries(tables.queries, tables.files)


def unmatched_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query files with no matching model file, and suggest one that has the same SQL."""
    tables = Tables(spark, data_dir)
    return coverage.find_unmatched_queries(tables.queries, tables.files)


def competing_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query files that match the same model file, and show which takes precedence."""
    tables = Tables(spark, data_dir)
    return coverage.find_competing_queries(tables.queries, tables.files)


def uncovered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model files whose SQL cannot be edited through any query file, with the reason."""
    tables = Tables(spark, data_dir)
    return coverage.find_uncovered_models(tables.queries, tables.files)


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences between each query file and its model's SQL, ignoring formatting."""
    tables = Tables(spark, data_dir)
    return sync.detect_drift(tables.queries, tables.files)


def drift_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal line diff for each query that has drifted from its model."""
    tables = Tables(spark, data_dir)
    return review.diff_drifted_queries(tables.queries, tables.files)


def patch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patched model text for each drifted query, and whether the SQL round-trips."""
    tables = Tables(spark, data_dir)
    return sync.patch_models(tables.queries, tables.files)


def patch_landed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tables, then run :func:`patch_models` without shuffling the model text in joins."""
    tables = Tables(spark, data_dir)
    landed = scans.land_tables(tables.queries, tables.files, Store.temporary(spark))
    return patch_models(spark, landed.tree("tables"))


def audit_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared columns of each model pending sync, flagging those its edit would drop."""
    tables = Tables(spark, data_dir)
    return model_columns.audit_model_columns(tables.queries, tables.files)


def sync_queries(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Run the sync job and return each query file's outcome and any updated model text."""
    tables = Tables(spark, data_dir)
    version = edits.sync_queries(
        tables.queries, tables.files, Store.temporary(spark), report
    )
    return version.read("outcomes").drop("report")


def write_synced_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full model files table after a sync."""
    tables = Tables(spark, data_dir)
    version = edits.write_synced_models(
        tables.queries, tables.files, Store.temporary(spark)
    )
    return version.read("model_files")


def concurrent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which side of each query/model pair has changed since the pair was stored."""
    tables = Tables(spark, data_dir)
    states = review.concurrent_edits(
        tables.queries, tables.files, tables.events, tables.revisions
    )
    return states.select("query_path", "path", "state")


def merge_concurrent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-way merge on SQL that was edited in both the model and its query file."""
    tables = Tables(spark, data_dir)
    return review.merge_concurrent_edits(
        tables.queries, tables.files, tables.events, tables.revisions
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of extract, format and sync, per report and in total."""
    tables = Tables(spark, data_dir)
    return summaries.summarize_dry_run(tables.queries, tables.files)
